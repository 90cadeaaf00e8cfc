"""Tests for streaming jobs with incremental input, restarts and micro-batch replays."""

import math
import random
from datetime import timedelta

import pytest

from tabreg.dataset import Dataset
from tabreg.errors import OutOfOrderError
from tabreg.housing import CSV_COLUMNS, HOUSING
from tabreg.operators.forest_training import ForestParams, fit_forest
from tabreg.plans import shared_sql
from tabreg.plans.exchange_sql import INGEST_CSV_FILES_SQL, MERGE_FEED_INTO_BLOCKS_SQL
from tabreg.runtime import local_frame
from tabreg.sources.tables import read_blocks, read_feed_stream, read_stored_forest
from tabreg.sources.versions import KeyedTable, VersionedTable
from tabreg.streaming import (
    late_labels,
    late_labels_sql,
    monitoring,
    monitoring_sql,
    retraining,
    valuations,
    valuations_sql,
)
from tabreg.streaming.csv_landing import CsvLoader, read_landing
from tabreg.streaming.retraining import RetrainingPolicy, RetrainingServer
from tests import made_up
from tests.brute_force import LABEL, ElasticNet, assert_rows, usable_readings
from tests.compare import assert_matches_sql, assert_same_rows, run_sql


def crash_after_writing(monkeypatch, run_job, path_suffix=""):
    """Run a job and inject a failure after it writes the table but before the batch commits."""
    original_write = VersionedTable.write

    def write_then_fail(self, df, version):
        original_write(self, df, version)
        if self.path.endswith(path_suffix):
            raise ConnectionError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(VersionedTable, "write", write_then_fail)
        run_job()


def create_empty_stream_source(data_dir):
    """Create a data directory with the edge-case forest and an empty feed."""
    return made_up.write_tables(
        data_dir, {"saved_forest": made_up.generate_edge_case_tables()["saved_forest"]}
    )


def run_in_two_batches(spark, job, batches, tmp_path, monkeypatch=None):
    """Run the job after each batch, crashing and retrying the second if `monkeypatch` is given."""
    data_dir = create_empty_stream_source(tmp_path / "data")

    def run_job():
        return job(spark, data_dir, f"{tmp_path}/out")

    made_up.append_parquet_file(data_dir, "block_feed", batches[0])
    run_job()
    made_up.append_parquet_file(data_dir, "block_feed", batches[1])
    if monkeypatch:
        crash_after_writing(monkeypatch, run_job)
    return run_job(), data_dir


@pytest.fixture
def disordered():
    """Return two overlapping, shuffled batches. A third of the second is one duplicated reading."""
    feed = made_up.make_readings(300, fault_rate=0.02)
    random.Random(4).shuffle(feed)
    return feed[:200], feed[150:] + [feed[-1]] * 90


def test_scores_each_reading_exactly_once_across_restarts(spark, disordered, tmp_path):
    result, data_dir = run_in_two_batches(
        spark, valuations.stream_score_feed, disordered, tmp_path
    )
    assert_matches_sql(result, data_dir, valuations_sql.SCORED_FEED_SQL)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (valuations.stream_upsert_block_values, valuations_sql.BLOCK_VALUES_SQL),
        (monitoring.stream_daily_error, monitoring_sql.DAILY_ERROR_SQL),
        (monitoring.stream_column_profile, monitoring_sql.COLUMN_PROFILE_SQL),
    ],
    ids=["block values", "daily error", "column profile"],
)
def test_handles_out_of_order_data_and_crashes(
    spark, disordered, tmp_path, monkeypatch, job, sql
):
    result, data_dir = run_in_two_batches(spark, job, disordered, tmp_path, monkeypatch)
    assert_matches_sql(result, data_dir, sql)


def test_linear_refit_deduplicates_readings(spark, disordered, tmp_path, monkeypatch):
    job = monitoring.stream_linear_refit
    result, data_dir = run_in_two_batches(spark, job, disordered, tmp_path, monkeypatch)
    pdf = usable_readings(data_dir)
    assert_rows(result, [(*term, len(pdf)) for term in ElasticNet(pdf).terms(pdf)])


def make_reading(rng, record_id, block_id, offset_hours, **overrides):
    ts = made_up.START + timedelta(hours=offset_hours)
    ids = {"record_id": record_id, "block_id": block_id}
    return {
        **ids,
        "surveyed_at": ts,
        "received_at": ts,
        **made_up.measures(rng),
        **overrides,
    }


def test_pending_requests_and_tied_labels_survive_restart(spark, tmp_path, monkeypatch):
    rng, hours = random.Random(5), 24 * 60 + 1
    request = make_reading(rng, -1, 1000, hours - 720, med_house_val=None)
    first_label = make_reading(rng, -2, 1000, hours)
    best_label = make_reading(rng, -3, 1000, hours)
    feed = made_up.make_readings(300, fault_rate=0.02)
    earlier = [row for row in feed if row["received_at"] < first_label["received_at"]]
    batches = [*earlier, request, first_label], [
        best_label,
        *feed[len(earlier) :],
        *earlier[::3],
    ]

    job = late_labels.stream_match_late_labels
    result, data_dir = run_in_two_batches(spark, job, batches, tmp_path, monkeypatch)
    assert_matches_sql(result, data_dir, late_labels_sql.LATE_LABEL_PAIRS_SQL)
    assert result.where("record_id = -1").first().answer_record_id == -3


def test_processes_entire_backlog_in_bounded_batches(spark, odd_dir, tmp_path):
    profile = monitoring.stream_column_profile(
        spark, odd_dir, str(tmp_path), files_per_batch=1
    )
    assert_matches_sql(profile, odd_dir, monitoring_sql.COLUMN_PROFILE_SQL)
    assert len(list(tmp_path.glob("profile/batch=*"))) == 3


def test_source_deduplication_does_not_change_results(spark, disordered, tmp_path):
    data_dir = made_up.write_tables(tmp_path, {"block_feed": disordered[1]})
    stream = read_feed_stream(spark, data_dir, thin_copies=True)
    profile = monitoring.ColumnProfile(spark).catch_up(stream)
    assert_matches_sql(profile, data_dir, monitoring_sql.COLUMN_PROFILE_SQL)


class TestOrderOfArrival:
    @pytest.fixture
    def thirds(self):
        feed = made_up.make_readings(300, fault_rate=0.02)
        return feed[:110], feed[110:220], feed[220:]

    @pytest.fixture
    def matcher(self, spark, tmp_path):
        forest = read_stored_forest(spark, create_empty_stream_source(tmp_path))
        return lambda **options: late_labels.LateLabelMatcher(
            spark, forest, f"{tmp_path}/out", **options
        )

    def test_matches_all_pairs_when_backlog_files_arrive_in_reverse_order(
        self, spark, thirds, matcher, tmp_path, monkeypatch
    ):
        for batch in reversed(thirds):
            made_up.append_parquet_file(tmp_path, "block_feed", batch)

        def run_job():
            return matcher(rows_per_step=150).catch_up(
                read_feed_stream(spark, tmp_path, 1)
            )

        crash_after_writing(monkeypatch, run_job, "steps")
        assert_matches_sql(run_job(), tmp_path, late_labels_sql.LATE_LABEL_PAIRS_SQL)
        assert len(list(tmp_path.glob("out/steps/batch=*"))) == 3

    def test_late_records_in_subsequent_run_raise_or_are_quarantined(
        self, spark, thirds, matcher, tmp_path
    ):
        made_up.append_parquet_file(tmp_path, "block_feed", thirds[2])
        before = matcher().catch_up(read_feed_stream(spark, tmp_path)).toArrow()
        made_up.append_parquet_file(tmp_path, "block_feed", thirds[0])
        with pytest.raises(OutOfOrderError):
            matcher().catch_up(read_feed_stream(spark, tmp_path))

        lenient_job = matcher(quarantine_late=True)
        assert_same_rows(
            lenient_job.catch_up(read_feed_stream(spark, tmp_path)).toArrow(), before
        )
        late_ids = {(row["record_id"],) for row in thirds[0]}
        assert_rows(lenient_job.quarantine.read().select("record_id"), late_ids)

    def test_running_job_reuses_working_directories(
        self, spark, thirds, matcher, tmp_path
    ):
        def list_working_dirs():
            return {*tmp_path.glob("out/staging/*"), *tmp_path.glob("out/inbox/*")}

        job, dirs_per_batch = matcher(), []
        for batch in thirds:
            made_up.append_parquet_file(tmp_path, "block_feed", batch)
            job.consume(read_feed_stream(spark, tmp_path))
            dirs_per_batch.append(list_working_dirs())
        assert (
            dirs_per_batch[0]
            and dirs_per_batch[0] == dirs_per_batch[1] == dirs_per_batch[2]
        )
        assert_matches_sql(job.result(), tmp_path, late_labels_sql.LATE_LABEL_PAIRS_SQL)


def test_loads_landing_files_exactly_once_and_numbers_lines_across_splits(
    spark, odd_dir, tmp_path, monkeypatch
):
    files = (
        run_sql(odd_dir, "FROM csv_lines ORDER BY line_no")
        .to_pandas()
        .groupby("file_id")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 6000)
    loader = CsvLoader(session, CSV_COLUMNS, f"{tmp_path}/out")
    (tmp_path / "in").mkdir()

    def write_landing_files(parity):
        for file_id, lines in files:
            if file_id % 2 == parity:
                text = "".join(f"{line}\n" for line in lines.line_text)
                (tmp_path / f"in/delivery-{file_id}.csv").write_bytes(text.encode())

    def run_job():
        return loader.catch_up(read_landing(session, f"{tmp_path}/in"))

    write_landing_files(parity=0)
    run_job()
    staging_dirs = set(tmp_path.glob("out/staging/*"))
    write_landing_files(parity=1)
    crash_after_writing(monkeypatch, run_job)
    counts = run_job().toPandas().set_index("file_id")
    assert_matches_sql(loader.rows.read(), odd_dir, INGEST_CSV_FILES_SQL)
    assert dict(counts.n_accepted + counts.n_rejected + counts.n_skipped) == dict(
        files.size() - 1
    )
    assert loader.quarantine.read().count() == counts.n_rejected.sum()
    assert staging_dirs and staging_dirs == set(tmp_path.glob("out/staging/*"))


def test_running_loader_ingests_new_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    loader = CsvLoader(spark, CSV_COLUMNS, f"{tmp_path}/out")
    query = loader.start(
        read_landing(spark, f"{tmp_path}/in"), processingTime="1 second"
    )
    try:
        query.processAllAvailable()
        assert loader.result().isEmpty()
        (tmp_path / "upload").write_text(
            f"{made_up.HEADER}\n{made_up.GOOD_LINE}\n1,2\n\n"
        )
        (tmp_path / "upload").rename(tmp_path / "in/delivery-7.csv")
        # The first call may return early if a directory listing began before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(loader.result(), [(7, True, 1, 1, 1)])


def test_keyed_table_retains_latest_rows_across_compactions(spark, tmp_path):
    schema = "key int, time int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["time"], compact_every=2)
    batches = [
        [(1, 5, "a")],
        [(1, 4, "old"), (2, None, "b")],
        [(2, 0, "c")],
        [(3, 1, "d")],
    ]
    for version in (0, 1, 2, 2, 3):
        table.upsert(local_frame(spark, batches[version], schema), version)
    assert_rows(table.read(), [(1, 5, "a"), (2, 0, "c"), (3, 1, "d")])


def test_versioned_table_ignores_uncommitted_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(2), 0)
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    spark.range(5).write.options(**no_success_marker).parquet(f"{tmp_path}/version=1")
    assert_rows(table.latest(), [(0,), (1,)])


class TestRetraining:
    """Test retraining on four months of readings with a permanent label shift in month two."""

    @pytest.fixture
    def months(self):
        rng, months = random.Random(6), []
        for month in range(4):
            ids = range(month * 600, month * 600 + 600)
            rows = [
                make_reading(rng, i, i % 600, 24 * 31 * month + i % 600) for i in ids
            ]
            months.append(
                [{**row, LABEL: row[LABEL] + 0.6 * (month > 0)} for row in rows]
            )
        return months

    @pytest.fixture
    def serve(self, spark, tmp_path):
        data_dir = made_up.write_tables(
            tmp_path, {"block_groups": made_up.make_blocks(range(600))}
        )
        snapshot = read_blocks(spark, data_dir)
        forest = fit_forest(
            Dataset(snapshot, HOUSING).train, HOUSING, ForestParams(10, 7)
        )

        def run_server(challenger_params, **policy_options):
            policy = RetrainingPolicy(
                tolerance=0.4, forest=challenger_params, **policy_options
            )
            server = RetrainingServer(snapshot, forest, f"{tmp_path}/out", policy)
            return server, sorted(
                server.catch_up(read_feed_stream(spark, data_dir)).collect()
            )

        return run_server

    def test_promotes_better_challenger(self, months, serve, tmp_path, monkeypatch):
        made_up.append_parquet_file(tmp_path, "block_feed", months[0] + months[1][:300])
        serve(ForestParams(10, 7))
        made_up.append_parquet_file(
            tmp_path, "block_feed", months[1] + months[2] + months[3]
        )
        crash_after_writing(
            monkeypatch, lambda: serve(ForestParams(10, 7)), "month=2024-03"
        )
        server, log = serve(ForestParams(10, 7))

        assert [month.action for month in log] == ["kept", "promoted", "kept", "open"]
        assert [month.model_version for month in log] == [0, 0, 1, 1]
        assert log[2].rmse < 0.7 * log[1].rmse
        for month in log:
            scored = server.served(month.received_month).read().toPandas()
            assert scored.record_id.nunique() == len(scored) == month.n_readings == 600
            assert set(scored.model_version) == {month.model_version}
            errors = scored.prediction - scored[LABEL]
            assert month.rmse == pytest.approx(math.sqrt((errors**2).mean()))

    @pytest.mark.parametrize("n_readings", [60, 9000])
    def test_trains_on_merged_snapshot_regardless_of_feed_size(
        self, spark, tmp_path, monkeypatch, n_readings
    ):
        rng, training_sets = random.Random(7), []
        feed = [
            make_reading(rng, i, 150 + i * 5 // 6, i % 3 * 750)
            for i in range(n_readings)
        ]
        drifted = [{**row, LABEL: row[LABEL] + 30} for row in feed]
        tables = {
            "block_groups": made_up.make_blocks(range(200)),
            "block_feed": drifted,
        }
        data_dir = made_up.write_tables(create_empty_stream_source(tmp_path), tables)
        merged = shared_sql.with_derived_features(f"({MERGE_FEED_INTO_BLOCKS_SQL})")
        is_train = f"usable AND {shared_sql.draw('split')} < 0.8"
        expected = run_sql(
            data_dir, f"SELECT block_id, {LABEL} FROM ({merged}) WHERE {is_train}"
        )

        def fake_fit_forest(train, spec, *_, **__):
            training_sets.append(train.select("block_id", LABEL).toArrow())
            return fit_forest(
                train.withColumn(LABEL, train[LABEL] + 99), spec, ForestParams(1, 0)
            )

        monkeypatch.setattr(retraining, "fit_forest", fake_fit_forest)
        made_up.append_parquet_file(
            data_dir, "block_feed", [make_reading(rng, -1, 1, 3000)]
        )
        log = retraining.stream_retrain_on_drift(spark, data_dir).collect()
        assert [month.action for month in log] == ["rejected"] * 3 + ["open"]
        assert_same_rows(training_sets[-1], expected)

    def test_applies_training_window_when_configured(self, months, serve, tmp_path):
        rekeyed = [
            {**row, "block_id": row["record_id"] + 1000}
            for row in months[0] + months[1]
        ]
        made_up.append_parquet_file(tmp_path, "block_feed", rekeyed)
        server, _ = serve(ForestParams(1, 0), window_months=1)
        block_ids = [*range(600), *range(1600, 2200)]
        expected = [
            (block_id,)
            for block_id in block_ids
            if made_up.draw("split", block_id) < 0.8
        ]
        assert_rows(server.training_rows("2024-02").select("block_id"), expected)

    def test_flags_months_without_labels_or_holdout_rows(self, months, serve, tmp_path):
        unlabelled = [{**row, LABEL: None} for row in months[0]]
        train_only = [
            row for row in months[1] if made_up.draw("split", row["block_id"]) < 0.8
        ]
        made_up.append_parquet_file(
            tmp_path, "block_feed", unlabelled + train_only + months[2][:1]
        )
        _, log = serve(ForestParams(1, 0))
        assert [month.action for month in log] == ["undecided", "unchallenged", "open"]

    def test_rejects_worse_challenger(self, months, serve, tmp_path):
        made_up.append_parquet_file(tmp_path, "block_feed", months[1] + months[2])
        _, (drift_month, next_month) = serve(ForestParams(num_trees=1, max_depth=0))
        assert drift_month.action == "rejected"
        assert drift_month.challenger_holdout_rmse > drift_month.serving_holdout_rmse
        assert next_month.model_version == 0
