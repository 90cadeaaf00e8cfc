"""Tests for the files that batch jobs write, including behavior on reruns."""

import csv
from collections import Counter

import pandas as pd
import pytest

from tabreg.housing import HOUSING, READING_ORDER
from tabreg.operators.revisions import upsert_revisions
from tabreg.plans import exchange, exchange_sql, valuation, valuation_sql
from tabreg.sources.tables import read_feed
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (exchange.ingest_csv_files, exchange_sql.INGEST_CSV_FILES_SQL),
        (exchange.export_scored_csv, exchange_sql.EXPORT_SCORED_CSV_SQL),
        (exchange.merge_feed_into_blocks, exchange_sql.MERGE_FEED_INTO_BLOCKS_SQL),
        (valuation.score_saved_forest, valuation_sql.SCORE_SAVED_FOREST_SQL),
    ],
    ids=["ingest", "export", "merge", "score"],
)
def test_rerun_overwrites_previous_output(
    spark, small_dir, odd_dir, tmp_path, job, sql
):
    (tmp_path / "neighbor.txt").write_text("not ours")
    job(spark, small_dir, str(tmp_path))
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), odd_dir, sql)
    assert (tmp_path / "neighbor.txt").exists()


def test_rejected_lines_are_quarantined_with_reason(spark, odd_dir, tmp_path):
    exchange.ingest_csv_files(spark, odd_dir, str(tmp_path))
    quarantine = pd.read_parquet(tmp_path / "quarantine")
    statuses = run_sql(
        odd_dir, f"WITH {exchange_sql.CLASSIFIED_LINES} SELECT verdict FROM judged"
    )
    assert len(quarantine) == Counter(statuses["verdict"].to_pylist())["rejected"]

    # These malformed lines are synthetic test data.
    reasons = {
        (row.file_id, row.line_text): row.reason for row in quarantine.itertuples()
    }
    assert reasons[1, "1,2,3"] == "wrong number of fields"
    assert reasons[1, '"1,2,3,4,5,6,7,8,9'] == "unclosed quote"
    assert reasons[1, '"3,75",2,3,4,5,6,7,8,9'] == "not a number"
    assert reasons[5, made_up.GOOD_LINE] == "invalid header"


def test_export_writes_standard_csv_partitioned_by_month(spark, odd_dir, tmp_path):
    exchange.export_scored_csv(spark, odd_dir, str(tmp_path))
    exported = {}
    for path in (tmp_path / "scored_feed").glob("*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            for row in csv.DictReader(file):
                exported[int(row["record_id"])] = path.parent.name, row["remark"]
    assert exported == {
        row["record_id"]: (
            f"received_month={row['received_at']:%Y-%m}",
            row["remark"] or "",
        )
        for row in made_up.generate_edge_case_tables()["block_feed"]
    }


def test_feed_upsert_is_idempotent(spark, odd_dir):
    once = exchange.merge_feed_into_blocks(spark, odd_dir)
    feed = read_feed(spark, odd_dir)
    twice = upsert_revisions(
        once, feed, HOUSING.key, READING_ORDER, HOUSING.label, "record_id"
    )
    assert_same_rows(once.drop("outcome").toArrow(), twice.drop("outcome").toArrow())
