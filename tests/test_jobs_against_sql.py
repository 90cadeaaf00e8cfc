"""Compare every SQL-expressible job against DuckDB on typical, edge-case and empty tables."""

import pytest

from tabreg.plans import (
    exchange,
    exchange_sql,
    exploration,
    exploration_sql,
    line_items,
    line_items_sql,
    preparation,
    preparation_sql,
    run_logs,
    run_logs_sql,
    valuation,
    valuation_sql,
)
from tabreg.streaming import (
    late_labels,
    late_labels_sql,
    monitoring,
    monitoring_sql,
    valuations,
    valuations_sql,
)
from tests.compare import assert_matches_sql


def pair_jobs_with_sql(jobs_module, sql_module):
    """Pair each `NAME_SQL` constant in `sql_module` with the job `name` in `jobs_module`."""
    return [
        (getattr(jobs_module, name.removesuffix("_SQL").lower()), sql)
        for name, sql in vars(sql_module).items()
        if name.endswith("_SQL")
    ]


CASES = [
    *pair_jobs_with_sql(preparation, preparation_sql),
    *pair_jobs_with_sql(exploration, exploration_sql),
    *pair_jobs_with_sql(valuation, valuation_sql),
    *pair_jobs_with_sql(run_logs, run_logs_sql),
    *pair_jobs_with_sql(exchange, exchange_sql),
    *pair_jobs_with_sql(line_items, line_items_sql),
    (valuations.stream_score_feed, valuations_sql.SCORED_FEED_SQL),
    (valuations.stream_upsert_block_values, valuations_sql.BLOCK_VALUES_SQL),
    (monitoring.stream_daily_error, monitoring_sql.DAILY_ERROR_SQL),
    (monitoring.stream_column_profile, monitoring_sql.COLUMN_PROFILE_SQL),
    (late_labels.stream_match_late_labels, late_labels_sql.LATE_LABEL_PAIRS_SQL),
]

parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES]
)


@parametrize_jobs
def test_job_matches_sql_on_typical_tables(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@parametrize_jobs
@pytest.mark.usefixtures("many_partitions")
def test_job_matches_sql_on_edge_case_tables(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


@parametrize_jobs
def test_job_matches_sql_on_empty_tables(spark, empty_dir, job, sql):
    assert_matches_sql(job(spark, empty_dir), empty_dir, sql)
