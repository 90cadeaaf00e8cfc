"""Compare results row by row, ignoring order and within a floating-point tolerance."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pytest


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table):
    """Return an Arrow table's rows as tuples, sorted by exactly compared columns, then floats."""

    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [
            (math.isnan(v), round(v, 6)) for v in row if isinstance(v, float)
        ]

    return sorted(
        (tuple(map(strip_timezone, row.values())) for row in table.to_pylist()),
        key=sort_key,
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both Arrow tables have the same column names and the same rows."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        approx_row = tuple(
            (
                pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
                if isinstance(value, float | list)
                else value
            )
            for value in expected_row
        )
        assert actual_row == expected_row or actual_row == approx_row


def assert_matches_sql(df, data_dir, sql):
    """Assert that a job's result matches its reference SQL over the same tables."""
    assert_same_rows(df.toArrow(), run_sql(data_dir, sql))


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
