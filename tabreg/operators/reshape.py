"""Reshaping helpers for operators that report one row per column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, inline, row_number

from tabreg.functions import sql_text
from tabreg.functions.numeric import all_finite
from tabreg.runtime import local_frame


def null_unless_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double and replace NaN and infinite values with null."""
    return df.withColumns(
        {name: expr(sql_text.finite_or_null(name)) for name in columns}
    )


def finite_values(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot to one row per finite value, with `id_cols`, `column_name` and a double `value`."""
    value_exprs = [
        expr(f"{sql_text.as_double(name)} AS {sql_text.name(name)}") for name in columns
    ]
    return df.unpivot(list(id_cols), value_exprs, "column_name", "value").filter(
        all_finite("value")
    )


def aggregate_each(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Apply SQL aggregate templates to each column `{x}`, returning one row per group and column.

    Aggregation runs in wide format, so each row's group is looked up only once.
    """
    structs = []
    for column in columns:
        fields = [f"{sql_text.string(column)} AS column_name"]
        fields += [
            f"{sql.format(x=sql_text.name(column))} AS {n}"
            for n, sql in aggregates.items()
        ]
        structs.append(f"struct({', '.join(fields)})")
    summary_df = df.groupBy(*by).agg(
        expr(f"array({', '.join(structs)})").alias("_records")
    )
    return summary_df.select(*by, inline("_records"))


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join on grouping keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def fill_missing_column_rows(
    report_df: DataFrame,
    columns: Sequence[str],
    count_cols: Sequence[str],
    name_col: str = "column_name",
) -> DataFrame:
    """Add missing rows to a one-row-per-column report, with zero counts and nulls elsewhere."""
    names_df = local_frame(report_df.sparkSession, zip(columns), f"{name_col} string")
    return names_df.join(broadcast(report_df), name_col, "left").fillna(
        0, list(count_cols)
    )


def rank_columns(
    report_df: DataFrame, score: Column, name_col: str = "column_name"
) -> DataFrame:
    """Add `rank_no` to a one-row-per-column report, by descending score and then by name."""
    rank_window = Window.orderBy(score.desc_nulls_last(), name_col)
    return report_df.withColumn("rank_no", row_number().over(rank_window))
