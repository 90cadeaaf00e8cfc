"""Data profiling: shapes, summary statistics and histograms. Statistics use finite values only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tabreg.functions import sql_text
from tabreg.functions.metrics import is_non_constant
from tabreg.functions.numeric import all_finite
from tabreg.operators.features import numeric_columns
from tabreg.operators.quantiles import exact_quantiles
from tabreg.operators.reshape import (
    aggregate_each,
    finite_values,
    fill_missing_column_rows,
    join_groups,
    null_unless_finite,
)
from tabreg.operators.sampling import TEST, TRAIN
from tabreg.runtime import local_frame


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with `n_rows` and `n_columns`."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first `n` rows by `order_by`, or `n` arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def split_sizes(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return a single row with the feature count and total, dropped, train and test row counts."""
    split = when(all_finite(*features, label), col("split"))
    return df.select(split.alias("split")).agg(
        count("*").alias("n_rows"),
        lit(len(features)).alias("n_features"),
        count_if(isnull("split")).alias("n_dropped"),
        count_if(col("split") == TRAIN).alias("n_train"),
        count_if(col("split") == TEST).alias("n_test"),
    )


def describe_columns(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's count, missing count, mean, sample stddev, min and max in one pass.

    Also supports streaming DataFrames.
    """
    columns = numeric_columns(df.drop(*by), columns)
    return aggregate_each(
        null_unless_finite(df, columns),
        columns,
        by,
        n="count({x})",
        n_missing="count(*) - count({x})",
        mean="avg({x})",
        stddev="stddev_samp({x})",
        min_value="min({x})",
        max_value="max({x})",
    )


def describe_with_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return `describe_columns` statistics plus the exact `median_value` for groups of any size."""
    keys = [*by, "column_name"]
    quantiles = exact_quantiles(df, columns, parts=2, by=by)
    medians = quantiles.select(*keys, expr("lower / 2 + upper / 2 AS median_value"))
    return join_groups(describe_columns(df, columns, by), medians, keys, "left")


def count_invalid_values(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count the null, NaN, infinite, finite and zero values in each column."""
    return aggregate_each(
        df,
        numeric_columns(df, columns),
        n_null="count(*) - count({x})",
        n_nan="count_if(isnan({x}))",
        n_infinite="count_if(abs(double({x})) = double('Infinity'))",
        n_finite="count_if(abs(double({x})) < double('Infinity'))",
        n_zero="count_if({x} = 0)",
    )


def scaling_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean and sample stddev over 'all' rows and over 'train' rows."""
    scopes = {"all": col("value"), TRAIN: when(col("split") == TRAIN, col("value"))}
    values_df = finite_values(df, features, ["split"]).withColumns(scopes)
    stat_structs = [
        struct(
            count(scope).alias("n"),
            avg(scope).alias("mean"),
            when(is_non_constant(scope), stddev_samp(scope))
            .when(~is_non_constant(scope), 0.0)
            .alias("stddev"),
        ).alias(scope)
        for scope in scopes
    ]
    feature_stats = fill_missing_column_rows(
        values_df.groupBy("column_name").agg(*stat_structs), features, []
    )
    return (
        feature_stats.unpivot("column_name", list(scopes), "fitted_on", "record")
        .selectExpr("fitted_on", "column_name AS feature", "record.*")
        .fillna(0, ["n"])
    )


def histogram(
    df: DataFrame, columns: Sequence[str] | None = None, bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram of each column between its minimum and maximum.

    The last bin includes the maximum, and empty bins are kept. A constant column's range is
    widened by 0.5 on each side; a column without finite values produces no rows.
    """
    columns = numeric_columns(df, columns)
    values_df = null_unless_finite(df, columns)
    bounds = aggregate_each(
        values_df, columns, low="min({x})", high="max({x})"
    ).collect()
    ranges = {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, low, high in bounds
        if low is not None
    }
    edges = [
        (name, k, low + k * (high - low) / bins, low + (k + 1) * (high - low) / bins)
        for name, (low, high) in ranges.items()
        for k in range(bins)
    ]
    schema = "column_name string, bin int, lo double, hi double"
    all_bins = local_frame(df.sparkSession, edges, schema)
    if not ranges:
        return all_bins.withColumn("n", lit(0).cast("long"))

    bin_positions = {
        name: try_divide(col(sql_text.name(name)) - low, lit(high - low)) * bins
        for name, (low, high) in ranges.items()
    }
    bin_index = least(floor("value"), lit(bins - 1)).cast("int").alias("bin")
    counts = (
        finite_values(values_df.withColumns(bin_positions), list(ranges))
        .groupBy("column_name", bin_index)
        .agg(count("*").alias("n"))
    )
    return all_bins.join(broadcast(counts), ["column_name", "bin"], "left").fillna(
        0, ["n"]
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], parts: int = 32, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each column's cut points for `parts` equal-frequency bins in one pass."""
    probabilities = [k / parts for k in range(1, parts)]
    quantiles = percentile_approx("value", probabilities, sketch_accuracy(rank_error))
    return (
        finite_values(df, columns)
        .groupBy("column_name")
        .agg(count("*").alias("n"), quantiles.alias("cuts"))
        .select("column_name", "n", posexplode("cuts"))
        .selectExpr("column_name", "pos + 1 AS cut_no", "n", "col AS cut_value")
    )


def sketch_accuracy(rank_error: float) -> int:
    """Return the `percentile_approx` accuracy that limits its error to half of `rank_error`."""
    return round(2 / rank_error)


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Estimate each column's distinct count to about 1%, using 8 KB HyperLogLog sketches."""
    columns = numeric_columns(df, columns)
    # The sketch takes integers, not doubles. Adding zero normalizes -0.0 to 0.0 before hashing.
    sketch = "hll_sketch_agg(IF({x} IS NULL, NULL, xxhash64({x} + 0D)), 14)"
    return aggregate_each(
        null_unless_finite(df, columns),
        columns,
        n="count({x})",
        n_distinct=f"least(hll_sketch_estimate({sketch}), count({{x}}))",
    )
