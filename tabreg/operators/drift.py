"""Measure per-column distribution drift between two datasets."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    count,
    expr,
    lit,
    log,
    zip_with,
)

from tabreg.operators.ordering import summarize_running_sum
from tabreg.operators.quantiles import exact_quantiles
from tabreg.operators.reshape import finite_values, fill_missing_column_rows
from tabreg.operators.sampling import TEST, TRAIN
from tabreg.runtime import materialize_report

# Added to every bin's count, so that an empty bin doesn't make the stability index infinite.
_SMOOTHING = 0.5


def split_balance(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's train and test counts, means and exact Kolmogorov-Smirnov distance."""
    splits = (TRAIN, TEST)
    values = finite_values(df, columns, ["split"])
    split_stats = materialize_report(
        values.groupBy("column_name").agg(
            *(expr(f"count_if(split = '{split}') AS n_{split}") for split in splits),
            *(
                expr(f"avg(IF(split = '{split}', value, NULL)) AS {split}_mean")
                for split in splits
            ),
        )
    )
    # `step` is each value's contribution to the difference between the two empirical CDFs.
    cdf_steps = (
        values.groupBy("column_name", "value")
        .agg(*(expr(f"count_if(split = '{split}') AS {split}") for split in splits))
        .join(
            broadcast(split_stats.filter("n_train > 0 AND n_test > 0")), "column_name"
        )
        .selectExpr("column_name", "value", "train / n_train - test / n_test AS step")
    )
    ks_sql = "least(max(greatest(offset + high, -offset - low, 0D)), 1D) AS max_gap"
    range_stats = summarize_running_sum(
        cdf_steps,
        ["column_name"],
        "value",
        "step",
        low="min(running)",
        high="max(running)",
    )
    ks_distances = range_stats.groupBy("column_name").agg(expr(ks_sql))
    report = split_stats.join(broadcast(ks_distances), "column_name", "left")
    return fill_missing_column_rows(report, columns, ["n_train", "n_test"])


def population_stability(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    period: str,
    bins: int = 10,
) -> DataFrame:
    """Compute the count, mean and population stability index (`psi`) per column and period.

    Bin edges are the baseline's exact quantiles. `psi` is null if the baseline has no values.
    """
    sorted_quantiles = "sort_array(collect_list(struct(cut_no, lower, n_up_to)))"
    expected = materialize_report(
        exact_quantiles(baseline, columns, bins)
        .groupBy("column_name", "n")
        .agg(
            expr(f"{sorted_quantiles}.lower AS cuts"),
            expr(f"{sorted_quantiles}.n_up_to AS up_to"),
        )
        .select("column_name", "cuts", _bin_shares(bins).alias("expected"))
    )
    cumulative_counts = array(
        *(expr(f"count_if(value <= cuts[{k}])") for k in range(bins - 1))
    )
    observed = (
        finite_values(current, columns, [period])
        .join(broadcast(expected.drop("expected")), "column_name", "left")
        .groupBy(period, "column_name")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            cumulative_counts.alias("up_to"),
        )
    )
    terms = zip_with(_bin_shares(bins), "expected", lambda p, q: (p - q) * log(p / q))
    psi = aggregate(terms, lit(0.0), lambda total, term: total + term)
    joined = observed.join(broadcast(expected.drop("cuts")), "column_name", "left")
    return joined.select(period, "column_name", "n", "mean", psi.alias("psi"))


def _bin_shares(bins: int) -> Column:
    """Compute smoothed bin proportions from the cumulative counts `up_to` and the total `n`."""
    cumulative_counts = ["0", *(f"up_to[{k}]" for k in range(bins - 1)), "n"]
    proportions = (
        f"({high} - {low} + {_SMOOTHING}D) / (n + {_SMOOTHING * bins}D)"
        for low, high in pairwise(cumulative_counts)
    )
    return expr(f"array({', '.join(proportions)})")
