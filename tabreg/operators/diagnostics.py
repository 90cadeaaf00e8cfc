"""Error analysis and metric confidence intervals. Labels and predictions must be finite."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    grouping,
    least,
    lit,
    min_by,
    percentile_approx,
    row_number,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from tabreg.functions.draws import SEED, poisson_weight
from tabreg.functions.metrics import bias, error_metrics, rmse, is_non_constant
from tabreg.functions.numeric import TOLERANCE, round_for_comparison
from tabreg.operators.evaluation import METRICS
from tabreg.operators.ordering import running_counts
from tabreg.operators.profile import sketch_accuracy


def _absolute_error(label: str, prediction: str) -> Column:
    return F.abs(col(label) - col(prediction))


def density_grid(
    scored: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str],
    bins_per_unit: int = 10,
    num_bins: int = 50,
) -> DataFrame:
    """Compute a 2D histogram of label against prediction, with bins starting at zero.

    Out-of-range values are clamped to the edge bins. `share` is a bin's fraction of its group.
    """

    def bin_index(column: str) -> Column:
        clamped = least(
            greatest(col(column) * bins_per_unit, lit(0)), lit(num_bins - 1)
        )
        return clamped.cast("int").alias(f"{column}_cell")

    counts = scored.groupBy(*by, bin_index(label), bin_index(prediction)).agg(
        count("*").alias("n")
    )
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy(*by))
    )


def calibration(
    scored: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str],
    tie_break: Sequence[str],
) -> DataFrame:
    """Compare mean prediction and mean label by exact prediction decile within each group."""
    rows = scored.select(*by, prediction, *tie_break, label, lit(1).alias("rows"))
    decile = expr("int((running_rows - 1) * 10 DIV total_rows) + 1").alias("decile")
    return (
        running_counts(rows, by, [prediction, *tie_break], ["rows"])
        .groupBy(*by, decile)
        .agg(
            count("*").alias("n"),
            F.min(prediction).alias(f"min_{prediction}"),
            F.max(prediction).alias(f"max_{prediction}"),
            avg(prediction).alias(f"mean_{prediction}"),
            avg(label).alias(f"mean_{label}"),
            rmse(label, prediction).alias("rmse"),
        )
    )


def paired_errors(
    scored: DataFrame,
    label: str,
    prediction: str,
    key: Sequence[str],
    by: Sequence[str],
    baseline: str,
    challenger: str,
) -> DataFrame:
    """Compare two models, identified by `model_name`, row by row on the keys both have scored.

    `lead` is the baseline's absolute error minus the challenger's. Pairing rows by aggregation
    takes one shuffle and counts duplicates once.
    """

    def model_error(model_name: str) -> Column:
        return F.max(
            when(col("model_name") == model_name, _absolute_error(label, prediction))
        )

    error_diff = col("lead")
    return (
        scored.filter(col("model_name").isin(baseline, challenger))
        .groupBy(*by, *key)
        .agg((model_error(baseline) - model_error(challenger)).alias("lead"))
        .filter(error_diff.isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n_pairs"),
            count_if(error_diff > TOLERANCE).alias(f"{challenger}_wins"),
            count_if(error_diff < -TOLERANCE).alias(f"{baseline}_wins"),
            count_if(F.abs(error_diff) <= TOLERANCE).alias("n_ties"),
            avg(error_diff).alias("mean_lead"),
            (stddev_samp(error_diff) / sqrt(count("*"))).alias("std_error"),
        )
    )


def error_percentiles(
    scored: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.002,
) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of each group's absolute errors."""
    error = _absolute_error(label, prediction)
    estimates = percentile_approx(
        error, [p / 100 for p in percentiles], sketch_accuracy(rank_error)
    )
    return scored.groupBy(*by).agg(
        count("*").alias("n"),
        *(
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
        F.max(error).alias("max_error"),
    )


def error_rollup(scored: DataFrame, label: str, levels: dict[str, str]) -> DataFrame:
    """Roll up bias and error metrics over `levels`, given as {grain: column} from coarse to fine.

    The grand total has the grain 'all'.
    """
    grain = lit("all")
    for name, column in levels.items():
        grain = when(grouping(column) == 0, name).otherwise(grain)
    return (
        scored.rollup(*levels.values())
        .agg(
            grain.alias("grain"),
            count("*").alias("n"),
            bias(label).alias("bias"),
            *error_metrics(label),
        )
        .select("grain", *levels.values(), "n", "bias", *METRICS)
    )


def worst_errors(
    scored: DataFrame, label: str, key: Sequence[str], by: Sequence[str], k: int = 10
) -> DataFrame:
    """Return each group's top `k` rows by absolute error, with their rank in `rank_no`.

    Spark keeps only each task's top `k` before the shuffle, so skewed groups are not a problem.
    """
    error = round_for_comparison(_absolute_error(label, "prediction"))
    rank = row_number().over(Window.partitionBy(*by).orderBy(error.desc(), *key))
    return scored.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def bootstrap_intervals(
    scored: DataFrame,
    label: str,
    key: Sequence[str],
    resamples: int = 200,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute each metric's exact value and its percentile bootstrap confidence interval.

    Each resample gives every row a Poisson weight hashed from its key (Hanley and MacGibbon, 2006),
    so all resamples are aggregated in one pass without shuffling the input rows.
    """
    # Center the labels first to avoid catastrophic cancellation when computing their variance.
    label_mean = scored.agg(avg(label)).first()[0] or 0.0
    resample = col("resample")
    bootstrap_weight = poisson_weight(xxhash64("row_hash", resample))
    weighted = (
        scored.select(
            xxhash64(lit(seed), *key).alias("row_hash"),
            _absolute_error(label, "prediction").alias("error"),
            (col(label) - label_mean).alias("label"),
        )
        .withColumn("resample", explode(sequence(lit(0), lit(resamples))))
        .withColumn("weight", when(resample == 0, 1).otherwise(bootstrap_weight))
        .filter("weight > 0")
    )

    def weighted_mean(sql: str) -> Column:
        return expr(f"sum(weight * {sql}) / sum(weight)")

    variance = weighted_mean("label * label") - weighted_mean("label") * weighted_mean(
        "label"
    )
    metrics = weighted.groupBy(resample).agg(
        F.sum("weight").alias("n"),
        sqrt(weighted_mean("error * error")).alias("rmse"),
        weighted_mean("error").alias("mae"),
        when(
            is_non_constant("label"),
            1 - try_divide(weighted_mean("error * error"), variance),
        ).alias("r2"),
    )
    tail = (1 - confidence) / 2
    bounds = F.percentile(when(resample > 0, col("value")), [tail, 1 - tail])
    return (
        metrics.unpivot(["resample", "n"], list(METRICS), "metric", "value")
        .groupBy("metric")
        .agg(
            min_by("n", resample).alias("n"),
            min_by("value", resample).alias("metric_value"),
            bounds[0].alias("lo"),
            bounds[1].alias("hi"),
        )
    )
