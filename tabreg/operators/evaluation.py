"""Evaluate models and compare their metrics.

A metrics table has one row per `model_name` and `split`, with `n`, `rmse`, `mae` and `r2`.
Comparisons accept extra grouping keys in `by`, so they work on a single run or a log of many runs.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tabreg.functions import sql_text
from tabreg.functions.draws import SEED
from tabreg.functions.metrics import error_metrics
from tabreg.functions.numeric import all_finite, round_for_comparison, percent_of
from tabreg.operators.features import require_absent_columns
from tabreg.operators.sampling import TEST, TRAIN, sample_rows

LINEAR = "linear"
FOREST = "forest"
TUNED = "tuned"
OK, FALLBACK = "ok", "fallback"
METRICS = ("rmse", "mae", "r2")


def predict(
    model: Transformer, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Append the model's prediction as `output_col`, dropping its intermediate columns."""
    require_absent_columns(df, "prediction", output_col)
    prediction = col("prediction").alias(output_col)
    return model.transform(df).select(*map(sql_text.name, df.columns), prediction)


def evaluate_predictions(
    scored: DataFrame,
    label: str,
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute metrics per group.

    Rows with a non-finite label or prediction are counted only in `n_invalid`.
    """
    is_valid = all_finite(label, prediction)
    pairs = scored.select(
        *by,
        when(is_valid, expr(sql_text.as_double(label))).alias("_label"),
        when(is_valid, expr(sql_text.as_double(prediction))).alias("_prediction"),
    )
    return pairs.groupBy(*by).agg(
        count("_label").alias("n"),
        (count("*") - count("_label")).alias("n_invalid"),
        *error_metrics("_label", "_prediction"),
    )


def evaluate_models(
    models: Mapping[str, Transformer],
    df: DataFrame,
    label: str,
    by: Sequence[str] = ("split",),
) -> DataFrame:
    """Compute metrics for every model and split in a single pass over the data."""
    columns = {name: f"_prediction_{index}" for index, name in enumerate(models)}
    for name, model in models.items():
        df = predict(model, df, columns[name])
    return evaluate_columns(columns, df, label, by)


def evaluate_columns(
    columns: Mapping[str, str],
    df: DataFrame,
    label: str,
    by: Sequence[str] = ("split",),
) -> DataFrame:
    """Like `evaluate_models`, but for existing predictions, given as {model name: column}."""
    stack_args = [
        f"{sql_text.string(name)}, {sql_text.name(column)}"
        for name, column in columns.items()
    ]
    stacked = expr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (model_name, prediction)"
    )
    scored = df.select(*by, col(sql_text.name(label)).alias("_label"), stacked)
    return evaluate_predictions(scored, "_label", by=["model_name", *by]).drop(
        "n_invalid"
    )


def _pivot_metrics(
    metrics: DataFrame, by: Sequence[str], column: str, **values: str
) -> DataFrame:
    """Pivot on `column`: one row per group, one metrics struct per value (null unless `n` > 0)."""
    metrics_struct = struct("n", *METRICS)
    agg_exprs = [
        F.max(when((col(column) == value) & (col("n") > 0), metrics_struct)).alias(name)
        for name, value in values.items()
    ]
    return metrics.groupBy(*by).agg(*agg_exprs)


def _pivot_models_for_split(
    metrics: DataFrame, split: str, by: Sequence[str], **models: str
) -> DataFrame:
    return _pivot_metrics(
        metrics.filter(col("split") == split), by, "model_name", **models
    )


def comparison_table(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per model, with its train and test metrics side by side."""
    keys, splits = [*by, "model_name"], (TRAIN, TEST)
    return _pivot_metrics(metrics, keys, "split", train=TRAIN, test=TEST).select(
        *keys,
        *(zeroifnull(f"{split}.n").alias(f"n_{split}") for split in splits),
        *(
            col(f"{split}.{m}").alias(f"{split}_{m}")
            for m in METRICS
            for split in splits
        ),
    )


def pick_best_model(
    metrics: DataFrame,
    baseline: str = LINEAR,
    challenger: str = FOREST,
    by: Sequence[str] = (),
    split: str = TEST,
    margin: float = 0.0,
) -> DataFrame:
    """Select the challenger if it lowers RMSE by more than `margin`, otherwise the baseline.

    The gap is a percentage of baseline RMSE. The signed gap is positive if the challenger is better.
    """
    rmse_diff = col("baseline.rmse") - col("challenger.rmse")
    gap_pct = percent_of(rmse_diff, col("baseline.rmse"))
    return (
        _pivot_models_for_split(
            metrics, split, by, baseline=baseline, challenger=challenger
        )
        .filter(rmse_diff.isNotNull())
        .select(
            *by,
            col("baseline.rmse").alias(f"{baseline}_rmse"),
            col("challenger.rmse").alias(f"{challenger}_rmse"),
            when(rmse_diff > margin, challenger)
            .otherwise(baseline)
            .alias("best_model"),
            F.abs(gap_pct).alias("gap_pct"),
            gap_pct.alias("signed_gap_pct"),
        )
    )


def tuning_gain(
    metrics: DataFrame,
    base: str = FOREST,
    tuned: str = TUNED,
    by: Sequence[str] = (),
    tolerance: float = 0.0,
) -> DataFrame:
    """Compute test-set gains from tuning. Without a tuned model, report 'fallback' and zero gain.

    A percentage is null if its base is within `tolerance` of zero. `r2_gain_pct` flips its sign
    for a negative base, so the raw difference `r2_gain` is also returned.
    """
    tuned_missing = isnull("tuned")
    r2_gain = col("tuned.r2") - col("base.r2")
    rmse_gain = col("base.rmse") - col("tuned.rmse")
    gains = {
        "rmse_gain_pct": percent_of(rmse_gain, col("base.rmse"), tolerance),
        "r2_gain_pct": percent_of(r2_gain, col("base.r2"), tolerance),
        "r2_gain": r2_gain,
    }
    variants = {"base": col("base"), "tuned": coalesce("tuned", "base")}
    return (
        _pivot_models_for_split(metrics, TEST, by, base=base, tuned=tuned)
        .filter(isnotnull("base"))
        .select(
            *by,
            when(tuned_missing, FALLBACK).otherwise(OK).alias("status"),
            *(
                variants[name][m].alias(f"{name}_{m}")
                for m in ("rmse", "r2")
                for name in variants
            ),
            *(
                when(tuned_missing, 0.0).otherwise(gain).alias(name)
                for name, gain in gains.items()
            ),
        )
    )


def leaderboard(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank the linear, base and tuned models by test RMSE; ties go to the simpler model.

    If the tuned model is missing, its entry uses the base forest with the status 'fallback'.
    """
    entries = [
        (LINEAR, col(LINEAR), lit(OK)),
        (FOREST, col(FOREST), lit(OK)),
        (TUNED, coalesce(TUNED, FOREST), when(isnull(TUNED), FALLBACK).otherwise(OK)),
    ]
    records = [
        struct(
            round_for_comparison(test_metrics["rmse"]).alias("error"),
            lit(priority).alias("priority"),
            lit(name).alias("model_name"),
            status.alias("status"),
            test_metrics.alias("test"),
        )
        for priority, (name, test_metrics, status) in enumerate(entries)
    ]
    ranked = sort_array(
        F.filter(array(*records), lambda entry: entry["test"].isNotNull())
    )
    return (
        _pivot_models_for_split(
            metrics, TEST, by, linear=LINEAR, forest=FOREST, tuned=TUNED
        )
        .select(*by, posexplode(ranked).alias("place", "entry"))
        .select(
            *by,
            "entry.model_name",
            "entry.status",
            col("entry.test.n").alias("n_test"),
            *(col(f"entry.test.{m}").alias(f"test_{m}") for m in METRICS),
            (col("place") + 1).alias("rank_no"),
        )
    )


def predicted_vs_actual(
    scored: DataFrame,
    label: str,
    key: Sequence[str],
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Sample scored rows for a scatter plot: key, `actual`, `prediction` and `residual`."""
    actual = col(sql_text.name(label))
    return sample_rows(scored, fraction, seed, key).select(
        *map(sql_text.name, key),
        actual.alias("actual"),
        "prediction",
        (actual - col("prediction")).alias("residual"),
    )
