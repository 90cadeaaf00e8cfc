"""Batch scoring and model inspection jobs that use the saved forest without retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tabreg.functions.numeric import TOLERANCE, all_finite
from tabreg.housing import HOUSING
from tabreg.operators import diagnostics, inspection
from tabreg.operators.features import derive, filter_scorable_rows, filter_usable_rows
from tabreg.operators.forest import Forest, feature_importances
from tabreg.operators.ranges import with_margins
from tabreg.operators.sampling import TEST, TRAIN, split_rows
from tabreg.runtime import scratch_path, ensure_min_partitions, write_through
from tabreg.sources.tables import read_blocks, read_stored_forest, read_table


def _load_forest_and_labelled_blocks(
    spark: SparkSession, data_dir: str
) -> tuple[Forest, DataFrame]:
    forest = read_stored_forest(spark, data_dir)
    return forest, forest.within_reach(
        filter_usable_rows(ensure_min_partitions(read_blocks(spark, data_dir)), HOUSING)
    )


def _scored_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    forest, blocks = _load_forest_and_labelled_blocks(spark, data_dir)
    return forest.transform(blocks)


def score_saved_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all blocks and overwrite `valuations`. Missing features yield a null prediction."""
    blocks = derive(
        ensure_min_partitions(read_blocks(spark, data_dir)), HOUSING.derived
    )
    scored = (
        read_stored_forest(spark, data_dir)
        .transform(blocks)
        .select("block_id", "prediction")
    )
    return write_through(
        scored, f"{output_dir or scratch_path(spark, 'scores')}/valuations"
    )


def explain_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each scorable block's prediction into a base value and feature contributions."""
    blocks = filter_scorable_rows(
        ensure_min_partitions(read_blocks(spark, data_dir)), HOUSING
    )
    features = blocks.select("block_id", *HOUSING.features)
    return read_stored_forest(spark, data_dir).explain(features).drop(*HOUSING.features)


def valuation_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for each block from its county's training residuals.

    For labelled test blocks, `covered` indicates whether the actual value is within the interval.
    """
    blocks = filter_scorable_rows(
        ensure_min_partitions(read_blocks(spark, data_dir)), HOUSING
    )
    predictions = read_stored_forest(spark, data_dir).transform(blocks)
    projected = predictions.select("block_id", "county_id", HOUSING.label, "prediction")
    scored = write_through(split_rows(projected, key=HOUSING.key)).filter(
        all_finite("prediction")
    )
    prediction = col("prediction")
    margin = col("margin")
    is_covered = F.abs(col(HOUSING.label) - prediction) <= margin + TOLERANCE
    is_labelled_test = (col("split") == TEST) & all_finite(HOUSING.label)
    return with_margins(
        scored, HOUSING.label, col("split") == TRAIN, ["county_id"]
    ).select(
        "block_id",
        "county_id",
        "prediction",
        "n_calibration",
        (prediction - margin).alias("lo"),
        (prediction + margin).alias("hi"),
        when(is_labelled_test, is_covered).alias("covered"),
    )


def saved_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances from the split gains stored in the forest's nodes."""
    return feature_importances(read_stored_forest(spark, data_dir))


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean prediction at each income level, holding all other features fixed."""
    blocks = filter_scorable_rows(
        ensure_min_partitions(read_blocks(spark, data_dir)), HOUSING
    )
    forest = read_stored_forest(spark, data_dir)
    curve = inspection.partial_dependence(forest, blocks, "med_inc", range(1, 16, 2))
    return curve.withColumn("med_inc", col("med_inc").cast("int"))


def forest_error_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error after each additional tree, to help choose the ensemble size."""
    forest, blocks = _load_forest_and_labelled_blocks(spark, data_dir)
    return inspection.error_by_tree_count(forest, blocks, HOUSING.label)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase in the forest's error when each feature is permuted."""
    forest, blocks = _load_forest_and_labelled_blocks(spark, data_dir)
    return inspection.permutation_importance(forest, blocks, HOUSING)


def error_by_zone_and_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bias and error by county, market zone and overall. Missing zones become 'unknown'."""
    zones = read_table(spark, data_dir, "counties").select("county_id", "zone_name")
    joined = _scored_blocks(spark, data_dir).join(zones, "county_id", "left")
    levels = {"zone": "zone_name", "county": "county_id"}
    return diagnostics.error_rollup(
        joined.fillna({"zone_name": "unknown"}), HOUSING.label, levels
    )


def worst_errors_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten blocks with the largest prediction errors in each county."""
    scored = _scored_blocks(spark, data_dir).withColumnRenamed(HOUSING.label, "actual")
    largest_errors = diagnostics.worst_errors(
        scored, "actual", HOUSING.key, by=["county_id"]
    )
    return largest_errors.select(
        "block_id", "county_id", "rank_no", "actual", "prediction"
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the forest's RMSE, MAE and R2 from 200 resamples."""
    scored = _scored_blocks(spark, data_dir)
    return diagnostics.bootstrap_intervals(scored, HOUSING.label, HOUSING.key)
