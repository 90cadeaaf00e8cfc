"""Jobs that fit the two base models on the block groups, then apply or save them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabreg.housing import HOUSING
from tabreg.operators.evaluation import (
    FOREST,
    LINEAR,
    METRICS,
    predict,
    predicted_vs_actual,
)
from tabreg.operators.forest import feature_importances, top_features
from tabreg.operators.forest_export import load_forest_pipeline
from tabreg.operators.forest_training import fit_forest
from tabreg.operators.linear import PENALTY
from tabreg.operators.linear_family import regularization_path, solve_linear
from tabreg.operators.sampling import filter_train_rows
from tabreg.plans.blocks import build_block_dataset, load_usable_blocks
from tabreg.plans.results import doubles, doubles_schema
from tabreg.runtime import run_concurrently, scratch_path, write_through
from tabreg.sources.csv_files import write_reports
from tabreg.sources.models import load_model
from tabreg.sources.tables import read_feed, deduplicate_feed
from tabreg.workflow import compare_models, train_models

_SCORED_ROWS = "block_id bigint, split string, label double, prediction double"


@doubles_schema("term string, coefficient double")
def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elastic net's intercept and its coefficient for each standardized feature."""
    return regularization_path(load_usable_blocks(spark, data_dir), HOUSING, [PENALTY])


@doubles_schema(_SCORED_ROWS)
def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic net and score all training and test blocks."""
    blocks = load_usable_blocks(spark, data_dir)
    scored = predict(solve_linear(filter_train_rows(blocks), HOUSING), blocks)
    return scored.withColumn("label", col(HOUSING.label))


@doubles_schema(_SCORED_ROWS)
def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest (100 trees, depth 10) and score all training and test blocks."""
    dataset = build_block_dataset(spark, data_dir)
    scored = predict(fit_forest(dataset.train, HOUSING), dataset.rows)
    return scored.withColumn("label", col(HOUSING.label))


@doubles_schema("rank_no int, feature string, importance double")
def forest_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return its top ten features by importance."""
    forest = fit_forest(build_block_dataset(spark, data_dir).train, HOUSING)
    return top_features(feature_importances(forest))


@doubles_schema("block_id bigint", doubles("actual", "prediction", "residual"))
def predicted_vs_actual_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forest predictions and actual values for a 10% sample of the test blocks."""
    dataset = build_block_dataset(spark, data_dir)
    scored = predict(fit_forest(dataset.train, HOUSING), dataset.test)
    return predicted_vs_actual(scored, HOUSING.label, HOUSING.key)


@doubles_schema("model_name string, split string, n bigint", doubles(*METRICS))
def train_base_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the elastic net and the forest, and evaluate each on both splits.

    Saves both models, the forest's test predictions and its top features.
    """
    output_dir = output_dir or scratch_path(spark, "base-models")
    run = train_models(build_block_dataset(spark, data_dir))
    run_concurrently(
        spark,
        lambda: write_through(run.scored_test(), f"{output_dir}/scored_test"),
        lambda: run.save(f"{output_dir}/models"),
        lambda: write_reports(
            {"feature_importance": run.top_features()}, f"{output_dir}/reports"
        ),
    )
    return run.metrics


@doubles_schema(
    "model_name string, n_train bigint, n_test bigint",
    doubles("train_rmse", "test_rmse", "train_mae", "test_mae", "train_r2", "test_r2"),
    "is_best boolean, gap_pct double",
)
def compare_and_save_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train both models, select the best, and write the comparison and importance reports."""
    run = train_models(build_block_dataset(spark, data_dir))
    return compare_models(run, output_dir or scratch_path(spark, "comparison"))


@doubles_schema(
    "record_id bigint, block_id bigint",
    doubles(f"{LINEAR}_prediction", f"{FOREST}_prediction"),
)
def save_reload_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save both models, then score the raw feed using only the reloaded models."""
    model_dir = f"{output_dir or scratch_path(spark, 'base-models')}/models"
    paths = train_models(build_block_dataset(spark, data_dir)).save(model_dir)
    models = run_concurrently(
        spark,
        lambda: load_model(paths[LINEAR]),
        lambda: load_forest_pipeline(spark, paths[FOREST]),
    )
    feed = deduplicate_feed(read_feed(spark, data_dir))
    for name, model in zip((LINEAR, FOREST), models):
        feed = predict(model, feed, f"{name}_prediction")
    return feed
