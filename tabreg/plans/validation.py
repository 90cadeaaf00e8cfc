"""Jobs that refit the models under different conditions to assess their robustness."""

from pyspark.sql import DataFrame, SparkSession

from tabreg.functions.dates import utc_month
from tabreg.housing import HOUSING
from tabreg.operators import linear_family, validation
from tabreg.operators.features import filter_usable_rows
from tabreg.plans.blocks import build_block_dataset, load_usable_blocks
from tabreg.plans.results import doubles, doubles_schema
from tabreg.sources.tables import read_feed, deduplicate_feed


@doubles_schema("penalty double, term string, coefficient double")
def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's coefficients for penalties from 1 down to 0.001."""
    penalties = (1.0, 0.3, 0.1, 0.03, 0.01, 0.003, 0.001)
    return linear_family.regularization_path(
        load_usable_blocks(spark, data_dir), HOUSING, penalties
    )


@doubles_schema("round_no int, feature string", doubles("train_rmse", "test_rmse"))
def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a linear model with up to ten features using greedy forward selection."""
    return linear_family.select_forward(load_usable_blocks(spark, data_dir), HOUSING)


@doubles_schema(
    "county_id bigint, n_train bigint, n_test bigint",
    doubles("train_rmse", "test_rmse", "overall_test_rmse"),
)
def county_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net per county with 30+ training rows and compare it to the global model."""
    return linear_family.fit_per_group(
        load_usable_blocks(spark, data_dir), HOUSING, "county_id"
    )


@doubles_schema(
    "fold int, n_counties bigint, n_rows bigint", doubles("linear_rmse", "forest_rmse")
)
def county_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate both models on held-out counties to measure generalization to new areas."""
    folds = validation.group_holdout(
        build_block_dataset(spark, data_dir).rows, HOUSING, "county_id"
    )
    return folds.withColumnRenamed("n_groups", "n_counties")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors after fitting on 10, 25, 50 and 100% of the training set."""
    return validation.learning_curve(build_block_dataset(spark, data_dir).rows, HOUSING)


@doubles_schema(
    "n_features int, feature_names string, n_test bigint",
    doubles("test_rmse", "test_mae", "test_r2"),
)
def refit_on_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how refitting on only the forest's top ten features affects test metrics."""
    return validation.refit_on_top_features(
        build_block_dataset(spark, data_dir).rows, HOUSING
    )


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining: fit on all records received before each month, test on it."""
    feed = deduplicate_feed(filter_usable_rows(read_feed(spark, data_dir), HOUSING))
    feed_with_month = feed.withColumn("received_month", utc_month("received_at"))
    return linear_family.backtest(feed_with_month, HOUSING, "received_month")
