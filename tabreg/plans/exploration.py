"""Exploratory data analysis jobs, run before model training."""

from pyspark.sql import DataFrame, SparkSession

from tabreg.dataset import Dataset
from tabreg.functions.dates import utc_month
from tabreg.housing import HOUSING
from tabreg.operators import correlation, drift, profile
from tabreg.operators.features import derive
from tabreg.plans.blocks import load_usable_blocks
from tabreg.sources.tables import read_blocks, read_feed, read_table, deduplicate_feed
from tabreg.workflow import explore


def preview_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten blocks with the lowest IDs as a deterministic preview."""
    return profile.preview(read_blocks(spark, data_dir), order_by=HOUSING.key)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each raw measure."""
    return profile.describe_columns(read_blocks(spark, data_dir), HOUSING.measures)


def describe_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each measure by county, including the exact median."""
    blocks = read_blocks(spark, data_dir)
    return profile.describe_with_medians(
        blocks, HOUSING.measures, ["county_id"]
    ).select(
        "county_id",
        "column_name",
        "n",
        "mean",
        "stddev",
        "min_value",
        "median_value",
        "max_value",
    )


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each raw measure."""
    return profile.histogram(read_blocks(spark, data_dir), HOUSING.measures)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's cardinality to distinguish categorical from continuous columns."""
    return profile.approx_distinct(read_blocks(spark, data_dir), HOUSING.measures)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cut points for 32 equal-frequency bins, within 0.1% rank error."""
    features_df = derive(read_blocks(spark, data_dir), HOUSING.derived)
    quantiles = profile.approx_quantiles(features_df, HOUSING.features)
    return quantiles.withColumnRenamed("column_name", "feature")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between all raw measures, excluding missing values pairwise."""
    return correlation.correlation_matrix(
        read_blocks(spark, data_dir), HOUSING.measures
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw and derived features by their signed correlation with the house value."""
    features_df = derive(read_blocks(spark, data_dir), HOUSING.derived)
    return correlation.target_correlations(
        features_df, HOUSING.label, HOUSING.variables
    )


def target_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each input's rank correlation with the house value, which is robust to outliers."""
    blocks = read_blocks(spark, data_dir)
    return correlation.target_rank_correlations(blocks, HOUSING.label, HOUSING.inputs)


def wide_vector_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the vector dimensions in the `embeddings` table."""
    return correlation.vector_correlations(
        read_table(spark, data_dir, "embeddings"), "embedding"
    )


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart data for a 50-bin label histogram and for correlations.

    The histogram uses a 10% sample of the training set; the correlations use a 5% raw sample.
    """
    return explore(Dataset(read_blocks(spark, data_dir), HOUSING))


def train_test_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the train and test distributions of each feature and the label."""
    return drift.split_balance(load_usable_blocks(spark, data_dir), HOUSING.variables)


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift (population stability index) against the training blocks."""
    readings = deduplicate_feed(
        read_feed(spark, data_dir).filter("surveyed_at IS NOT NULL")
    )
    monthly_df = readings.withColumn("survey_month", utc_month("surveyed_at"))
    blocks = read_blocks(spark, data_dir)
    return drift.population_stability(
        blocks, monthly_df, HOUSING.inputs, "survey_month"
    )
