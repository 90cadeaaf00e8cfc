"""Jobs that turn the raw block groups into model input."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tabreg.dataset import Dataset
from tabreg.housing import HOUSING
from tabreg.operators import features, profile
from tabreg.operators.features import FEATURES, RAW_FEATURES
from tabreg.operators.sampling import TRAIN, assign_folds, sample_rows, split_rows
from tabreg.plans.blocks import build_block_dataset, load_usable_blocks
from tabreg.plans.results import doubles, doubles_schema
from tabreg.runtime import (
    run_concurrently,
    scratch_path,
    ensure_min_partitions,
    write_through,
)
from tabreg.sources.csv_files import write_reports
from tabreg.sources.models import load_model, save_model
from tabreg.sources.tables import read_blocks, read_feed, deduplicate_feed
from tabreg.workflow import stage_as_csv


def stage_and_load_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage all blocks as CSV, reload them unchanged with schema inference, and cache them."""
    blocks = ensure_min_partitions(read_blocks(spark, data_dir))
    return stage_as_csv(blocks, output_dir or scratch_path(spark, "staging"))


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five derived features for each block, with null where a value is undefined."""
    derived = features.derive(read_blocks(spark, data_dir), HOUSING.derived)
    return derived.select("block_id", *(feature.name for feature in HOUSING.derived))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble all non-ID, non-label columns into a vector, skipping rows with a null or NaN."""
    blocks = read_blocks(spark, data_dir)
    spec = features.select_features(
        blocks, HOUSING.label, HOUSING.key, ignore=["county_id"]
    )
    return features.assemble_features(blocks, spec.features).select(
        "block_id",
        vector_to_array(col(RAW_FEATURES)).alias("features"),
        col(spec.label).alias("label"),
    )


def invalid_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN, infinite and zero values per feature and label to diagnose dropped rows."""
    derived = features.derive(read_blocks(spark, data_dir), HOUSING.derived)
    return profile.count_invalid_values(derived, HOUSING.variables)


def split_and_fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each block a split and, for training blocks, a validation fold by hashing its ID."""
    blocks = assign_folds(
        split_rows(read_blocks(spark, data_dir), key=HOUSING.key), HOUSING.key
    )
    fold = when(col("split") == TRAIN, col("fold"))
    return blocks.select("block_id", "split", fold.alias("fold"))


def shape_and_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's shape and its dropped, training and test row counts."""
    blocks = read_blocks(spark, data_dir)
    sizes = (
        Dataset(blocks, HOUSING)
        .sizes()
        .withColumn("n_columns", lit(len(blocks.columns)))
    )
    return sizes.select(
        "n_rows", "n_columns", "n_features", "n_dropped", "n_train", "n_test"
    )


def sample_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of the raw blocks, independent of the split."""
    return sample_rows(read_blocks(spark, data_dir), 0.05, key=HOUSING.key)


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature means and standard deviations for all usable rows and the training set."""
    return profile.scaling_statistics(
        load_usable_blocks(spark, data_dir), HOUSING.features
    )


@doubles_schema("block_id bigint, split string", doubles(*HOUSING.features, "label"))
def prepare_train_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive features, filter, standardize and split blocks; return one column per scaled feature.

    Writes the vectors to the `sets` table and saves the fitted preprocessor and the reports.
    """
    output_dir = output_dir or scratch_path(spark, "prepared")
    dataset = build_block_dataset(spark, data_dir)
    df = dataset.scaled.select(
        "block_id", FEATURES, col(HOUSING.label).alias("label"), "split"
    )
    stored, *_ = run_concurrently(
        spark,
        lambda: write_through(df, f"{output_dir}/sets", partition_by=["split"]),
        lambda: save_model(dataset.preprocessor, f"{output_dir}/models/preprocessor"),
        lambda: write_reports(dataset.reports(), f"{output_dir}/reports"),
    )
    return features.unpack_features(stored, HOUSING.features)


@doubles_schema("record_id bigint", doubles(*HOUSING.features))
def apply_saved_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the preprocessor on training blocks only, save and reload it, then scale the feed."""
    path = f"{output_dir or scratch_path(spark, 'prepared')}/models/preprocessor"
    dataset = build_block_dataset(spark, data_dir, scale_on_train=True)
    save_model(dataset.preprocessor, path)
    feed = deduplicate_feed(read_feed(spark, data_dir))
    return features.unpack_features(load_model(path).transform(feed), HOUSING.features)
