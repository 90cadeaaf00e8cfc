"""Load the block groups in a data directory as a dataset for model training."""

from pyspark.sql import DataFrame, SparkSession

from tabreg.dataset import Dataset
from tabreg.housing import HOUSING
from tabreg.runtime import ensure_min_partitions
from tabreg.sources.tables import read_blocks


def load_usable_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usable blocks with their features and split, for aggregation-only jobs."""
    return Dataset(read_blocks(spark, data_dir), HOUSING).rows


def build_block_dataset(
    spark: SparkSession, data_dir: str, scale_on_train: bool = False
) -> Dataset:
    """Build a materialized block dataset, partitioned across all cores, for multi-pass jobs."""
    return Dataset(
        ensure_min_partitions(read_blocks(spark, data_dir)),
        HOUSING,
        scale_on_train,
        store=True,
    )
