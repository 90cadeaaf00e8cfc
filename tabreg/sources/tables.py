"""Table readers for a data directory. Each table is a file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tabreg.housing import HOUSING
from tabreg.operators.forest import NODE_SCHEMA, Forest
from tabreg.operators.revisions import drop_nearby_duplicates
from tabreg.sources import files

MEASURES_SCHEMA = ", ".join(f"{name} double" for name in HOUSING.measures)
FEED_SCHEMA = (
    "record_id bigint, block_id bigint, county_id bigint, surveyed_at timestamp, "
    f"received_at timestamp, {MEASURES_SCHEMA}, remark string"
)

# Maximum files per micro-batch. A stream processing a backlog commits after each batch.
FILES_PER_BATCH = 64


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory using its stored schema."""
    return spark.read.parquet(table_path(data_dir, table))


def read_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training snapshot, which has one row of measures per block group."""
    return read_table(spark, data_dir, "block_groups")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of new and revised block group readings, including redelivered duplicates."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "block_feed"))


def read_feed_stream(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    thin_copies: bool = False,
) -> DataFrame:
    """Read the feed as a stream, processing new files in the order they were written.

    Set `thin_copies` to drop nearby duplicates early when one reading is redelivered very often.
    """
    path = table_path(data_dir, "block_feed")
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, _, filename = path.rpartition("/")
        path = f"{files.escape_glob(parent_dir)}/{{{filename}}}"
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    feed = reader.parquet(path)
    return drop_nearby_duplicates(feed, "record_id") if thin_copies else feed


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate readings by `record_id`.

    Streaming state retains every id because duplicates can arrive arbitrarily late.
    """
    return feed.dropDuplicates(["record_id"])


def read_stored_forest(spark: SparkSession, data_dir: str) -> Forest:
    """Load the house-value forest from the `saved_forest` node table."""
    nodes = spark.read.schema(NODE_SCHEMA).parquet(table_path(data_dir, "saved_forest"))
    return Forest(nodes, HOUSING.features)
