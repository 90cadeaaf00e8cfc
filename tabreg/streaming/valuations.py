"""Score streaming readings with a fixed forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when
from pyspark.sql.streaming import DataStreamWriter

from tabreg.housing import HOUSING, READING_ORDER
from tabreg.operators.features import derive, filter_scorable_rows
from tabreg.operators.forest import Forest
from tabreg.operators.revisions import latest_per_key
from tabreg.sources.tables import (
    FILES_PER_BATCH,
    read_feed_stream,
    read_stored_forest,
    deduplicate_feed,
)
from tabreg.sources.versions import KeyedTable
from tabreg.streaming.job import StreamJob


class FeedScorer(StreamJob):
    """Appends each reading's prediction to the `valuations` table, exactly once."""

    _SCHEMA = "record_id bigint, block_id bigint, status string, prediction double"

    def __init__(
        self, spark: SparkSession, forest: Forest, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, output_dir)
        self._forest = forest
        self._path = f"{self.output_dir}/valuations"

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        scored_df = self._forest.transform(
            derive(deduplicate_feed(stream), HOUSING.derived)
        )
        status = (
            when(isnull("prediction"), "invalid").otherwise("scored").alias("status")
        )
        valuations = scored_df.select("record_id", "block_id", status, "prediction")
        return valuations.writeStream.format("parquet").option("path", self._path)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(self._path)


class BlockValues(StreamJob):
    """Upserts the prediction for each block's latest scorable reading into `block_values`.

    The upsert keeps the latest reading regardless of duplicates and arrival order, so the stream
    itself is stateless.
    """

    _SCHEMA = (
        "block_id bigint, record_id bigint, surveyed_at timestamp, prediction double"
    )

    def __init__(
        self, spark: SparkSession, forest: Forest, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, output_dir)
        self._forest = forest
        path = f"{self.output_dir}/block_values"
        self._values = KeyedTable(spark, path, self._SCHEMA, HOUSING.key, READING_ORDER)

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        scorable_df = self._forest.within_reach(filter_scorable_rows(stream, HOUSING))
        readings = scorable_df.select(*HOUSING.key, *READING_ORDER, *HOUSING.features)
        return readings.writeStream.foreachBatch(self._upsert)

    def _upsert(self, readings: DataFrame, batch_id: int) -> None:
        latest_df = latest_per_key(readings, HOUSING.key, READING_ORDER)
        self._values.upsert(self._forest.transform(latest_df), batch_id)

    def result(self) -> DataFrame:
        return self._values.read()


def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each incoming reading once with the stored forest, marking unscorable ones invalid."""
    job = FeedScorer(spark, read_stored_forest(spark, data_dir), output_dir)
    return job.catch_up(read_feed_stream(spark, data_dir, files_per_batch))


def stream_upsert_block_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each block's latest prediction. A late, older reading never replaces a newer one."""
    job = BlockValues(spark, read_stored_forest(spark, data_dir), output_dir)
    return job.catch_up(read_feed_stream(spark, data_dir, files_per_batch))
