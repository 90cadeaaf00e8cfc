"""Base class for starting, resuming and stopping streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabreg.runtime import reusing_scratch, scratch_path
from tabreg.sources.versions import VersionedTable

# Deduplication state holds every record id and can outgrow the heap. RocksDB keeps it on disk, and
# changelog checkpointing avoids re-uploading it with each batch.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under `output_dir`."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.output_dir = output_dir or scratch_path(spark, type(self).__name__)

    @abstractmethod
    def sink(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer. It must be idempotent, as batches can be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""

    def table(self, name: str, schema: str) -> VersionedTable:
        """Return a table under `output_dir` with one version per batch."""
        return VersionedTable(self.spark, f"{self.output_dir}/{name}", schema, "batch")

    def staging(self) -> AbstractContextManager[None]:
        """Stage a batch's intermediate tables in paths that the next batch overwrites."""
        return reusing_scratch(f"{self.output_dir}/staging")

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job, with a trigger such as `processingTime="1 minute"`."""
        writer = self.sink(stream).option(
            "checkpointLocation", f"{self.output_dir}/checkpoint"
        )
        with _with_default_conf(self.spark, _STATE_STORE_DEFAULTS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def consume(self, stream: DataFrame) -> None:
        """Process all available data in micro-batches, then stop the query."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the result."""
        self.consume(stream)
        return self.result()
