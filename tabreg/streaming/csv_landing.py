"""Ingest CSV files as they arrive in a landing directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
)
from pyspark.sql.streaming import DataStreamWriter

from tabreg.functions import sql_text
from tabreg.runtime import cached, broadcast_if_small, write_through
from tabreg.sources import deliveries
from tabreg.sources.tables import FILES_PER_BATCH
from tabreg.streaming.job import StreamJob

_LINE = "file_id bigint, line_no bigint"
_TALLY_SCHEMA = "file_id bigint, header_valid boolean, n_accepted bigint, n_rejected bigint, n_skipped bigint"


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    file_id_pattern: str = r"(\d+)[^/\d]*$",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the lines of all files under `landing_dir`. Large files are split across tasks.

    `file_id_pattern` extracts the id from the path; by default, the last number in the file name.
    """
    reader = spark.readStream.options(
        lineSep="\n", recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    path = col("_metadata.file_path")
    file_id = regexp_extract(path, file_id_pattern, 1).try_cast("bigint")
    missing_id_error = raise_error(concat(lit("no file id in "), path))
    return reader.text(landing_dir).select(
        coalesce(file_id, missing_id_error).alias("file_id"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def number_lines(batch: DataFrame) -> DataFrame:
    """Add `line_no` to the output of `read_landing` without shuffling a whole file to one task.

    Lines are numbered within each file split, then offset by the line counts of the preceding
    splits.
    """
    split_key = ["file_id", "split_start"]
    indexed = write_through(batch.withColumn("counter", monotonically_increasing_id()))
    window = Window.partitionBy("file_id").orderBy("split_start")
    offsets = (
        indexed.groupBy(*split_key)
        .agg(count("*").alias("lines"), F.max("counter").alias("last"))
        .select(*split_key, (F.sum("lines").over(window) - col("last")).alias("offset"))
    )
    with_offsets = indexed.join(broadcast_if_small(offsets), split_key)
    return with_offsets.selectExpr(
        "file_id", "counter + offset AS line_no", "line_text"
    )


class CsvLoader(StreamJob):
    """Appends each file's lines to `rows` or `quarantine`, and its counts to `tally`, exactly once.

    Lines are validated by `deliveries.classify_lines` against the header names in `columns`.
    """

    def __init__(
        self,
        spark: SparkSession,
        columns: Mapping[str, str],
        output_dir: str | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self._columns = columns
        value_schema = ", ".join(
            f"{sql_text.name(name)} double" for name in columns.values()
        )
        self.rows = self.table("rows", f"{_LINE}, {value_schema}")
        self.quarantine = self.table(
            "quarantine", f"{_LINE}, line_text string, reason string"
        )
        self.tally = self.table("tally", _TALLY_SCHEMA)

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._load)

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        with (
            self.staging(),
            cached(
                deliveries.classify_lines(number_lines(batch), self._columns)
            ) as classified,
        ):
            self.rows.write(
                deliveries.accepted_rows(classified, self._columns), batch_id
            )
            self.quarantine.write(deliveries.rejected_lines(classified), batch_id)
            self.tally.write(deliveries.count_verdicts_per_file(classified), batch_id)

    def result(self) -> DataFrame:
        return self.tally.read()
