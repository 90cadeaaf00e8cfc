"""Streaming jobs whose results depend on the order in which records were received.

Files arrive in write order, which does not guarantee record order, so micro-batches are first
staged in an inbox table. Once the stream has caught up, the inbox is processed in steps of
ascending time. Steps are planned and checkpointed, so an interruption loses only the running step.
"""

import logging
from abc import abstractmethod
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from tabreg.errors import OutOfOrderError
from tabreg.functions.dates import MICROS_PER_HOUR
from tabreg.runtime import local_frame
from tabreg.streaming.job import StreamJob

log = logging.getLogger(__name__)

ROWS_PER_STEP = 100_000_000

_STEP_SCHEMA = (
    "number bigint, first_batch bigint, last_batch bigint, start bigint, end bigint"
)


class _Step(NamedTuple):
    """The records in a range of batches that were received from `start` to `end`, inclusive."""

    number: int = -1
    first_batch: int = -1
    last_batch: int = -1
    start: int = -(2**63)
    end: int = -(2**63)


class OrderedJob(StreamJob):
    """Passes records to `advance` ordered by `time` (microseconds), regardless of file order.

    A step covers whole hours, and spans several only if it stays within `rows_per_step`. The
    latest processed time is the high-water mark. New records below it are late: they raise
    `OutOfOrderError`, or are written to the `quarantine` table if `quarantine_late` is set.
    A continuously running job processes each batch immediately, so its files must arrive in order.
    """

    def __init__(
        self,
        spark: SparkSession,
        record_schema: str,
        output_dir: str | None = None,
        rows_per_step: int = ROWS_PER_STEP,
        quarantine_late: bool = False,
    ) -> None:
        super().__init__(spark, output_dir)
        self._rows_per_step = rows_per_step
        self._quarantine_late = quarantine_late
        self._catching_up = False
        self._inbox = self.table("inbox", f"{record_schema}, came_in bigint")
        self._plans = self.table("plans", _STEP_SCHEMA)
        self._done = self.table("steps", _STEP_SCHEMA)
        self.quarantine = self.table("quarantine", record_schema)

    @abstractmethod
    def records(self, stream: DataFrame) -> DataFrame:
        """Return the stream deduplicated and projected to `record_schema`."""

    @abstractmethod
    def advance(self, records: DataFrame, step: int) -> None:
        """Process the next step's records. Must be idempotent, as a step may be replayed."""

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        return self.records(stream).writeStream.foreachBatch(self._receive)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        self._catching_up = True
        try:
            self.consume(stream)
        finally:
            self._catching_up = False
        self._work_off_inbox()
        return self.result()

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        # Reuse the slots of processed batches, so the inbox holds only one backlog.
        slot = max(batch_id - self._finish_plan().last_batch - 1, 0)
        tagged_df = batch_df.withColumn("came_in", lit(batch_id).cast("bigint"))
        self._inbox.write(tagged_df.sortWithinPartitions("time"), slot)
        if not self._catching_up:
            self._work_off_inbox()

    def _work_off_inbox(self) -> None:
        last_step = self._finish_plan()
        first_batch = last_step.last_batch + 1
        is_late = col("time") < last_step.end
        pending_df = self._inbox.read().filter(col("came_in") >= first_batch)
        hourly_stats = sorted(
            pending_df.groupBy(
                expr(f"time DIV {MICROS_PER_HOUR}"), is_late.alias("is_late")
            )
            .agg(
                F.min("time").alias("start"),
                F.max("time").alias("end"),
                F.max("came_in").alias("batch"),
                count("*").alias("n"),
            )
            .collect(),
            key=lambda hour: hour.start,
        )
        if not hourly_stats:
            return
        if n_late := sum(hour.n for hour in hourly_stats if hour.is_late):
            if not self._quarantine_late:
                raise OutOfOrderError(
                    f"{n_late} new records are older than some already used"
                )
            log.warning("%d records came too late, and are quarantined", n_late)
            self.quarantine.write(pending_df.filter(is_late), first_batch)

        batch_range = first_batch, max(hour.batch for hour in hourly_stats)
        steps = [
            _Step(last_step.number + 1, *batch_range, last_step.end, last_step.end)
        ]
        n_rows = 0
        for hour in (hour for hour in hourly_stats if not hour.is_late):
            if n_rows and n_rows + hour.n > self._rows_per_step:
                steps.append(_Step(steps[-1].number + 1, *batch_range, hour.start))
                n_rows = 0
            steps[-1] = steps[-1]._replace(end=hour.end)
            n_rows += hour.n
        self._plans.write(_step_table(self.spark, steps), first_batch)
        self._take(steps)

    def _finish_plan(self) -> _Step:
        """Run any steps left incomplete by an interruption, and return the last planned step."""
        steps = sorted(_Step(*row) for row in self._plans.latest().collect())
        completed = set(self._done.versions())
        self._take([step for step in steps if step.number not in completed])
        return steps[-1] if steps else _Step()

    def _take(self, steps: list[_Step]) -> None:
        for step in steps:
            records = self._inbox.read().filter(
                col("came_in").between(step.first_batch, step.last_batch)
                & col("time").between(step.start, step.end)
            )
            with self.staging():
                self.advance(records.drop("came_in"), step.number)
            self._done.write(_step_table(self.spark, [step]), step.number)


def _step_table(spark: SparkSession, steps: list[_Step]) -> DataFrame:
    return local_frame(spark, steps, _STEP_SCHEMA).coalesce(1)
