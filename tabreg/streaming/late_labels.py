"""Match predictions for unlabelled readings with late-arriving labels.

A stream-stream join would match each request with every later label for its block, and per-key
state would send a hot block to a single task. Instead, each step matches new and pending requests
in one ordered scan that can split any block across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from tabreg.functions.dates import MICROS_PER_HOUR
from tabreg.functions.numeric import all_finite
from tabreg.housing import HOUSING
from tabreg.operators.features import derive
from tabreg.operators.forest import Forest
from tabreg.operators.ordering import fill_forward
from tabreg.sources.tables import (
    FILES_PER_BATCH,
    read_feed_stream,
    read_stored_forest,
    deduplicate_feed,
)
from tabreg.streaming.ordered import OrderedJob

_PAIR_SCHEMA = "record_id bigint, block_id bigint, prediction double, answer_record_id bigint, actual double"
# An event is a request or a label, and `time` is its arrival time in microseconds.
# For a label, `answer` holds the event's own values.
_EVENT_SCHEMA = (
    "record_id bigint, block_id bigint, time bigint, is_request boolean, prediction double, "
    "answer struct<block_id: bigint, time: bigint, record_id: bigint, actual: double>"
)


class LateLabelMatcher(OrderedJob):
    """Matches each scored, unlabelled reading with its block's next label within `wait_hours`.

    Ties between labels with the same arrival time are broken by lowest id and may span two
    deliveries. A pair is therefore written to `pairs` only once the stream has advanced past its
    label. Until then it stays in `waiting`, along with unmatched requests that have not expired.
    `ordering` is forwarded to `OrderedJob`.
    """

    def __init__(
        self,
        spark: SparkSession,
        forest: Forest,
        output_dir: str | None = None,
        wait_hours: int = 720,
        **ordering,
    ) -> None:
        super().__init__(spark, _EVENT_SCHEMA, output_dir, **ordering)
        self._forest = forest
        self._deadline = col("time") + wait_hours * MICROS_PER_HOUR
        self._pairs = self.table("pairs", _PAIR_SCHEMA)
        self._waiting = self.table("waiting", _EVENT_SCHEMA)

    def records(self, stream: DataFrame) -> DataFrame:
        scored = self._forest.transform(
            derive(deduplicate_feed(stream), HOUSING.derived)
        )
        label = struct(
            "block_id", "time", "record_id", col(HOUSING.label).alias("actual")
        )
        return (
            scored.withColumn("time", unix_micros("received_at"))
            .withColumn("answer", when(all_finite(HOUSING.label), label))
            .withColumn("is_request", isnull("answer"))
            .select(
                "record_id", "block_id", "time", "is_request", "prediction", "answer"
            )
        )

    def advance(self, records: DataFrame, step: int) -> None:
        new_events = records.filter("NOT is_request OR prediction IS NOT NULL")
        events = self._with_next_labels(
            self._waiting.latest(before=step).union(new_events)
        )
        max_time = lit(events.agg(F.max("time")).first()[0]).cast("bigint")
        is_final = coalesce(col("answer.time"), self._deadline) < max_time
        self._pairs.write(_pairs(events.filter(is_final)), step)
        self._waiting.write(events.filter(~is_final), step)

    def _with_next_labels(self, events: DataFrame) -> DataFrame:
        """Attach the block's next label to each request by forward-filling in reverse time order."""
        # Requests sort first at equal timestamps, so they only match strictly later labels.
        desc_order = [
            desc(name) for name in ("block_id", "time", "is_request", "record_id")
        ]
        label = col("answer")
        unmatched = events.withColumn("answer", when(~col("is_request"), label))
        is_match = (label["block_id"] == col("block_id")) & (
            label["time"] <= self._deadline
        )
        filled = fill_forward(unmatched, desc_order, "answer")
        return filled.withColumn("answer", when(is_match, label))

    def result(self) -> DataFrame:
        committed = self._waiting.versions()
        return self._pairs.read(committed).union(
            _pairs(self._waiting.read(committed[-1:]))
        )


def _pairs(events: DataFrame) -> DataFrame:
    return events.filter("is_request AND answer IS NOT NULL").selectExpr(
        "record_id",
        "block_id",
        "prediction",
        "answer.record_id answer_record_id",
        "answer.actual",
    )


def stream_match_late_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match each unlabelled reading's prediction with its block's next label within 30 days."""
    job = LateLabelMatcher(spark, read_stored_forest(spark, data_dir), output_dir)
    return job.catch_up(read_feed_stream(spark, data_dir, files_per_batch))
