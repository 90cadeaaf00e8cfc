"""Running summaries of all readings, republished after each batch.

Each job keeps only a few rows of aggregates, so the cost per batch does not grow with the history.
No watermarks are used, so late readings are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from tabreg.errors import NoTrainingRows
from tabreg.functions import metrics
from tabreg.functions.dates import gap_exceeds_hours, utc_day
from tabreg.housing import HOUSING
from tabreg.kernels.least_squares import elastic_net
from tabreg.operators.features import filter_usable_rows
from tabreg.operators.forest import Forest
from tabreg.operators.linear import MIX, PENALTY, terms
from tabreg.operators.linear_family import fetch_moments
from tabreg.operators.moments import (
    MOMENTS_SCHEMA,
    as_vector,
    merge_moments,
    vector_moments,
)
from tabreg.operators.profile import describe_columns
from tabreg.operators.reshape import fill_missing_column_rows
from tabreg.runtime import local_frame
from tabreg.sources.tables import (
    FILES_PER_BATCH,
    read_feed_stream,
    read_stored_forest,
    deduplicate_feed,
)
from tabreg.streaming.job import StreamJob


class DailyError(StreamJob):
    """Publishes the forest's error metrics per UTC survey day to the `daily_error` table.

    Readings delayed by more than `late_after_hours` are counted but excluded from the metrics.
    """

    _SCHEMA = (
        "survey_day date, n bigint, n_late bigint, bias double, rmse double, mae double"
    )

    def __init__(
        self,
        spark: SparkSession,
        forest: Forest,
        output_dir: str | None = None,
        late_after_hours: int = 168,
    ) -> None:
        super().__init__(spark, output_dir)
        self._forest = forest
        self._late_after_hours = late_after_hours
        self._days = self.table("daily_error", self._SCHEMA)

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        readings = filter_usable_rows(stream.filter("surveyed_at IS NOT NULL"), HOUSING)
        scored = self._forest.transform(
            deduplicate_feed(self._forest.within_reach(readings))
        )
        is_late = gap_exceeds_hours(
            "surveyed_at", "received_at", self._late_after_hours
        )
        errors = [
            m("on_time").alias(m.__name__)
            for m in (metrics.bias, metrics.rmse, metrics.mae)
        ]
        daily_metrics = (
            scored.withColumn("on_time", when(~is_late, col(HOUSING.label)))
            .groupBy(utc_day("surveyed_at").alias("survey_day"))
            .agg(
                count_if(~is_late).alias("n"),
                count_if(is_late).alias("n_late"),
                *errors
            )
        )
        return daily_metrics.writeStream.outputMode("complete").foreachBatch(
            self._days.write
        )

    def result(self) -> DataFrame:
        return self._days.latest()


class ColumnProfile(StreamJob):
    """Publishes each measure's count, mean, standard deviation and range to the `profile` table."""

    _SCHEMA = (
        "column_name string, n bigint, n_missing bigint, "
        "mean double, stddev double, min_value double, max_value double"
    )

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self._profile = self.table("profile", self._SCHEMA)

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        profile = describe_columns(deduplicate_feed(stream), HOUSING.measures)
        return profile.writeStream.outputMode("complete").foreachBatch(
            self._profile.write
        )

    def result(self) -> DataFrame:
        return fill_missing_column_rows(
            self._profile.latest(), HOUSING.measures, ["n", "n_missing"]
        )


class LinearRefit(StreamJob):
    """Refits an elastic net on all labelled readings so far and publishes it to the `model` table.

    The state holds the readings' means and covariances, which are sufficient for an exact refit.
    `coefficient` applies to standardized features and `raw_coefficient` to unscaled ones.
    """

    _SCHEMA = "term string, coefficient double, raw_coefficient double, n bigint"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self._moments = self.table("moments", MOMENTS_SCHEMA)
        self._model = self.table("model", self._SCHEMA)

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        readings = deduplicate_feed(filter_usable_rows(stream, HOUSING))
        return readings.select(*HOUSING.variables).writeStream.foreachBatch(self._refit)

    def _refit(self, readings: DataFrame, batch_id: int) -> None:
        batch_moments = vector_moments(readings, as_vector(HOUSING.variables))
        previous_moments = self._moments.latest(before=batch_id)
        self._moments.write(
            merge_moments(previous_moments.unionByName(batch_moments)), batch_id
        )
        try:
            moments = fetch_moments(self._moments.read([batch_id]))
        except NoTrainingRows:
            return
        fit = elastic_net(moments, PENALTY, MIX)
        scaled, raw = (
            dict(terms(f, HOUSING.features)) for f in (fit.standardized(moments), fit)
        )
        rows = [(term, scaled[term], raw[term], moments.n) for term in scaled]
        self._model.write(
            local_frame(self.spark, rows, self._SCHEMA).coalesce(1), batch_id
        )

    def result(self) -> DataFrame:
        return self._model.latest()


def stream_daily_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Monitor the stored forest's daily error, counting readings over a week late separately."""
    job = DailyError(spark, read_stored_forest(spark, data_dir), output_dir)
    return job.catch_up(read_feed_stream(spark, data_dir, files_per_batch))


def stream_column_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain running summary statistics for each measure over all readings received."""
    job = ColumnProfile(spark, output_dir)
    return job.catch_up(read_feed_stream(spark, data_dir, files_per_batch))


def stream_linear_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally refit the linear model on all labelled readings received."""
    job = LinearRefit(spark, output_dir)
    return job.catch_up(read_feed_stream(spark, data_dir, files_per_batch)).drop(
        "raw_coefficient"
    )
