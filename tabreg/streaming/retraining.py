"""Serve a forest on the feed, retrain on error drift, and promote the challenger only if better.

Decisions are made per UTC month of arrival, when the first reading of a later month arrives.
They therefore don't depend on how the feed is split into files and batches.
"""

from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from tabreg.dataset import Dataset
from tabreg.errors import NoTrainingRows
from tabreg.functions.dates import utc_month
from tabreg.housing import HOUSING, READING_ORDER
from tabreg.operators.evaluation import evaluate_models, evaluate_predictions
from tabreg.operators.features import derive
from tabreg.operators.forest import NODE_SCHEMA, Forest
from tabreg.operators.forest_training import ForestParams, TrainingLayout, fit_forest
from tabreg.operators.revisions import upsert_revisions
from tabreg.runtime import local_frame, write_through
from tabreg.sources import files, tables
from tabreg.sources.versions import VersionedTable
from tabreg.streaming.ordered import OrderedJob

_READING = f"record_id bigint, block_id bigint, surveyed_at timestamp, {tables.MEASURES_SCHEMA}"
_SERVED_SCHEMA = f"{_READING}, model_version int, prediction double"
_DECISION_SCHEMA = (
    "received_month string, model_version int, n_readings bigint, n_labelled bigint, rmse double, "
    "expected_rmse double, action string, n_holdout bigint, serving_holdout_rmse double, "
    "challenger_holdout_rmse double"
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Retrain when a month's RMSE exceeds the expected RMSE by more than the fraction `tolerance`.

    By default every month with a label is evaluated, and a challenger is trained on all readings
    so far. Raise `min_labelled` to leave months with few labels undecided, and set `window_months`
    to merge only the readings of the latest months into the snapshot.
    """

    tolerance: float = 0.05
    min_labelled: int = 1
    window_months: int | None = None
    forest: ForestParams = ForestParams()
    layout: TrainingLayout = TrainingLayout()


@dataclass(frozen=True)
class Decision:
    """A month's error metrics and the resulting retraining action.

    `action` is 'open' while the month is in progress, and then one of:

    - 'undecided': there were too few labels to detect drift
    - 'kept': no drift was detected
    - 'unchallenged': drift was detected, but there were no rows to train or test a challenger on
    - 'rejected': the challenger did not outperform the serving model
    - 'promoted': the challenger outperformed it, and serves from the next month on
    """

    received_month: str
    model_version: int
    n_readings: int
    n_labelled: int
    rmse: float | None
    expected_rmse: float | None
    action: str = "open"
    n_holdout: int | None = None
    serving_holdout_rmse: float | None = None
    challenger_holdout_rmse: float | None = None


class RetrainingServer(OrderedJob):
    """Writes predictions to `served`, promoted forests to `models` and its log to `decisions`.

    Version 0 is the given forest, and its expected RMSE is measured on the snapshot's test blocks.
    A challenger is trained on train blocks only and compared with the serving forest on the month's
    readings of test blocks. If it is promoted, its holdout RMSE becomes the expected RMSE.
    `ordering_options` are passed to `OrderedJob`.
    """

    def __init__(
        self,
        snapshot: DataFrame,
        forest: Forest,
        output_dir: str | None = None,
        policy: RetrainingPolicy = RetrainingPolicy(),
        **ordering_options,
    ) -> None:
        record_schema = f"{_READING}, month string, time bigint"
        super().__init__(
            snapshot.sparkSession, record_schema, output_dir, **ordering_options
        )
        self._snapshot = snapshot.select(*HOUSING.key, *HOUSING.measures)
        self._initial, self._policy = forest, policy
        self._in_use = (0, forest)
        self._models = VersionedTable(
            self.spark, f"{self.output_dir}/models", NODE_SCHEMA
        )
        self._log = VersionedTable(
            self.spark, f"{self.output_dir}/decisions", _DECISION_SCHEMA
        )

    def records(self, stream: DataFrame) -> DataFrame:
        times = utc_month("received_at").alias("month"), unix_micros(
            "received_at"
        ).alias("time")
        readings = stream.select(
            *HOUSING.key, *READING_ORDER, *HOUSING.measures, *times
        )
        return tables.deduplicate_feed(readings)

    def result(self) -> DataFrame:
        """Return one `Decision` row per month, in chronological order."""
        decisions = self._decisions()
        open_decisions = [
            self._measure(month, decisions) for month in self._open_months(decisions)
        ]
        return self._as_table(decisions + open_decisions)

    def served(self, month: str) -> VersionedTable:
        """Return the table of a month's readings, each with its prediction and model version."""
        return self.table(f"served/month={month}", _SERVED_SCHEMA)

    def training_rows(self, through: str) -> DataFrame:
        """Return a challenger's training rows up to and including the month `through`.

        These are the train blocks of the snapshot, upserted with the readings so far. Works for
        a feed of any size.
        """
        months = [month for month in self._months() if month <= through]
        readings = self._readings(
            months[-(self._policy.window_months or len(months)) :]
        )
        merged = upsert_revisions(
            self._snapshot,
            readings,
            HOUSING.key,
            READING_ORDER,
            HOUSING.label,
            "record_id",
        )
        return Dataset(merged, HOUSING).train

    def advance(self, records: DataFrame, step: int) -> None:
        decisions = self._decisions()
        for (month,) in sorted(records.select("month").distinct().collect()):
            for closed_month in (m for m in self._open_months(decisions) if m < month):
                decisions.append(self._decide(self._measure(closed_month, decisions)))
                self._log.write(self._as_table(decisions[-1:]), len(decisions))
            version = sum(
                d.action == "promoted" for d in decisions if d.received_month < month
            )
            readings = derive(records.filter(col("month") == month), HOUSING.derived)
            readings = readings.withColumn("model_version", lit(version))
            self.served(month).write(self._forest(version).transform(readings), step)

    def _measure(self, month: str, decisions: list[Decision]) -> Decision:
        """Return an open `Decision` with the metrics of a month following those in `decisions`."""
        promoted_rmses = [
            d.challenger_holdout_rmse for d in decisions if d.action == "promoted"
        ]
        if promoted_rmses or decisions:
            expected_rmse = (
                promoted_rmses[-1] if promoted_rmses else decisions[0].expected_rmse
            )
        else:
            scored_test_df = self._initial.transform(
                Dataset(self._snapshot, HOUSING).test
            )
            expected_rmse = (
                evaluate_predictions(scored_test_df, HOUSING.label).first().rmse
            )
        metrics = evaluate_predictions(self.served(month).read(), HOUSING.label).first()
        return Decision(
            month,
            len(promoted_rmses),
            metrics.n + metrics.n_invalid,
            metrics.n,
            metrics.rmse,
            expected_rmse,
        )

    def _decide(self, decision: Decision) -> Decision:
        policy = self._policy
        drift_threshold = (decision.expected_rmse or 0.0) * (1 + policy.tolerance)
        if decision.n_labelled < max(policy.min_labelled, 1):
            return replace(decision, action="undecided")
        if decision.rmse <= drift_threshold:
            return replace(decision, action="kept")

        holdout = Dataset(self._readings([decision.received_month]), HOUSING).test
        if holdout.isEmpty():
            return replace(decision, action="unchallenged", n_holdout=0)
        try:
            challenger = self._retrain(through=decision.received_month)
        except NoTrainingRows:
            return replace(decision, action="unchallenged")
        models = {
            "challenger": challenger,
            "serving": self._forest(decision.model_version),
        }
        challenger_metrics, serving_metrics = sorted(
            evaluate_models(models, holdout, HOUSING.label, by=()).collect()
        )
        should_promote = (
            serving_metrics.rmse is None
            or challenger_metrics.rmse < serving_metrics.rmse
        )
        if should_promote:
            self._models.write(challenger.nodes, decision.model_version + 1)
        return replace(
            decision,
            action="promoted" if should_promote else "rejected",
            n_holdout=challenger_metrics.n,
            serving_holdout_rmse=serving_metrics.rmse,
            challenger_holdout_rmse=challenger_metrics.rmse,
        )

    def _retrain(self, through: str) -> Forest:
        train_df = write_through(self.training_rows(through))
        return fit_forest(
            train_df, HOUSING, self._policy.forest, layout=self._policy.layout
        )

    def _forest(self, version: int) -> Forest:
        """Return this version's forest. The last one used is cached, so batches reuse its broadcast."""
        if version != self._in_use[0]:
            stored = (
                Forest(self._models.read([version]), HOUSING.features)
                if version
                else None
            )
            self._in_use = (version, stored or self._initial)
        return self._in_use[1]

    def _readings(self, months: list[str]) -> DataFrame:
        monthly_dfs = (self.served(month).read() for month in months)
        return reduce(DataFrame.union, monthly_dfs).drop("model_version", "prediction")

    def _months(self) -> list[str]:
        partition_dirs = files.glob(self.spark, f"{self.output_dir}/served", "month=*")
        return sorted(path.rpartition("=")[2] for path in partition_dirs)

    def _open_months(self, decisions: list[Decision]) -> list[str]:
        return [
            m
            for m in self._months()
            if not decisions or m > decisions[-1].received_month
        ]

    def _decisions(self) -> list[Decision]:
        return [Decision(*row) for row in sorted(self._log.read().collect())]

    def _as_table(self, decisions: list[Decision]) -> DataFrame:
        return local_frame(
            self.spark, (asdict(d).values() for d in decisions), _DECISION_SCHEMA
        )


def stream_retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = tables.FILES_PER_BATCH,
) -> DataFrame:
    """Serve the stored forest on the feed, retraining on drift; return one decision per month."""
    forest = tables.read_stored_forest(spark, data_dir)
    server = RetrainingServer(tables.read_blocks(spark, data_dir), forest, output_dir)
    return server.catch_up(tables.read_feed_stream(spark, data_dir, files_per_batch))
