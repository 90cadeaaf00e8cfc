"""The regression workflow for any table: load, prepare, explore, train, compare, tune and save.

Each stage can be run independently. Stages share one output directory, and each overwrites its
previous output:

    staged/                 the input as CSV
    reports/<name>/         one CSV file per report
    samples/<model>/        predicted and actual values for a 10% sample of the test rows
    models/<name>/          standard Spark ML pipelines that score raw rows
    search/                 the candidates and completed scores of the grid search
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tabreg.dataset import Dataset
from tabreg.functions import sql_text
from tabreg.operators import evaluation, profile
from tabreg.operators.correlation import target_correlations
from tabreg.operators.evaluation import FOREST, LINEAR, TUNED
from tabreg.operators.features import numeric_columns, require_columns
from tabreg.operators.forest import feature_importances, top_features
from tabreg.operators.forest_export import load_forest_pipeline
from tabreg.operators.forest_training import (
    FittedForest,
    ForestParams,
    TrainingLayout,
    fit_forest,
)
from tabreg.operators.linear import coefficient_table, fit_linear
from tabreg.operators.sampling import filter_test_rows, sample_rows, filter_train_rows
from tabreg.operators.tuning import DEFAULT_GRID, Tuned, tune_with_fallback
from tabreg.runtime import (
    materialize_report,
    run_concurrently,
    local_frame,
    scratch_path,
    write_through,
)
from tabreg.sources.csv_files import read_csv, write_csv, write_reports
from tabreg.sources.models import chain_stages, load_model, save_model
from tabreg.spec import TableSpec


def stage_as_csv(df: DataFrame, output_dir: str) -> DataFrame:
    """Write the table as CSV, load it back, and report its shape and a preview.

    The types of an all-numeric table are inferred, then cast back where inference picked a
    narrower one. Any other table keeps its schema, as its strings might be inferred as numeric.
    The result is cached for repeated passes; the caller must unpersist it.
    """
    spark = df.sparkSession
    path = f"{output_dir}/staged"
    write_csv(df, path)
    if numeric_columns(df) == df.columns:
        casts = {f.name: col(sql_text.name(f.name)).cast(f.dataType) for f in df.schema}
        staged_df = read_csv(spark, path).withColumns(casts).persist()
    else:
        staged_df = read_csv(spark, path, df.schema, multiline=True).persist()
    reports = {
        "shape": profile.table_shape(staged_df),
        "preview": profile.preview(staged_df),
    }
    write_reports(reports, f"{output_dir}/reports")
    return staged_df


def explore(
    data: Dataset, histogram_fraction: float = 0.1, correlation_fraction: float = 0.05
) -> DataFrame:
    """Return data for two plots: a train label histogram and raw columns' label correlations."""
    spec = data.spec
    labels = sample_rows(data.train, histogram_fraction, key=spec.key)
    bins = profile.histogram(labels, [spec.label]).selectExpr(
        "'histogram' AS panel", "bin AS ordinal", "column_name", "n", "lo AS stat"
    )
    sample = sample_rows(data.all_rows, correlation_fraction, key=spec.key)
    correlations = target_correlations(sample, spec.label, spec.measures).selectExpr(
        "'correlation'", "rank_no - 1", "column_name", "n", "correlation"
    )
    return bins.union(correlations)


def _timed[Model](fit: Callable[..., Model], *args, **kwargs) -> tuple[Model, float]:
    start = time.perf_counter()
    return fit(*args, **kwargs), time.perf_counter() - start


@dataclass(frozen=True)
class _Scores:
    """Model `metrics` and materialized `test` rows, with a `_<name>` prediction column per model."""

    metrics: DataFrame
    test: DataFrame

    def test_rows(self, spec: TableSpec, model_name: str) -> DataFrame:
        key_and_label_cols = map(sql_text.name, (*spec.key, spec.label))
        return self.test.select(
            *key_and_label_cols, col(f"_{model_name}").alias("prediction")
        )


def _score_once(
    models: Mapping[str, Transformer], df: DataFrame, spec: TableSpec
) -> _Scores:
    """Score every row. Train predictions are only needed for metrics, so they aren't materialized."""
    prediction_cols = {name: f"_{name}" for name in models}

    def score(split_df: DataFrame) -> DataFrame:
        for name, model in models.items():
            split_df = evaluation.predict(model, split_df, prediction_cols[name])
        return split_df.select(
            *map(
                sql_text.name,
                (*spec.key, spec.label, "split", *prediction_cols.values()),
            )
        )

    test_df = write_through(score(filter_test_rows(df)))
    metrics = evaluation.evaluate_columns(
        prediction_cols, score(filter_train_rows(df)).union(test_df), spec.label
    )
    return _Scores(materialize_report(metrics), test_df)


@dataclass(frozen=True)
class BaseModels:
    """The linear model and the untuned forest fitted on a dataset."""

    data: Dataset
    linear: LinearRegressionModel
    forest: FittedForest
    forest_params: ForestParams
    layout: TrainingLayout
    fit_seconds: dict[str, float]

    @cached_property
    def _scores(self) -> _Scores:
        _, *scaling_stages = self.data.preprocessor.stages
        models = {
            LINEAR: chain_stages(*scaling_stages, self.linear),
            FOREST: self.forest,
        }
        return _score_once(models, self.data.rows, self.data.spec)

    @property
    def metrics(self) -> DataFrame:
        """Both models' metrics on the train and test splits."""
        return self._scores.metrics

    def scored_test(self) -> DataFrame:
        """Return the test rows' key and label, with the forest `prediction` used for `metrics`."""
        return self._scores.test_rows(self.data.spec, FOREST)

    def pipelines(self) -> dict[str, PipelineModel]:
        """Return each model chained after its preprocessing, ready to score raw rows or be saved."""
        return {
            LINEAR: chain_stages(self.data.preprocessor, self.linear),
            FOREST: chain_stages(self.data.preprocessor, self.forest.model),
        }

    def save(self, models_dir: str) -> dict[str, str]:
        """Save `pipelines` to `models_dir/<name>` without collecting tree nodes; return the paths."""
        paths = {name: f"{models_dir}/{name}" for name in (LINEAR, FOREST)}
        run_concurrently(
            self.data.raw.sparkSession,
            lambda: save_model(
                chain_stages(self.data.preprocessor, self.linear), paths[LINEAR]
            ),
            lambda: self.forest.save_behind(self.data.preprocessor, paths[FOREST]),
        )
        return paths

    def top_features(self) -> DataFrame:
        """Return the forest's ten most important features."""
        return top_features(feature_importances(self.forest))


def train_linear(data: Dataset) -> LinearRegressionModel:
    """Fit the elastic net on the standardized train rows."""
    return fit_linear(filter_train_rows(data.scaled), data.spec.label)


def train_models(
    data: Dataset,
    forest_params: ForestParams = ForestParams(),
    layout: TrainingLayout = TrainingLayout(),
) -> BaseModels:
    """Fit both base models on the train rows sequentially, so each fit is timed in isolation."""
    linear, linear_seconds = _timed(train_linear, data)
    forest, forest_seconds = _timed(
        fit_forest, data.train, data.spec, forest_params, layout=layout
    )
    fit_seconds = {LINEAR: linear_seconds, FOREST: forest_seconds}
    return BaseModels(data, linear, forest, forest_params, layout, fit_seconds)


def _publish(
    reports: dict[str, DataFrame],
    model_name: str,
    scored_df: DataFrame,
    spec: TableSpec,
    output_dir: str,
) -> None:
    """Write the reports and a sample of the test rows scored by the named model."""
    sample = evaluation.predicted_vs_actual(scored_df, spec.label, spec.key)
    run_concurrently(
        scored_df.sparkSession,
        lambda: write_reports(reports, f"{output_dir}/reports"),
        lambda: write_csv(sample, f"{output_dir}/samples/{model_name}"),
    )


def _read_report(template_df: DataFrame, output_dir: str, name: str) -> DataFrame:
    return read_csv(
        template_df.sparkSession,
        f"{output_dir}/reports/{name}",
        template_df.schema,
        multiline=True,
    )


def compare_models(base: BaseModels, output_dir: str) -> DataFrame:
    """Write the comparison, feature importances, coefficients and a sample; return the comparison."""
    spark = base.data.raw.sparkSession
    spec = base.data.spec
    best_row = evaluation.pick_best_model(base.metrics).first()
    best_model, gap_pct = (
        (best_row.best_model, best_row.gap_pct) if best_row else (LINEAR, None)
    )
    comparison = (
        evaluation.comparison_table(base.metrics)
        .withColumn("is_best", col("model_name") == best_model)
        .withColumn("gap_pct", lit(gap_pct).cast("double"))
        .orderBy(col("model_name") != LINEAR)
    )
    reports = {
        "comparison": comparison,
        "feature_importance": base.top_features(),
        "coefficients": coefficient_table(spark, base.linear, spec.features),
    }
    _publish(reports, FOREST, base.scored_test(), spec, output_dir)
    return _read_report(comparison, output_dir, "comparison")


@dataclass(frozen=True)
class WorkflowResult:
    """The final trained `forest` and the artifacts reloaded from the output directory.

    `reloaded` scores raw rows with the preprocessing and the nodes saved under `model_path`.
    """

    data: Dataset
    forest: FittedForest
    model_path: str
    reloaded: PipelineModel
    leaderboard: DataFrame
    summary: DataFrame

    @cached_property
    def model(self) -> PipelineModel:
        """The saved pipeline, loaded lazily as a standard Spark ML model."""
        return load_model(self.model_path)


def tune_forest(
    base: BaseModels, output_dir: str, grid: Sequence[ForestParams] = DEFAULT_GRID
) -> WorkflowResult:
    """Tune the forest, save it, and write the leaderboard, a summary and a sample.

    The best candidate is saved even if it tests worse than the base forest: selecting on the test
    set would bias its score. If the search fails, the base forest is used as a fallback. Either
    way the final metrics come from the saved model, reloaded and run on raw rows.
    """
    data, spec = base.data, base.data.spec
    fallback = base.forest, base.forest_params
    settings = {"search_dir": f"{output_dir}/search", "layout": base.layout}
    tuned, seconds = _timed(
        tune_with_fallback, data.train, spec, grid, fallback, **settings
    )
    model_path = f"{output_dir}/models/{TUNED}"
    tuned.forest.save_behind(data.preprocessor, model_path)
    reloaded = load_forest_pipeline(data.raw.sparkSession, model_path)
    scores = _score_once({TUNED: reloaded}, data.underived, spec)
    final_metrics = scores.metrics

    # Comparisons detect a fallback by the absence of tuned metrics.
    metrics = base.metrics if tuned.error else base.metrics.union(final_metrics)
    fit_seconds = {
        **base.fit_seconds,
        TUNED: base.fit_seconds[FOREST] if tuned.error else seconds,
    }
    reports = {
        "leaderboard": _leaderboard(metrics, tuned, fit_seconds),
        "tuning": _tuning_summary(metrics, final_metrics, tuned),
    }
    _publish(reports, TUNED, scores.test_rows(spec, TUNED), spec, output_dir)
    saved_reports = (
        _read_report(report, output_dir, name) for name, report in reports.items()
    )
    return WorkflowResult(data, tuned.forest, model_path, reloaded, *saved_reports)


def _leaderboard(
    metrics: DataFrame, tuned: Tuned, fit_seconds: dict[str, float]
) -> DataFrame:
    """Return one row per fitted model in fit order, even when there are no test rows."""
    fit_rows = [
        (name, tuned.status if name == TUNED else evaluation.OK, seconds, order)
        for order, (name, seconds) in enumerate(fit_seconds.items())
    ]
    schema = "model_name string, status string, fit_seconds double, fit_order int"
    model_metrics = evaluation.leaderboard(metrics).drop("status", "rank_no")
    return (
        local_frame(metrics.sparkSession, fit_rows, schema)
        .join(model_metrics, "model_name", "left")
        .fillna(0, ["n_test"])
        .orderBy("fit_order")
        .select("model_name", "status", *model_metrics.columns[1:], "fit_seconds")
    )


def _tuning_summary(
    metrics: DataFrame, final_metrics: DataFrame, tuned: Tuned
) -> DataFrame:
    """Return one row with the chosen parameters, final metrics and gain over the base forest."""
    tuning_rows = [
        (TUNED, tuned.status, tuned.error, *astuple(tuned.params), tuned.cv_rmse)
    ]
    schema = (
        "model_name string, status string, error_text string, "
        "num_trees int, max_depth int, min_rows int, cv_rmse double"
    )
    pct_cols = ["rmse_gain_pct", "r2_gain_pct"]
    gain = evaluation.tuning_gain(metrics).select(
        "status", "base_rmse", "base_r2", *pct_cols
    )
    summary = (
        local_frame(metrics.sparkSession, tuning_rows, schema)
        .join(evaluation.comparison_table(final_metrics), "model_name")
        .join(gain, "status", "left")
        .drop("model_name")
    )
    return summary.fillna(0.0, pct_cols) if tuned.error else summary


def run_workflow(
    df: DataFrame,
    spec: TableSpec,
    output_dir: str | None = None,
    forest_params: ForestParams = ForestParams(),
    grid: Sequence[ForestParams] = DEFAULT_GRID,
    layout: TrainingLayout = TrainingLayout(),
) -> WorkflowResult:
    """Run every stage on a raw table. Raises `NoTrainingRows` if the training set is empty.

    After an interruption, rerun with the same `output_dir`: all outputs are overwritten, and the
    grid search resumes where it left off.
    """
    require_columns(df, spec.measures, spec.key)
    output_dir = output_dir or scratch_path(df.sparkSession, "workflow")
    staged_df = stage_as_csv(df, output_dir)
    data = Dataset(staged_df, spec, store=True)
    try:
        write_reports(
            {**data.reports(), "exploration": explore(data)}, f"{output_dir}/reports"
        )
    finally:
        staged_df.unpersist()
    base = train_models(data, forest_params, layout)
    run_concurrently(
        df.sparkSession,
        lambda: compare_models(base, output_dir),
        lambda: base.save(f"{output_dir}/models"),
    )
    return tune_forest(base, output_dir, grid)
