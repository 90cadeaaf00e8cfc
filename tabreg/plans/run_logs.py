"""Jobs that evaluate past training runs from the predictions logged in `past_scores`."""

from pyspark.sql import DataFrame, SparkSession

from tabreg.functions.numeric import TOLERANCE, all_finite
from tabreg.operators import diagnostics, evaluation
from tabreg.operators.evaluation import FOREST, LINEAR
from tabreg.operators.sampling import filter_test_rows
from tabreg.runtime import scratch_path
from tabreg.sources.csv_files import read_csv, write_csv
from tabreg.sources.tables import read_table

_RUN = ["run_id"]
_SCORED_SET = ["run_id", "model_name", "split"]


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw score log. Retried writes leave exact duplicates; drop them with `distinct`."""
    return read_table(spark, data_dir, "past_scores")


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_score_log(spark, data_dir).filter(all_finite("actual", "estimate"))


def evaluate_scored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE, R2 and the invalid row count for each run, model and split."""
    scores = _read_score_log(spark, data_dir).distinct()
    return evaluation.evaluate_predictions(scores, "actual", "estimate", _SCORED_SET)


def comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each logged model's metrics into train and test columns to help detect overfitting."""
    metrics = evaluate_scored_runs(spark, data_dir)
    return evaluation.comparison_table(metrics, _RUN).drop("n_train", "n_test")


def pick_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best model by test RMSE, preferring the simpler linear model on a tie."""
    metrics = evaluate_scored_runs(spark, data_dir)
    return evaluation.pick_best_model(metrics, by=_RUN, margin=TOLERANCE)


def tuning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test metrics of each run's tuned model with those of its base forest."""
    metrics = evaluate_scored_runs(spark, data_dir)
    return evaluation.tuning_gain(metrics, by=_RUN, tolerance=TOLERANCE).drop("r2_gain")


def leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each run's linear, base and tuned models, write the result as CSV and read it back."""
    path = f"{output_dir or scratch_path(spark, 'runs')}/leaderboard"
    rankings = evaluation.leaderboard(evaluate_scored_runs(spark, data_dir), _RUN).drop(
        "n_test"
    )
    write_csv(rankings, path)
    return read_csv(spark, path, rankings.schema)


def predicted_vs_actual_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin all logged test rows into a 50x50 density grid per model, for plotting at any scale."""
    scores = filter_test_rows(_read_valid_scores(spark, data_dir)).distinct()
    return diagnostics.density_grid(scores, "actual", "estimate", ["model_name"])


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test predictions with actual values by model type and exact prediction decile."""
    scores = filter_test_rows(_read_valid_scores(spark, data_dir)).distinct()
    tie_break_cols = ["run_id", "block_id"]
    return diagnostics.calibration(
        scores, "actual", "estimate", ["model_name"], tie_break_cols
    )


def paired_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's linear and forest errors, paired by block, to assess significance."""
    df = filter_test_rows(_read_valid_scores(spark, data_dir))
    return diagnostics.paired_errors(
        df, "actual", "estimate", ["block_id"], _RUN, LINEAR, FOREST
    )


def approx_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each logged model's median and tail errors, which RMSE and MAE don't capture."""
    scores = _read_valid_scores(spark, data_dir).distinct()
    return diagnostics.error_percentiles(scores, "actual", "estimate", _SCORED_SET)
