"""Validate linear and forest models by refitting on subsets of the rows or features."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_distinct, isnotnull, when

from tabreg.functions.draws import choose_by_hash
from tabreg.kernels.least_squares import elastic_net
from tabreg.operators.evaluation import METRICS, evaluate_models, evaluate_predictions
from tabreg.operators.forest import feature_importances, top_features
from tabreg.operators.forest_training import ForestParams, fit_forest
from tabreg.operators.linear import MIX, PENALTY
from tabreg.operators.linear_family import collect_moments, pool_moments, require_parts
from tabreg.operators.sampling import (
    TRAIN,
    assign_folds,
    filter_test_rows,
    sample_rows,
    filter_train_rows,
)
from tabreg.runtime import map_concurrently, local_frame
from tabreg.spec import TableSpec

_CONCURRENT_FITS = 2


def _forest_rmse(
    train_df: DataFrame, test_df: DataFrame, spec: TableSpec, params: ForestParams
) -> float:
    scored_df = fit_forest(train_df, spec, params).transform(test_df)
    return evaluate_predictions(scored_df, spec.label).first().rmse


def group_holdout(
    df: DataFrame,
    spec: TableSpec,
    group_col: str,
    folds: int = 2,
    forest_params: ForestParams = ForestParams(),
) -> DataFrame:
    """Compute both models' per-fold RMSE using group k-fold cross-validation."""
    df = assign_folds(df.filter(isnotnull(group_col)), [group_col], folds)
    moments = collect_moments(df, spec, col("fold"))
    require_parts(moments, range(folds))
    n_groups = dict(df.groupBy("fold").agg(count_distinct(group_col)).collect())

    def evaluate_fold(fold: int) -> tuple:
        train_moments = pool_moments(
            part for fold_id, part in moments.items() if fold_id != fold
        )
        linear_rmse = elastic_net(train_moments, PENALTY, MIX).rmse(moments[fold])
        is_holdout = col("fold") == fold
        forest_rmse = _forest_rmse(
            df.filter(~is_holdout), df.filter(is_holdout), spec, forest_params
        )
        return fold, n_groups[fold], moments[fold].n, linear_rmse, forest_rmse

    results = map_concurrently(
        df.sparkSession, evaluate_fold, range(folds), _CONCURRENT_FITS
    )
    schema = "fold int, n_groups bigint, n_rows bigint, linear_rmse double, forest_rmse double"
    return local_frame(df.sparkSession, results, schema)


def learning_curve(
    df: DataFrame,
    spec: TableSpec,
    percents: Sequence[int] = (10, 25, 50, 100),
    forest_params: ForestParams = ForestParams(),
) -> DataFrame:
    """Compute both models' test RMSE after fitting on nested samples of the training set."""
    percents = sorted(percents)
    thresholds = [percent / 100 for percent in percents]
    # Group each training row under the smallest sample containing it, and test rows under None.
    smallest_sample = choose_by_hash(
        spec.key, [*percents, percents[-1] + 1], thresholds, "sample"
    )
    moments = collect_moments(df, spec, when(col("split") == TRAIN, smallest_sample))
    test_moments = moments.pop(None, None)

    def evaluate_sample(percent: int) -> tuple:
        train_moments = pool_moments(
            part for size, part in moments.items() if size <= percent
        )
        if test_moments is None:
            return percent, train_moments.n, None, None
        sample_df = sample_rows(filter_train_rows(df), percent / 100, key=spec.key)
        forest_rmse = _forest_rmse(sample_df, filter_test_rows(df), spec, forest_params)
        return (
            percent,
            train_moments.n,
            elastic_net(train_moments, PENALTY, MIX).rmse(test_moments),
            forest_rmse,
        )

    nonempty_percents = [
        percent for percent in percents if any(size <= percent for size in moments)
    ]
    results = map_concurrently(
        df.sparkSession, evaluate_sample, nonempty_percents, _CONCURRENT_FITS
    )
    schema = "train_pct int, n_train bigint, linear_test_rmse double, forest_test_rmse double"
    return local_frame(df.sparkSession, results, schema)


def refit_on_top_features(
    df: DataFrame,
    spec: TableSpec,
    k: int = 10,
    forest_params: ForestParams = ForestParams(),
) -> DataFrame:
    """Return test metrics for forests fitted on all features and on the `k` most important."""
    full_model = fit_forest(filter_train_rows(df), spec, forest_params)
    selected_features = {
        row.feature
        for row in top_features(feature_importances(full_model), k).collect()
    }
    reduced_spec = replace(
        spec,
        inputs=tuple(name for name in spec.features if name in selected_features),
        derived=(),
    )
    forests = [
        full_model,
        fit_forest(filter_train_rows(df), reduced_spec, forest_params),
    ]

    models = {",".join(model.features): model for model in forests}
    metrics = evaluate_models(
        models, filter_test_rows(df), spec.label, by=()
    ).withColumnsRenamed(
        {
            "model_name": "feature_names",
            "n": "n_test",
            **{m: f"test_{m}" for m in METRICS},
        }
    )
    feature_counts = [(names, len(model.features)) for names, model in models.items()]
    return (
        local_frame(
            df.sparkSession, feature_counts, "feature_names string, n_features int"
        )
        .join(broadcast(metrics), "feature_names", "left")
        .fillna(0, ["n_test"])
    )
