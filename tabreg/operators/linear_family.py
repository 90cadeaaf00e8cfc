"""Fit any number of linear models from a single pass over the data.

A least-squares fit needs only means and covariances, which Spark aggregates per group (such as
fold, month or region). Each penalty, feature subset or union of groups then only requires solving
a small system. All functions here expect input already filtered to usable rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, islice, product
from statistics import fmean

import pyarrow as pa
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    struct,
    when,
)

from tabreg.errors import NoTrainingRows
from tabreg.functions import sql_text
from tabreg.functions.metrics import error_metrics
from tabreg.functions.numeric import TOLERANCE
from tabreg.kernels.least_squares import (
    PAIR_FIELDS,
    Moments,
    elastic_net,
    iter_forward_selection,
)
from tabreg.operators.linear import MIX, PENALTY, terms
from tabreg.operators.moments import as_vector, merge_moments, vector_moments
from tabreg.operators.sampling import TEST, TRAIN, assign_folds, filter_train_rows
from tabreg.runtime import local_frame, write_through
from tabreg.spec import TableSpec


def collect_moments(
    df: DataFrame, spec: TableSpec, group_key: Column
) -> dict[object, Moments]:
    """Collect the moments of each group (such as a fold, split or day), one row per group."""
    pairs_df = vector_moments(
        df.withColumn("_part", group_key), as_vector(spec.variables), ["_part"]
    )
    table = pairs_df.groupBy("_part").agg(collect_list(struct(*PAIR_FIELDS))).toArrow()
    return {key.as_py(): Moments.of(pairs.values) for key, pairs in zip(*table.columns)}


def fetch_moments(pairs_df: DataFrame) -> Moments:
    """Collect an ungrouped `vector_moments` result. Raise `NoTrainingRows` if it is empty.

    The result size depends only on the number of variables.
    """
    table = pairs_df.select(*PAIR_FIELDS).toArrow()
    if not table.num_rows:
        raise NoTrainingRows("no usable rows to fit a linear model on")
    return Moments.of(table.to_struct_array().combine_chunks())


def pool_moments(moments: Iterable[Moments]) -> Moments:
    """Merge the moments of several groups."""
    return reduce(Moments.merge, moments)


def require_parts(moments: dict[object, Moments], group_keys: Iterable) -> None:
    """Raise `NoTrainingRows` if any of the given groups has no rows."""
    if missing := [key for key in group_keys if key not in moments]:
        raise NoTrainingRows(f"no usable rows in {missing}")


def solve_linear(
    train_df: DataFrame,
    spec: TableSpec,
    penalty: float = PENALTY,
    l1_ratio: float = MIX,
) -> SQLTransformer:
    """Fit an elastic net and return a stage that appends `prediction` from unscaled features.

    Predictions match `linear.fit_linear`, using one pass instead of three and no ML vectors.
    """
    fit = elastic_net(
        fetch_moments(vector_moments(train_df, as_vector(spec.variables))),
        penalty,
        l1_ratio,
    )
    formula = _prediction_sql(
        sql_text.double(fit.intercept), map(sql_text.double, fit.coefficients), spec
    )
    return SQLTransformer(statement=f"SELECT *, {formula} AS prediction FROM __THIS__")


def _prediction_sql(intercept: str, weights: Iterable[str], spec: TableSpec) -> str:
    products = (
        f"{w} * {sql_text.as_double(name)}" for w, name in zip(weights, spec.features)
    )
    return sql_text.total([intercept, *products])


def regularization_path(
    df: DataFrame, spec: TableSpec, penalties: Sequence[float], l1_ratio: float = MIX
) -> DataFrame:
    """Fit the training split at each penalty and return coefficients standardized over all rows."""
    split_moments = collect_moments(df, spec, col("split"))
    require_parts(split_moments, [TRAIN])
    pooled = pool_moments(split_moments.values())
    fits = {
        p: elastic_net(split_moments[TRAIN], p, l1_ratio).standardized(pooled)
        for p in penalties
    }
    rows = [(p, *term) for p, fit in fits.items() for term in terms(fit, spec.features)]
    return local_frame(
        df.sparkSession, rows, "penalty double, term string, coefficient double"
    )


def cross_validate_elastic_net(
    df: DataFrame,
    spec: TableSpec,
    penalties: Sequence[float],
    l1_ratios: Sequence[float],
    n_folds: int = 2,
) -> DataFrame:
    """Cross-validate each penalty and L1 ratio on the training split; refit and test the best.

    Ties are broken by the smaller penalty, then the smaller L1 ratio.
    """
    fold_names = [f"fold_{fold}" for fold in range(n_folds)]
    group_key = expr(f"IF(split = '{TRAIN}', concat('fold_', fold), split)")
    moments = collect_moments(assign_folds(df, spec.key, n_folds), spec, group_key)
    require_parts(moments, fold_names)

    def held_out_rmse(candidate: tuple[float, float], held_out: str) -> float:
        train_moments = pool_moments(
            moments[name] for name in fold_names if name != held_out
        )
        return elastic_net(train_moments, *candidate).rmse(moments[held_out])

    errors = {
        candidate: [held_out_rmse(candidate, name) for name in fold_names]
        for candidate in sorted(product(penalties, l1_ratios))
    }
    best = min(errors, key=lambda candidate: fmean(errors[candidate]))
    test_errors = {best: held_out_rmse(best, TEST)} if TEST in moments else {}
    rows = [
        (*c, *scores, fmean(scores), c == best, test_errors.get(c))
        for c, scores in errors.items()
    ]
    fold_fields = ", ".join(f"rmse_{name} double" for name in fold_names)
    summary_fields = "mean_rmse double, is_best boolean, test_rmse double"
    schema = f"penalty double, mix double, {fold_fields}, {summary_fields}"
    return local_frame(df.sparkSession, rows, schema)


def select_forward(df: DataFrame, spec: TableSpec, max_features: int = 10) -> DataFrame:
    """Run greedy forward feature selection with an unregularized linear model."""
    split_moments = collect_moments(df, spec, col("split"))
    require_parts(split_moments, [TRAIN])
    train = split_moments[TRAIN]
    test = split_moments.get(TEST)
    steps = islice(iter_forward_selection(train, TOLERANCE), max_features)
    rows = [
        (
            step_no,
            spec.features[index],
            fit.rmse(train),
            fit.rmse(test) if test else None,
        )
        for step_no, (index, fit) in enumerate(steps, start=1)
    ]
    schema = "round_no int, feature string, train_rmse double, test_rmse double"
    return local_frame(df.sparkSession, rows, schema)


def fit_per_group(
    df: DataFrame,
    spec: TableSpec,
    group_col: str,
    min_train_rows: int = 30,
    penalty: float = PENALTY,
    l1_ratio: float = MIX,
) -> DataFrame:
    """Fit one model per non-null group and compare it with the overall model on that group.

    The per-group models are solved on the executors, so this scales to any number of groups.
    """
    moments_df = write_through(
        vector_moments(df, as_vector(spec.variables), [group_col, "split"])
    )
    overall_fit = elastic_net(
        fetch_moments(merge_moments(filter_train_rows(moments_df))), penalty, l1_ratio
    )

    def evaluate_group(train_pairs: pa.ListScalar, test_pairs: pa.ListScalar) -> tuple:
        train = Moments.of(train_pairs.values)
        group_fit = elastic_net(train, penalty, l1_ratio)
        if not len(test_pairs):
            return group_fit.rmse(train), None, None
        test = Moments.of(test_pairs.values)
        return group_fit.rmse(train), group_fit.rmse(test), overall_fit.rmse(test)

    metric_names = ("train_rmse", "test_rmse", "overall_test_rmse")

    @arrow_udf(", ".join(f"{name} double" for name in metric_names))
    def fit_and_test(train: pa.Array, test: pa.Array) -> pa.Array:
        errors = list(map(evaluate_group, train, test))
        return pa.array(
            errors, pa.struct([(name, pa.float64()) for name in metric_names])
        )

    pair = struct(*PAIR_FIELDS)
    return (
        moments_df.filter(isnotnull(group_col))
        .groupBy(group_col)
        .agg(
            *(
                collect_list(when(col("split") == s, pair)).alias(s)
                for s in (TRAIN, TEST)
            )
        )
        .withColumns(
            {f"n_{s}": expr(f"coalesce(get({s}, 0).n, 0)") for s in (TRAIN, TEST)}
        )
        .filter(col("n_train") >= max(min_train_rows, 1))
        .select(
            group_col, "n_train", "n_test", fit_and_test(TRAIN, TEST).alias("errors")
        )
        .select(group_col, "n_train", "n_test", "errors.*")
    )


def backtest(
    df: DataFrame,
    spec: TableSpec,
    period_col: str,
    penalty: float = PENALTY,
    l1_ratio: float = MIX,
) -> DataFrame:
    """Evaluate each period after the first using a model fitted on all earlier periods."""
    df = df.filter(isnotnull(period_col))
    moments = collect_moments(df, spec, col(period_col))

    def iter_models() -> Iterator[tuple]:
        periods = sorted(moments)
        for period, history in zip(
            periods[1:], accumulate(map(moments.get, periods), Moments.merge)
        ):
            fit = elastic_net(history, penalty, l1_ratio)
            yield period, history.n, fit.intercept, fit.coefficients.tolist()

    period_field = (
        f"{sql_text.name(period_col)} {df.schema[period_col].dataType.simpleString()}"
    )
    schema = (
        f"{period_field}, n_train bigint, _intercept double, _weights array<double>"
    )
    weights = (f"_weights[{index}]" for index in range(len(spec.features)))
    return (
        df.join(
            broadcast(local_frame(df.sparkSession, iter_models(), schema)), period_col
        )
        .withColumn("prediction", expr(_prediction_sql("_intercept", weights, spec)))
        .groupBy(period_col, "n_train")
        .agg(count("*").alias("n_test"), *error_metrics(spec.label))
    )
