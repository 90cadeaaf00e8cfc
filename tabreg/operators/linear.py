"""Elastic net regression as an MLlib model, for pipelines that are saved and shared.

`linear_family` is faster for jobs that only need coefficients or predictions.
"""

from collections.abc import Sequence

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tabreg.errors import NoTrainingRows
from tabreg.operators.features import FEATURES, LABEL
from tabreg.runtime import local_frame

PENALTY = 0.01
MIX = 0.5


def fit_linear(
    train_df: DataFrame,
    label_col: str,
    penalty: float = PENALTY,
    l1_ratio: float = MIX,
    max_iter: int = 1000,
    tolerance: float = 1e-14,
) -> LinearRegressionModel:
    """Fit an elastic net regression with an intercept on the `features` vector.

    `l1_ratio` is the L1 fraction of the penalty; the rest is L2. MLlib aggregates the normal
    equations in one pass and iterates on those, so a tight tolerance costs no extra passes. It is
    needed because nearly collinear features make the loss very flat around its minimum.
    """
    if train_df.isEmpty():
        raise NoTrainingRows("no usable rows to fit a linear model on")
    return LinearRegression(
        featuresCol=FEATURES,
        labelCol=LABEL,
        regParam=penalty,
        elasticNetParam=l1_ratio,
        maxIter=max_iter,
        tol=tolerance,
    ).fit(train_df.withColumnRenamed(label_col, LABEL))


def terms(model, features: Sequence[str]) -> list[tuple[str, float]]:
    """Return (term, coefficient) pairs for any model with `coefficients` and an `intercept`."""
    values = map(float, (*model.coefficients, model.intercept))
    return list(zip((*features, "intercept"), values, strict=True))


def coefficient_table(spark: SparkSession, model, features: Sequence[str]) -> DataFrame:
    """Return a model's `terms` as a DataFrame."""
    return local_frame(spark, terms(model, features), "term string, coefficient double")
