"""Metrics as aggregate expressions that work with any `groupBy` and share a single pass.

Aggregates skip nulls, so a row must be null in both input columns to be excluded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def _error(label: str, prediction: str) -> Column:
    return col(label) - col(prediction)


def mse(label: str, prediction: str = "prediction") -> Column:
    """Compute the mean squared error."""
    error = _error(label, prediction)
    return avg(error * error)


def rmse(label: str, prediction: str = "prediction") -> Column:
    """Compute the root mean squared error."""
    return sqrt(mse(label, prediction))


def mae(label: str, prediction: str = "prediction") -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(_error(label, prediction)))


def bias(label: str, prediction: str = "prediction") -> Column:
    """Compute the mean of prediction minus label; positive when the model overpredicts."""
    return avg(col(prediction) - col(label))


def is_non_constant(column: str) -> Column:
    """Check whether a column has at least two distinct values.

    Variance is unreliable for this because of floating-point noise.
    """
    return F.min(column) < F.max(column)


def r2(label: str, prediction: str = "prediction") -> Column:
    """Compute the coefficient of determination. Can be negative; null if all labels are equal."""
    return when(
        is_non_constant(label), 1 - try_divide(mse(label, prediction), var_pop(label))
    )


def error_metrics(label: str, prediction: str = "prediction") -> list[Column]:
    """Return the `rmse`, `mae` and `r2` aggregate columns."""
    return [
        metric(label, prediction).alias(metric.__name__) for metric in (rmse, mae, r2)
    ]


def correlation_from_covariance(
    covariance: Column, variance_a: Column, variance_b: Column
) -> Column:
    """Compute the correlation, clamped to [-1, 1]; null if either variance is zero."""
    corr = try_divide(covariance, sqrt(variance_a) * sqrt(variance_b))
    return when(F.abs(corr) > 1, signum(corr)).otherwise(corr)


def pearson(a: str, b: str) -> Column:
    """Compute Pearson correlation; null if either column is constant, where `F.corr` raises."""
    corr = correlation_from_covariance(covar_pop(a, b), var_pop(a), var_pop(b))
    return when(is_non_constant(a) & is_non_constant(b), corr)
