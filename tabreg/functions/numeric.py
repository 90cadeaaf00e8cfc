"""Predicates and sort keys for doubles. "Finite" means not null, not NaN and not infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, when

from tabreg.functions import sql_text

# Aggregates that agree to this many decimals are treated as equal, so rankings don't depend on
# the order in which Spark sums partitions.
COMPARISON_DECIMALS = 9
TOLERANCE = 1e-9


def all_finite(*columns: str) -> Column:
    """Return true if all the given columns are finite, otherwise false or null."""
    return expr(sql_text.all_finite(map(sql_text.as_double, columns)))


def round_for_comparison(value: Column | str) -> Column:
    """Return a rounded sort key that ignores floating-point noise."""
    return F.round(value, COMPARISON_DECIMALS)


def percent_of(amount: Column, base: Column, tolerance: float = 0.0) -> Column:
    """Return `amount` as a percentage of `base`; null if `base` is within `tolerance` of zero."""
    return when(F.abs(base) > tolerance, try_divide(amount, base) * 100)
