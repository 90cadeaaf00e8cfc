"""Spark SQL fragments for expressions that are saved with a model or repeated per column."""

import math
from collections.abc import Iterable, Sequence

# A double has 15 decimal digits of precision; one is reserved for the 5 in a rounding tie.
_EXACT_DIGITS = 14


def name(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def unquoted(text: str) -> str:
    """Unquote a SQL identifier. The inverse of `name`."""
    return text.removeprefix("`").removesuffix("`").replace("``", "`")


def string(text: str) -> str:
    """Format text as an escaped string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(number: float) -> str:
    """Format a number as a full-precision double literal."""
    return f"({float(number)!r}D)" if math.isfinite(number) else f"double('{number}')"


def as_double(column: str) -> str:
    """Cast a numeric column to double."""
    return f"double({name(column)})"


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced tree; a chain of hundreds would nest too deeply for Spark."""
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})" if mid else terms[0]


def all_finite(expressions: Iterable[str]) -> str:
    """Check that no expression is null, NaN or infinite. Spark orders NaN above infinity."""
    return " AND ".join(
        f"abs({e}) < double('Infinity')" for e in dict.fromkeys(expressions)
    )


def finite_or_null(column: str) -> str:
    """Cast a column to double, replacing NaN and infinities with null."""
    return f"IF({all_finite([as_double(column)])}, {as_double(column)}, NULL)"


def round_half_up(expression: str, digits: int) -> str:
    """Build an equivalent of `round(expression, digits)` that avoids decimal string conversion.

    Spark rounds a double's shortest decimal form, so 1.005 becomes 1.01. That form is at or above
    a midpoint exactly when the value is at or above the double nearest that midpoint, which plain
    arithmetic can test five times faster. Values with too many digits fall back to `round`.
    """
    builtin = f"round({expression}, {digits})"
    if not 0 <= digits <= _EXACT_DIGITS:
        return builtin
    magnitude = f"abs({expression})"
    scale = double(10**digits)
    floored = f"floor({magnitude} * {scale})"
    rounded = f"{floored} + IF({magnitude} >= ({floored} + 0.5D) / {scale}, 1, 0)"
    fast_path = f"signum({expression}) * ({rounded}) / {scale} + 0D"
    return f"IF({magnitude} < {double(10 ** (_EXACT_DIGITS - digits))}, {fast_path}, {builtin})"
