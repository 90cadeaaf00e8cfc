"""Column expressions for parsing a CSV line with standard double quoting.

`from_csv` is unsuitable here: it needs the number of fields in advance, accepts unclosed quotes
and parses "1d" or "0x1p3" as numbers. The patterns use possessive quantifiers, so their cost is
linear in the length of the line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    trim,
    when,
)

_NUMBER = (
    r"(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|NaN|-?+Inf)"
)
_NUMBER_FIELD = rf' *+(?:{_NUMBER}|" *+{_NUMBER}?+ *+")?+ *+'
_FIELD_AND_COMMA = r'((?:[^,"]++|"[^"]*+")*+),'


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def has_balanced_quotes(line: Column) -> Column:
    """Check whether every opening quote has a closing quote."""
    n_quotes = octet_length(line) - octet_length(replace(line, lit('"')))
    return n_quotes % 2 == 0


def split_fields(line: Column) -> Column:
    """Split a line on unquoted commas into raw fields. Quotes must be balanced."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def field_value(field: Column) -> Column:
    """Unquote a raw field and trim the spaces around its value."""
    trimmed = trim(field)
    inner = replace(substring(trimmed, 2, length(trimmed) - 2), lit('""'), lit('"'))
    return when(trimmed.startswith('"') & trimmed.endswith('"'), trim(inner)).otherwise(
        trimmed
    )


def is_number(value: Column) -> Column:
    """Check whether a value is an ASCII decimal number, NaN, Inf or -Inf."""
    return value.rlike(rf"\A{_NUMBER}\z")


def is_integer(value: Column) -> Column:
    """Check whether a value consists of ASCII digits with an optional sign."""
    return value.rlike(r"\A[+-]?+[0-9]++\z")


def is_numeric_line(line: Column, n_fields: int) -> Column:
    """Check whether the line has exactly `n_fields` fields, each empty or numeric."""
    return line.rlike(r"\A" + ",".join([_NUMBER_FIELD] * n_fields) + r"\z")


def split_numeric_fields(line: Column) -> Column:
    """Split a line that passes `is_numeric_line`, where quotes and spaces are safe to strip."""
    return split(replace(replace(line, lit('"')), lit(" ")), ",")


def to_number(value: Column) -> Column:
    """Cast a value that passes `is_number` to double. Empty strings become null."""
    return nullif(value, lit("")).try_cast("double")
