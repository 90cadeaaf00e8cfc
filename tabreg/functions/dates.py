"""UTC date and time expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    unix_micros,
    unix_seconds,
)

MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def utc_month(timestamp_col: str) -> Column:
    """Return the UTC month of a timestamp as 'YYYY-MM'."""
    return date_format(utc_day(timestamp_col), "yyyy-MM")


def gap_exceeds_hours(start_col: str, end_col: str, hours: int) -> Column:
    """Check whether `end_col` is more than `hours` after `start_col`, at microsecond precision."""
    return unix_micros(end_col) - unix_micros(start_col) > hours * MICROS_PER_HOUR
