"""Date and `timestamp_ntz` expressions. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, datediff, lit, trunc, year

from claimlens.functions.numbers import ColumnOrName, column


def timestamp(value: datetime | None) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal, preserving its wall-clock time."""
    return lit(value and value.replace(tzinfo=None).isoformat(sep=" ")).cast(
        "timestamp_ntz"
    )


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month. This is a cheaper grouping key than the month label."""
    return trunc(date_col, "month")


def month_label(date_col: ColumnOrName) -> Column:
    return date_format(date_col, "yyyy-MM")


def year_of(date_col: ColumnOrName) -> Column:
    return year(date_col).cast("bigint")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from `start` to `end`, negative if `end` is earlier."""
    return datediff(end, start).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds between two `timestamp_ntz` values."""
    return (column(end) - column(start)).cast("decimal(18,6)")
