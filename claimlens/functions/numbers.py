"""Monetary totals and ratios. Division by zero or null always returns null instead of raising an error."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log1p,
    try_divide,
    try_mod,
    when,
)

ColumnOrName = Column | str

TOTAL = "decimal(22,2)"


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact sum of the amounts matching `where`, or null if there are none."""
    return F.sum(amount if where is None else when(where, column(amount))).cast(TOTAL)


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the unrounded quotient in double precision."""
    return try_divide(column(dividend).cast("double"), column(divisor).cast("double"))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return ratio(column(part) * 100, whole)


def mean(value: ColumnOrName) -> Column:
    """Average non-null values using their exact sum, since Spark's decimal `avg` adds only four digits of scale."""
    return ratio(F.sum(value), count(value))


def cents_ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two amounts in cents. Whole cents are exact as doubles, so equal fractions give identical results."""
    return ratio(column(dividend) * 100, column(divisor) * 100)


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, places: int = 2
) -> Column:
    """Divide two counts or amounts and round the exact quotient once, half away from zero.

    Decimal division also rounds, and double rounding can change the last digit. To avoid this, the
    exact remainder is used to truncate the quotient to `places + 1` decimals before rounding.
    """
    scaled = column(dividend).cast("decimal(26,2)") * 10 ** (places + 1)
    divisor = column(divisor).cast(TOTAL)
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor).cast(
        "decimal(30,0)"
    )
    return F.round(truncated * lit(Decimal(1).scaleb(-places - 1)), places).cast(
        f"decimal(22,{places})"
    )


def rounded_percent(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    return rounded_ratio(column(part) * 100, whole, places)


def log_scale(value: ColumnOrName) -> Column:
    """Return ln(1 + value), clamping negative inputs to 0 and preserving nulls."""
    value = column(value).cast("double")
    return log1p(when(value < 0, 0.0).otherwise(value))
