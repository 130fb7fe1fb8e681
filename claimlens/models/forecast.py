"""Monthly claim count forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    month,
    pmod,
    sequence,
    when,
    year,
)

from claimlens.functions.dates import month_label
from claimlens.functions.numbers import zero_if_null, ratio
from claimlens.plans.links import claims_with_policy
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables

_SERIES_KEYS = ["policy_type", "claim_type"]

# Half-life of the exponential weights used to estimate a series' level.
_HALF_LIFE_MONTHS = 24
# Pseudocount that shrinks growth and seasonal factors towards 1.
_PRIOR_CLAIMS = 30


def monthly_claim_forecast(tables: Tables, origin: date, horizon: int = 6) -> DataFrame:
    """Forecast claim counts per policy type and claim type for `horizon` months from the month of `origin`.

    Each forecast is the product of the series' level, portfolio-wide growth and the series' seasonal factor
    for the calendar month, all fitted only on claims and policies from before the origin month. The output
    also includes the actual count, as far as data is available, and the count for the same month a year earlier.
    """
    # `step` is the month offset from the origin, so historical months are negative.
    step = col("step")
    claims = col("claims")
    train_claims = col("known")
    month_offset = (
        (year("claim_date") - origin.year) * 12 + month("claim_date") - origin.month
    )
    is_before_origin = greatest("claim_date", "start_date") < origin.replace(day=1)
    counts = materialize(
        claims_with_policy(tables, "policy_type", "start_date")
        .groupBy(*_SERIES_KEYS, month_offset.alias("step"))
        .agg(count("*").alias("claims"), count_if(is_before_origin).alias("known"))
    )
    # Only one total per month is collected to the driver.
    monthly_totals = dict(
        counts.filter(train_claims > 0)
        .groupBy("step")
        .agg(F.sum(train_claims))
        .collect()
    )
    first_step = min(monthly_totals, default=0)
    grid = (
        counts.filter(step < 0)
        .select(_SERIES_KEYS)
        .distinct()
        .withColumn(
            "step", explode(sequence(lit(min(first_step, -12)), lit(horizon - 1)))
        )
        .join(counts, [*_SERIES_KEYS, "step"], "left")
        .fillna(0, ["claims", "known"])
    )
    output_cols = {
        "month": month_label(add_months(lit(origin), step)),
        "actual_claims": claims,
        "year_before_claims": lag(claims, 12, 0).over(
            Window.partitionBy(*_SERIES_KEYS).orderBy(step)
        ),
        "forecast_claims": _projection(
            first_step, _estimate_yearly_growth(monthly_totals)
        ),
    }
    return (
        grid.withColumns(output_cols)
        .filter(step >= 0)
        .select(*_SERIES_KEYS, *output_cols)
    )


def _projection(first_step: int, yearly_growth: float) -> Column:
    """Compute level * trend * seasonality for each row of a dense grid of series and months."""
    step, train_claims = col("step"), col("known")
    series = Window.partitionBy(*_SERIES_KEYS)
    same_month = Window.partitionBy(*_SERIES_KEYS, pmod(step, lit(12)))

    def sum_history(value: Column, window: WindowSpec) -> Column:
        return zero_if_null(
            F.sum(when(step.between(first_step, -1), value)).over(window)
        )

    trend = F.pow(lit(yearly_growth), step / 12)
    recency_weight = F.pow(lit(2.0), step / _HALF_LIFE_MONTHS)
    level = ratio(
        sum_history(train_claims * recency_weight, series),
        sum_history(trend * recency_weight, series),
    )
    baseline = sum_history(train_claims, series) * ratio(
        sum_history(trend, same_month), sum_history(trend, series)
    )
    seasonality = (sum_history(train_claims, same_month) + _PRIOR_CLAIMS) / (
        baseline + _PRIOR_CLAIMS
    )
    return zero_if_null(level * trend * seasonality)


def _estimate_yearly_growth(monthly_totals: dict[int, int]) -> float:
    """Estimate the smoothed year-over-year growth factor from all pairs of months a year apart, or 1 if none exist."""
    steps = range(min(monthly_totals, default=0), -12)
    earlier_total, later_total = (
        sum(monthly_totals.get(step + shift, 0) for step in steps) for shift in (0, 12)
    )
    return (later_total + _PRIOR_CLAIMS) / (earlier_total + _PRIOR_CLAIMS)
