"""Claim totals over time."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, desc, lit

from claimlens.functions.dates import month_label, month_start
from claimlens.functions.measures import claim_totals
from claimlens.functions.numbers import rounded_percent, rounded_ratio, total
from claimlens.operators.frames import explode_labels
from claimlens.plans.links import join_on_policy_id
from claimlens.schema import POLICY_TYPES
from claimlens.sources.tables import Tables

# Error message for an unsupported policy type.
INVALID_POLICY_TYPE = "Invalid policy_type. Use: Auto, Home, Health, Life, or NULL"


def monthly_trend(tables: Tables) -> DataFrame:
    """Return the monthly claim count, total and mean, with three-month moving averages.

    Months without claims are excluded from both the output and the moving averages.
    """
    monthly_totals = tables.claims.groupBy(
        month_start("claim_date").alias("start")
    ).agg(count("*").alias("claim_count"), total("claim_amount").alias("total_amount"))
    # An unpartitioned window is safe here: there is only one row per calendar month.
    rolling_window = Window.orderBy("start").rowsBetween(-2, 0)
    month_count = count("*").over(rolling_window)
    return monthly_totals.select(
        month_label("start").alias("month"),
        "claim_count",
        "total_amount",
        rounded_ratio("total_amount", "claim_count").alias("avg_amount"),
        rounded_ratio(
            F.sum("claim_count").over(rolling_window), month_count, places=1
        ).alias("rolling_3m_claim_count"),
        rounded_ratio(F.sum("total_amount").over(rolling_window), month_count).alias(
            "rolling_3m_total_eur"
        ),
    ).orderBy("month")


@dataclass(frozen=True)
class Period:
    """Filter for claims filed from `start` to `end` inclusive, with an optional case-insensitive policy type."""

    start: date | None
    end: date | None
    policy_type: str | None = None

    def condition(self) -> Column:
        in_date_range = col("claim_date").between(lit(self.start), lit(self.end))
        if self.policy_type is None:
            return in_date_range
        canonical_types = {name.lower(): name for name in POLICY_TYPES}
        if self.policy_type.lower() not in canonical_types:
            raise ValueError(INVALID_POLICY_TYPE)
        return in_date_range & (
            col("policy_type") == canonical_types[self.policy_type.lower()]
        )


def claims_summary(
    tables: Tables, start: date | None, end: date | None, policy_type: str | None = None
) -> DataFrame:
    """Return totals and fraud rate by policy type and claim type for a `Period`.

    The result is empty if a date is missing or the range is reversed. Rows are sorted in `POLICY_TYPES`
    order, then by claimed amount descending.
    """
    return claims_summaries(tables, {"period": Period(start, end, policy_type)}).drop(
        "report"
    )


def claims_summaries(tables: Tables, periods: Mapping[str, Period]) -> DataFrame:
    """Compute `claims_summary` for several named periods in one pass, with the period name in `report`."""
    boundary_dates = [
        day for period in periods.values() for day in (period.start, period.end) if day
    ]
    claims = (
        tables.claims_between(min(boundary_dates), max(boundary_dates))
        if boundary_dates
        else tables.claims
    )
    claims_with_policy_type = join_on_policy_id(
        claims, tables.policies.select("policy_id", "policy_type")
    )
    return (
        explode_labels(
            claims_with_policy_type,
            "report",
            {name: period.condition() for name, period in periods.items()},
        )
        .groupBy("report", "policy_type", "claim_type")
        .agg(*claim_totals())
        .select(
            "report",
            "policy_type",
            "claim_type",
            "total_claims",
            "total_claimed_eur",
            "total_approved_eur",
            rounded_ratio("total_claimed_eur", "total_claims").alias("avg_claim_eur"),
            col("fraud_cases").alias("fraud_count"),
            rounded_percent("fraud_cases", "total_claims").alias("fraud_rate_pct"),
        )
        .orderBy(
            "report",
            array_position(lit(list(POLICY_TYPES)), col("policy_type")),
            "policy_type",
            desc("total_claimed_eur"),
            "claim_type",
        )
    )
