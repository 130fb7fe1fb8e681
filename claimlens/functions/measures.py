"""Claim measures shared by the reports and the dashboard.

Measures are computed in two stages. Totals are additive, so they can be rolled up or updated
incrementally without rescanning the claims. Rates are then derived from the totals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from claimlens.functions.numbers import zero_if_null, percent, ratio, total
from claimlens.schema import CONFIRMED_FRAUD, FALSE_POSITIVE, FRAUD_SUSPECTED


def is_suspected() -> Column:
    return col("status") == FRAUD_SUSPECTED


def is_confirmed() -> Column:
    return col("review_outcome") == CONFIRMED_FRAUD


def is_false_positive() -> Column:
    return col("review_outcome") == FALSE_POSITIVE


def claim_totals() -> list[Column]:
    """Return aggregate expressions that compute the additive measures from claim rows."""
    return [
        count("*").alias("total_claims"),
        total("claim_amount").alias("total_claimed_eur"),
        total("approved_amount").alias("total_approved_eur"),
        count_if(is_suspected()).alias("fraud_cases"),
        total("claim_amount", where=is_suspected()).alias("revenue_at_risk_eur"),
    ]


def merged_claim_totals() -> list[Column]:
    """Return aggregate expressions that roll up pre-aggregated `claim_totals` rows."""
    counts = [
        zero_if_null(F.sum(name)).alias(name)
        for name in ("total_claims", "fraud_cases")
    ]
    amounts = [
        total(name).alias(name)
        for name in ("total_claimed_eur", "total_approved_eur", "revenue_at_risk_eur")
    ]
    return counts + amounts


def claim_rates() -> dict[str, Column]:
    """Return the measures derived from the totals. Percentages with a zero or null denominator default to 0."""
    return {
        "fraud_rate_pct": zero_if_null(percent("fraud_cases", "total_claims")),
        "payout_ratio_pct": zero_if_null(
            percent("total_approved_eur", "total_claimed_eur")
        ),
        "avg_claim_eur": ratio("total_claimed_eur", "total_claims"),
    }


def verdict_counts() -> list[Column]:
    """Return aggregate expressions that count confirmed and false-positive flags."""
    return [
        count_if(is_confirmed()).alias("confirmed"),
        count_if(is_false_positive()).alias("false_positives"),
    ]


def confirmed_share() -> Column:
    """Return the percentage of resolved flags that were confirmed, using the `verdict_counts` columns."""
    return percent("confirmed", col("confirmed") + col("false_positives"))
