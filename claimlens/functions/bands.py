"""Reporting bands for scores and rates. Lower bounds are inclusive unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, when

from claimlens.functions.numbers import ColumnOrName, column

# Minimum risk score for each customer tier and worklist band.
RISK_TIERS = {"CRITICAL": 85, "HIGH": 65, "MEDIUM": 40}
WORKLIST_BANDS = {"RED": 85, "AMBER": 70}

# Inclusive high-risk threshold for a customer or queue row, and the queue's target mean score.
HIGH_RISK_SCORE = 80
TARGET_RISK_SCORE = 70


def _score_band(score: ColumnOrName, lower_bounds: dict[str, int]) -> Column:
    return coalesce(
        *(when(column(score) >= bound, name) for name, bound in lower_bounds.items())
    )


def risk_tier(max_score: ColumnOrName) -> Column:
    """Return a customer's risk tier, defaulting to LOW if the score is null or below every threshold."""
    return coalesce(_score_band(max_score, RISK_TIERS), lit("LOW"))


def worklist_band(score: ColumnOrName) -> Column:
    """Return a queue row's band, or null if the score is null or below the AMBER threshold."""
    return _score_band(score, WORKLIST_BANDS)


def fraud_band(fraud_cases: ColumnOrName, claim_count: ColumnOrName) -> Column:
    """Return RED for a fraud rate > 20%, AMBER for >= 10%, else GREEN. Compares counts to avoid rounding error."""
    scaled_cases = column(fraud_cases) * 100
    claim_count = greatest(column(claim_count), lit(1))
    return (
        when(scaled_cases > claim_count * 20, "RED")
        .when(scaled_cases >= claim_count * 10, "AMBER")
        .otherwise("GREEN")
    )


def quartile_label(quartile: ColumnOrName) -> Column:
    quartile = column(quartile)
    return (
        when(quartile == 1, "HIGH RISK")
        .when(quartile == 2, "MEDIUM RISK")
        .otherwise("LOW RISK")
    )
