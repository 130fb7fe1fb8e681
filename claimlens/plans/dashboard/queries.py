"""Entry points that build the dashboard datasets from a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlens.defaults import SNAPSHOT_DATE
from claimlens.functions.bands import HIGH_RISK_SCORE
from claimlens.plans.dashboard import (
    customer_page,
    executive_page,
    investigation_page,
    kpis,
    trend_page,
)
from claimlens.plans.dashboard.filters import Selection, Slicers, selection_totals
from claimlens.schema import CONFIRMED_FRAUD, UNDER_REVIEW
from claimlens.sources.warehouse import open_tables

# The dashboard's filter presets.
WORKLIST_PRESETS = {
    "all": Slicers(),
    "sliced": Slicers(review_outcome=UNDER_REVIEW, policy_type="Auto"),
    "high_risk": Slicers(min_score=HIGH_RISK_SCORE),
}
_WOMEN = "gender = 'F'"
_AUTO_POLICIES = "policy_type = 'Auto'"
_THEFTS_OF_2024 = "claim_type = 'Theft' AND claim_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"
FILTER_PRESETS = {
    "none": Selection(),
    "customer": Selection(customers=_WOMEN),
    "policy": Selection(policies=_AUTO_POLICIES),
    "claim": Selection(claims=_THEFTS_OF_2024),
    "all": Selection(_WOMEN, _AUTO_POLICIES, _THEFTS_OF_2024),
}


def claim_kpis(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("claim_year", "policy_type", "state"),
) -> DataFrame:
    """Return claim KPIs with all subtotals, grouped by year, policy type and state by default."""
    return kpis.claim_kpis(open_tables(spark, folder), by, subtotals=True)


def queue_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the queue size and mean risk score by review outcome and policy type, with all subtotals."""
    return kpis.queue_kpis(
        open_tables(spark, folder), ["review_outcome", "policy_type"], subtotals=True
    )


def customer_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return high-risk customer counts per city, per state and overall."""
    return kpis.customer_kpis_by_place(open_tables(spark, folder))


def cross_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer, policy and claim totals for each filter preset."""
    return selection_totals(open_tables(spark, folder), FILTER_PRESETS)


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headline KPIs for the executive page."""
    return executive_page.kpi_cards(open_tables(spark, folder))


def policy_type_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data for the executive page's three charts by policy type."""
    return executive_page.policy_type_charts(open_tables(spark, folder))


def payout_vs_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Return claims, payouts and fraud cases per policy type, for active policies only."""
    return executive_page.payout_vs_fraud(open_tables(spark, folder))


def fraud_rate_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraud rate per policy type, regardless of policy status."""
    return executive_page.fraud_rate_by_type(open_tables(spark, folder))


def queue_worklist(
    spark: SparkSession,
    folder: str,
    as_of: date = SNAPSHOT_DATE,
    review_outcome: str | None = None,
    policy_type: str | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """Return the colour-banded worklist for the given slicers, or for every preset if none are set."""
    slicers = Slicers(review_outcome, policy_type, min_score)
    selections = WORKLIST_PRESETS if slicers == Slicers() else {"chosen": slicers}
    return investigation_page.queue_worklists(
        open_tables(spark, folder), as_of, selections
    )


def risk_gauge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the queue's mean risk score against its target, and the high-risk customer count."""
    return investigation_page.risk_gauge(open_tables(spark, folder))


def tier_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer count and claimed amount per risk tier."""
    return customer_page.tier_exposure(open_tables(spark, folder))


def claims_vs_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return claim count against maximum risk score per customer, with the trend line."""
    return customer_page.claims_vs_risk(open_tables(spark, folder))


def top_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Return the top `n` customers by claimed amount."""
    return customer_page.top_customers(open_tables(spark, folder), n)


def customer_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detail table for customers in the queue with confirmed fraud."""
    return customer_page.customer_detail(
        open_tables(spark, folder), Slicers(review_outcome=CONFIRMED_FRAUD)
    )


def claimed_vs_approved(spark: SparkSession, folder: str) -> DataFrame:
    """Return claimed and approved amounts per month."""
    return trend_page.claimed_vs_approved(open_tables(spark, folder))


def claim_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly claim counts by claim type."""
    return trend_page.claim_type_mix(open_tables(spark, folder))


def rolling_3m_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean daily claim count over a rolling three-month window."""
    return trend_page.rolling_3m_claims(open_tables(spark, folder))


def last_month_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Return the suspected fraud count for the month before the latest claim month."""
    return trend_page.last_month_fraud(open_tables(spark, folder))
