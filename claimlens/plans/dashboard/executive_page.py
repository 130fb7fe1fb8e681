"""Executive page datasets: KPI cards and charts by policy type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from claimlens.functions.bands import fraud_band
from claimlens.functions.measures import is_suspected
from claimlens.functions.numbers import zero_if_null, percent, total
from claimlens.plans.dashboard.kpis import claim_kpis
from claimlens.plans.links import claims_with_policy
from claimlens.plans.views.executive import executive_dashboard
from claimlens.schema import ACTIVE
from claimlens.sources.tables import Tables


def kpi_cards(tables: Tables) -> DataFrame:
    """Return a single row with the four headline KPIs and the fraud rate's colour band."""
    return claim_kpis(tables).select(
        "total_claims",
        "total_claimed_eur",
        "fraud_rate_pct",
        "revenue_at_risk_eur",
        fraud_band("fraud_cases", "total_claims").alias("fraud_band"),
    )


def policy_type_charts(tables: Tables) -> DataFrame:
    """Compute the data for all three policy type charts in one pass.

    Claims, payouts and fraud cases cover Active policies only; the fraud rate covers all policies.
    """
    is_active = col("policy_status") == ACTIVE
    return (
        claims_with_policy(
            tables, "policy_type", col("status").alias("policy_status"), how="right"
        )
        .groupBy("policy_type")
        .agg(
            count_distinct(when(is_active, col("claim_id"))).alias("total_claims"),
            total("approved_amount", where=is_active).alias("total_payout_eur"),
            count_if(is_active & is_suspected()).alias("fraud_cases"),
            zero_if_null(percent(count_if(is_suspected()), count("claim_id"))).alias(
                "fraud_rate_pct"
            ),
        )
    )


def payout_vs_fraud(tables: Tables) -> DataFrame:
    """Return data for the two bar charts: claims, payouts and fraud cases for each type with Active policies."""
    return executive_dashboard(tables).select(
        "policy_type", "total_claims", "total_payout_eur", "fraud_cases"
    )


def fraud_rate_by_type(tables: Tables) -> DataFrame:
    """Return the fraud rate per policy type for the donut chart.

    This covers policies of every status, so it differs from the executive view's rate.
    """
    return policy_type_charts(tables).select("policy_type", "fraud_rate_pct")
