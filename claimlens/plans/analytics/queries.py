"""Entry points for running the standard analytics reports on a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlens.defaults import SNAPSHOT_DATE
from claimlens.plans.analytics import periods, premiums, rankings, reserves, sequences
from claimlens.sources.warehouse import open_tables

# Predefined periods for the claims summary report.
PERIOD_REPORTS = {
    "auto": periods.Period(date(2023, 1, 1), date(2024, 12, 31), "Auto"),
    "all": periods.Period(date(2022, 1, 1), date(2024, 12, 31)),
}


def risk_leaderboard(
    spark: SparkSession, data_dir: str, fix_fanout: bool = False, ordered: bool = False
) -> DataFrame:
    """Rank customers with claims by total risk score."""
    return rankings.risk_leaderboard(open_tables(spark, data_dir), fix_fanout, ordered)


def claim_velocity(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Return the number of days between consecutive claims on each policy."""
    return sequences.claim_velocity(open_tables(spark, data_dir), ordered)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly claim totals with three-month moving averages."""
    return periods.monthly_trend(open_tables(spark, data_dir))


def policy_risk_quartiles(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Assign policies to quartiles by claim-to-coverage ratio."""
    return rankings.policy_risk_quartiles(open_tables(spark, data_dir), ordered)


def adjuster_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each adjuster's workload, outcomes and payout rank."""
    return rankings.adjuster_performance(open_tables(spark, data_dir))


def policy_claim_chains(
    spark: SparkSession, data_dir: str, max_depth: int = 3, ordered: bool = False
) -> DataFrame:
    """Return the paths from active policies through their claims."""
    return sequences.policy_claim_chains(
        open_tables(spark, data_dir), max_depth, ordered
    )


def claims_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claims for each period in `PERIOD_REPORTS`, with the period name in `report`."""
    return periods.claims_summaries(open_tables(spark, data_dir), PERIOD_REPORTS)


def customer_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's payouts as a percentage of their premiums."""
    return premiums.customer_loss_ratio(open_tables(spark, data_dir))


def fraud_share_of_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud amounts as percentages of earned premium, per policy type and year."""
    return premiums.fraud_share_of_premium(open_tables(spark, data_dir))


def loss_reserves(
    spark: SparkSession, data_dir: str, valuation_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return paid losses and projected reserves by policy type, incident quarter and development age."""
    return reserves.loss_reserves(open_tables(spark, data_dir), valuation_date)
