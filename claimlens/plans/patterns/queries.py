"""Entry points for running the pattern reports on a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlens.defaults import SNAPSHOT_DATE
from claimlens.plans.patterns import handling, screens, timelines
from claimlens.sources.warehouse import open_tables


def repeat_claim_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each claim with its policy's activity over the trailing 60 days, 12 months and 18 months."""
    return timelines.repeat_claim_windows(open_tables(spark, folder))


def amount_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find claims whose amount is far above the mean of their policy's earlier claims."""
    return timelines.amount_spikes(open_tables(spark, folder))


def claim_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find bursts of closely spaced claims by the same customer."""
    return timelines.claim_bursts(open_tables(spark, folder))


def coverage_exhaustion(spark: SparkSession, folder: str) -> DataFrame:
    """Find the claim at which each policy's cumulative payouts first exceeded its coverage."""
    return timelines.coverage_exhaustion(open_tables(spark, folder))


def claim_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find claims with inconsistent dates."""
    return screens.claim_date_conflicts(open_tables(spark, folder))


def duplicate_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate claims filed by a customer for the same loss."""
    return screens.duplicate_filings(open_tables(spark, folder))


def adjuster_customer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Screen for collusion between adjusters and repeat customers."""
    return screens.adjuster_customer_pairs(open_tables(spark, folder))


def regional_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three cities by fraud rate in each state."""
    return screens.regional_hotspots(open_tables(spark, folder))


def open_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily count and total amount of unresolved claims."""
    return handling.open_backlog_daily(open_tables(spark, folder))


def resolution_survival(
    spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute time-to-resolution survival curves, treating open claims as right-censored."""
    return handling.resolution_survival(open_tables(spark, folder), as_of)
