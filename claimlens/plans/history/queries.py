"""Entry points that build the audit trail reports from a data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimlens.defaults import YEAR_END_CLOSE
from claimlens.plans.history import audit_trail
from claimlens.sources.warehouse import open_tables


def claim_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each claim's status from the audit log."""
    return audit_trail.claim_status_history(open_tables(spark, folder))


def claims_as_of(
    spark: SparkSession, folder: str, as_of: datetime = YEAR_END_CLOSE
) -> DataFrame:
    """Return each claim's status at a past point in time."""
    return audit_trail.claims_as_of(open_tables(spark, folder), as_of)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and durations of claim status transitions."""
    return audit_trail.status_transitions(open_tables(spark, folder))


def audit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the audit trail and mismatches with the claims table."""
    return audit_trail.audit_reconciliation(open_tables(spark, folder))
