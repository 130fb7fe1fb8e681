"""Dry runs of the streaming jobs over a data folder.

Each function streams all available files in the folder into a scratch warehouse and returns the resulting table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimlens.defaults import FIRST_CHECK_AFTER_SNAPSHOT
from claimlens.jobs.fraud_check import FLAGGED_CLAIMS
from claimlens.schema import CLAIM_CHANGES, CLAIM_SUBMISSIONS, CLAIMS
from claimlens.sources.folders import read_stream
from claimlens.sources.scratch import new_scratch_path
from claimlens.sources.warehouse import Warehouse, open_tables, create_scratch_warehouse
from claimlens.streaming import changes, claims, submissions


def stream_admit_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return each submission's acceptance status and rejection reason, if any."""
    warehouse = create_scratch_warehouse(spark, folder)
    stream = read_stream(spark, folder, CLAIM_SUBMISSIONS)
    submissions.stream_admit_claims(
        stream, warehouse.tables.policies, warehouse
    ).awaitTermination()
    return submissions.read_routed_submissions(warehouse).select(
        "submission_id", "claim_id", "policy_id", "accepted", "reject_reason"
    )


def stream_velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weeks in which a policy received three or more distinct claims."""
    warehouse = create_scratch_warehouse(spark, folder)
    submissions.stream_velocity_alerts(
        read_stream(spark, folder, CLAIM_SUBMISSIONS), warehouse
    ).awaitTermination()
    return warehouse.read(submissions.VELOCITY_ALERTS)


def stream_first_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Return each submission's first decision within 30 days, if any."""
    warehouse = create_scratch_warehouse(spark, folder)
    streams = (
        read_stream(spark, folder, feed) for feed in (CLAIM_SUBMISSIONS, CLAIM_CHANGES)
    )
    submissions.stream_first_decision(*streams, warehouse).awaitTermination()
    return warehouse.read(submissions.FIRST_DECISIONS)


def stream_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audited changes and those that arrived too late to be applied."""
    warehouse = create_scratch_warehouse(spark, folder)
    stream = read_stream(spark, folder, CLAIM_CHANGES)
    changes.stream_audit(stream, warehouse.tables.claims, warehouse).awaitTermination()
    return changes.audit_outcomes(warehouse)


def stream_investigation_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the claims suspected of fraud after processing all changes."""
    warehouse = create_scratch_warehouse(spark, folder)
    stream = read_stream(spark, folder, CLAIM_CHANGES)
    changes.stream_investigation_queue(
        stream, warehouse.tables.claims, warehouse
    ).awaitTermination()
    return warehouse.read(changes.SUSPECTED_CLAIMS)


def stream_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs per month and policy type after processing all claims."""
    warehouse = create_scratch_warehouse(spark, folder)
    stream = read_stream(spark, folder, CLAIMS)
    claims.stream_monthly_kpis(
        stream, warehouse.tables.policies, warehouse
    ).awaitTermination()
    return warehouse.read(claims.MONTHLY_KPIS)


def incremental_fraud_check(
    spark: SparkSession, folder: str, run_at: datetime = FIRST_CHECK_AFTER_SNAPSHOT
) -> DataFrame:
    """Stream the folder's claims into an empty warehouse and return the flagged claims."""
    warehouse = Warehouse(spark, new_scratch_path(spark))
    stream = read_stream(spark, folder, CLAIMS)
    policies = open_tables(spark, folder).policies
    claims.incremental_fraud_check(
        stream, policies, warehouse, clock=lambda: run_at
    ).awaitTermination()
    return warehouse.read(FLAGGED_CLAIMS).select(
        *CLAIMS.key, "policy_id", "high_amount", "early_claim", "risk_score"
    )
