"""Run the end-to-end claims pipeline as a single restartable job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from claimlens.functions.dates import timestamp
from claimlens.functions.numbers import zero_if_null
from claimlens.jobs.audit import AUDITED_CHANGES
from claimlens.jobs.fraud_check import FLAGGED_CLAIMS, run_fraud_check
from claimlens.jobs.inserts import SUBMISSIONS, take_in_claims
from claimlens.jobs.merges import apply_claim_changes
from claimlens.jobs.publishing import publish_reporting
from claimlens.operators.frames import union_all
from claimlens.plans.fraud.rules import DEFAULT_RULES, FraudRules
from claimlens.schema import CLAIMS
from claimlens.sources.warehouse import Warehouse

REPORTING_FOLDER = "reporting"


def run_cycle(
    spark: SparkSession,
    source: str,
    target: str,
    run_at: datetime,
    rules: FraudRules = DEFAULT_RULES,
) -> Warehouse:
    """Ingest claims, apply and audit changes, run the fraud check, and publish to `<target>/reporting`.

    Feeds are read from `source`, as are the stored tables until they exist in `target`. Each stage commits
    separately, so a failure leaves the previous stage's output readable, and a restart with the same `run_at`
    resumes from the first stage that isn't marked as complete.
    """
    warehouse = Warehouse(spark, target, source)
    feeds = warehouse.tables
    stages = {
        "intake": lambda: take_in_claims(warehouse, feeds.claim_submissions, run_at),
        "changes": lambda: apply_claim_changes(warehouse, feeds.claim_changes, run_at),
        "fraud_check": lambda: run_fraud_check(warehouse, run_at, rules),
        "publishing": lambda: publish_reporting(
            warehouse.tables, f"{target}/{REPORTING_FOLDER}", run_at.date()
        ),
    }
    for name, stage in stages.items():
        if warehouse.progress(f"cycle_{name}") != run_at.isoformat():
            stage()
            # A failure here reruns the stage on restart, which is safe because stages are idempotent.
            with warehouse.transaction() as transaction:
                transaction.mark(f"cycle_{name}", run_at.isoformat())
    return warehouse


def build_cycle_report(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    """Return each claim's current state and whether the run at `run_at` ingested, audited or flagged it."""
    run_timestamp = timestamp(run_at)
    key = list(CLAIMS.key)
    accepted = warehouse.read(SUBMISSIONS.outcomes).filter(
        col("outcome") == SUBMISSIONS.success
    )
    audited = warehouse.read(AUDITED_CHANGES).withColumnRenamed("record_id", "claim_id")
    flagged = warehouse.read(FLAGGED_CLAIMS).withColumnRenamed("flagged_at", "run_at")
    events = (
        union_all([accepted, audited, flagged])
        .filter(col("run_at") == run_timestamp)
        .groupBy(key)
        .agg(
            count("submission_id").alias("submissions"),
            count("log_id").alias("entries"),
            F.max("risk_score").alias("new_risk_score"),
        )
    )
    return (
        warehouse.read(CLAIMS)
        .join(events, key, "left")
        .select(
            *key,
            when(col("submissions") > 0, "submitted")
            .otherwise("stored")
            .alias("origin"),
            "status",
            "approved_amount",
            zero_if_null("entries").alias("audit_entries_added"),
            "new_risk_score",
        )
    )
