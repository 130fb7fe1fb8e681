"""Dry runs of the batch jobs against a data directory.

Each function runs its job end to end, writing to a scratch warehouse, and returns the job's report.
The input directory is never modified.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimlens.defaults import (
    FEEDS_CLOSED_AT,
    FIRST_CHECK_AFTER_FEEDS,
    FIRST_CHECK_AFTER_SNAPSHOT,
    SNAPSHOT_DATE,
)
from claimlens.functions.dates import timestamp
from claimlens.jobs import (
    admission,
    appends,
    cycle,
    deletes,
    duplicates,
    exports,
    fraud_check,
    inserts,
    load,
    merges,
    publishing,
    upkeep,
)
from claimlens.jobs.rows import get_max_key
from claimlens.operators.frames import union_all
from claimlens.plans.fraud.rules import DEFAULT_RULES, scoring_candidates
from claimlens.schema import CLAIMS, FRAUD_FLAGS, TYPED_FEEDS
from claimlens.sources.scratch import new_scratch_path
from claimlens.sources.warehouse import Warehouse, open_tables, create_scratch_warehouse


def database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six warehouse tables and report the rows loaded and quarantined."""
    return load.build_load_report(
        load.load_database(spark, data_dir, new_scratch_path(spark))
    )


def write_claims_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write claims partitioned by year and report each year's control totals."""
    warehouse = Warehouse(spark, new_scratch_path(spark))
    load.write_claims_by_year(warehouse, open_tables(spark, data_dir).claims)
    return load.build_claim_years_report(warehouse)


def customer_bulk_insert(
    spark: SparkSession, data_dir: str, run_at: datetime = FEEDS_CLOSED_AT
) -> DataFrame:
    """Insert signups into customers and report the outcome of each."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return inserts.insert_customers(
        warehouse, warehouse.tables.customer_signups, run_at
    )


def policy_bulk_insert(
    spark: SparkSession, data_dir: str, run_at: datetime = FEEDS_CLOSED_AT
) -> DataFrame:
    """Insert applications into policies and report the outcome of each."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return inserts.insert_policies(
        warehouse, warehouse.tables.policy_applications, run_at
    )


def claim_intake(
    spark: SparkSession, data_dir: str, run_at: datetime = FEEDS_CLOSED_AT
) -> DataFrame:
    """Ingest submissions into claims and report the outcome of each."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return inserts.take_in_claims(warehouse, warehouse.tables.claim_submissions, run_at)


def admit_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored claim would be admitted given its policy's current status."""
    tables = open_tables(spark, data_dir)
    return admission.admit_claims(
        tables.claims.select(*CLAIMS.key, "policy_id"), tables.policies
    )


def claim_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into claims and report the merged claims."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return merges.merge_claim_changes(warehouse, warehouse.tables.claim_changes)


def flag_review_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge review outcomes into the fraud flags and report the merged flags."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return merges.merge_flag_reviews(warehouse, warehouse.tables.flag_reviews)


def audit_status_changes(
    spark: SparkSession, data_dir: str, run_at: datetime = FEEDS_CLOSED_AT
) -> DataFrame:
    """Write claim status changes to the audit log and report the new entries."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return merges.audit_status_changes(
        warehouse, warehouse.tables.claim_changes, run_at
    )


def restrict_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests and report the outcome for each targeted row."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return deletes.restrict_delete(warehouse, warehouse.tables.delete_requests)


def new_fraud_flags(
    spark: SparkSession, data_dir: str, run_at: datetime = FIRST_CHECK_AFTER_SNAPSHOT
) -> DataFrame:
    """Return the fraud flags that a fraud check would insert."""
    tables = open_tables(spark, data_dir)
    flagged = DEFAULT_RULES.flag(scoring_candidates(tables)).withColumn(
        "flagged_at", timestamp(run_at)
    )
    flags = fraud_check.new_fraud_flags(
        flagged, lambda table, _: get_max_key(tables[table], table.id_column)
    )
    return flags.select(FRAUD_FLAGS.columns)


def mark_suspected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims table as it would be after a fraud check."""
    tables = open_tables(spark, data_dir)
    return fraud_check.mark_suspected(
        tables.claims, DEFAULT_RULES.flag(scoring_candidates(tables))
    )


def run_fraud_check(
    spark: SparkSession, data_dir: str, run_at: datetime = FIRST_CHECK_AFTER_SNAPSHOT
) -> DataFrame:
    """Run the fraud check once and report the flagged claims with their flags and audit entries."""
    return fraud_check.run_fraud_check(
        create_scratch_warehouse(spark, data_dir), run_at
    ).flagged.select(
        *CLAIMS.key,
        "flag_id",
        "log_id",
        "risk_score",
        "flag_reason",
        "flagged_at",
        "review_outcome",
        "old_status",
        "new_status",
    )


def weekly_fraud_check(
    spark: SparkSession, data_dir: str, until: datetime = FIRST_CHECK_AFTER_SNAPSHOT
) -> DataFrame:
    """Backfill the weekly fraud checks and report which run flagged each claim."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    fraud_check.run_weekly_checks(warehouse, until)
    return warehouse.read(fraud_check.FLAGGED_CLAIMS).select(
        *CLAIMS.key,
        "policy_id",
        col("flagged_at").alias("run_at"),
        "risk_score",
        "claim_count",
    )


def publish_reporting(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Publish the six dashboard datasets and report their control totals."""
    warehouse = publishing.publish_reporting(
        open_tables(spark, data_dir), new_scratch_path(spark), as_of
    )
    return publishing.build_publication_report(warehouse)


def customer_360_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customer view, refresh it from the change feed and report the customers whose metrics changed."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return publishing.refresh_customer_view(warehouse, warehouse.tables.claim_changes)


def claims_cycle(
    spark: SparkSession, data_dir: str, run_at: datetime = FIRST_CHECK_AFTER_FEEDS
) -> DataFrame:
    """Run intake, change merge, fraud check and publishing in sequence and report each claim's outcome."""
    return cycle.build_cycle_report(
        cycle.run_cycle(spark, data_dir, new_scratch_path(spark), run_at), run_at
    )


def append_rows(
    spark: SparkSession, data_dir: str, run_at: datetime = FEEDS_CLOSED_AT
) -> DataFrame:
    """Insert the rows of the four typed feeds and report each row's outcome and main stored values."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    outcomes = []
    for table, feed in TYPED_FEEDS.items():
        feed_outcomes = appends.append_messages(
            warehouse, table, warehouse.read(feed), run_at
        )
        outcomes.append(
            feed_outcomes.withColumns(
                {"table_name": lit(table.name), "record_id": col(table.id_column)}
            )
        )
    return union_all(outcomes).select(
        *(
            "table_name",
            "insert_id",
            "outcome",
            "record_id",
            "full_name",
            "email",
            "specialization",
            "is_active",
        ),
        *(
            "claim_id",
            "claim_date",
            "claim_amount",
            "approved_amount",
            "status",
            "risk_score",
            "review_outcome",
        ),
        *("created_at", "flagged_at"),
    )


def expire_policies(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Expire policies past their end date and report all policies, with late-claim totals for those just expired."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    expired = upkeep.expire_policies(warehouse, today)
    return upkeep.build_expiry_report(warehouse.tables, expired)


def assign_adjusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign open claims without an active adjuster to specialists and report the assignments."""
    return upkeep.assign_adjusters(create_scratch_warehouse(spark, data_dir))


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate customers and report each customer's surviving record, policies and contact details."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    tables_before = warehouse.tables
    merged = duplicates.merge_duplicate_customers(warehouse)
    return duplicates.build_customer_merge_report(
        tables_before, warehouse.tables, merged
    )


def dashboard_csv_export(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Export the dashboard datasets to CSV, re-export as of a week later and report column totals from the files."""
    tables = open_tables(spark, data_dir)
    target_path = new_scratch_path(spark)
    exports.export_dashboard(tables, target_path, as_of)
    return exports.compute_control_totals(
        exports.export_dashboard(tables, target_path, as_of + timedelta(weeks=1))
    )


def ordered_report_pack(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Export the sorted standard reports and investigation queue and report each row's position in the files."""
    target_path = new_scratch_path(spark)
    exports.export_report_pack(open_tables(spark, data_dir), target_path, as_of)
    return exports.build_report_pack_index(spark, target_path)
