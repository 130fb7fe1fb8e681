"""Audit logging that records before and after images for every update that changes a claim's status."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, when

from claimlens.functions.dates import timestamp
from claimlens.jobs.rows import apply_defaults, prune_history, reserve_keys
from claimlens.operators.joins import skew_join
from claimlens.operators.ordered import add_row_numbers, previous_row, scan_groups
from claimlens.schema import AUDIT_LOG, CLAIMS, Table, unconstrained_fields
from claimlens.sources.scratch import materialize
from claimlens.sources.warehouse import Transaction

# Links each audit entry to its source change and claim row, since the audit log references only the claim ID.
AUDITED_CHANGES = Table(
    "audited_changes",
    key=("change_id", "claim_date"),
    fields=unconstrained_fields(
        change_id="bigint",
        claim_date="date",
        log_id="bigint",
        record_id="bigint",
        changed_at="timestamp_ntz",
        old_status="string",
        old_approved_amount="decimal(12,2)",
        new_status="string",
        new_approved_amount="decimal(12,2)",
        new_resolution_date="date",
        old_value="string",
        new_value="string",
        run_at="timestamp_ntz",
    ),
)


def _row_image_json(prefix: str, *column_names: str) -> Column:
    row_image = struct(*(col(f"{prefix}_{name}").alias(name) for name in column_names))
    return to_json(row_image, {"ignoreNullFields": "false"})


def with_audit_columns(updates: DataFrame, changed_at: str = "changed_at") -> DataFrame:
    """Add the audit log columns to updates that have `log_id`, `claim_id` and the `old_*` and `new_*` columns."""
    entries = updates.withColumns(
        {
            "table_name": lit(CLAIMS.name),
            "record_id": col("claim_id"),
            "action": lit("UPDATE"),
            "old_value": _row_image_json("old", "status", "approved_amount"),
            "new_value": _row_image_json(
                "new", "status", "approved_amount", "resolution_date"
            ),
        }
    )
    return apply_defaults(entries, AUDIT_LOG, col(changed_at))


def is_status_change() -> Column:
    """Return the predicate for audited updates. Excludes amount-only edits and transitions to or from a null status."""
    return col("old_status") != col("new_status")


def with_old_and_new_values(
    changes: DataFrame, claims: DataFrame, probe: DataFrame
) -> DataFrame:
    """Join each change to every claim row with the same `claim_id`, adding the `old_*` and `new_*` columns.

    `changes` must have a `previous` struct holding the preceding change. If it is null, the old values come
    from the stored claim. `probe` is a cheap-to-compute DataFrame with the claim IDs in `changes`.
    """
    stored_claims = claims.select(
        *CLAIMS.key, struct("status", "approved_amount").alias("stored")
    )
    is_first_change = col("previous").isNull()
    old_columns = {
        f"old_{name}": when(is_first_change, col(f"stored.{name}")).otherwise(
            col(f"previous.{name}")
        )
        for name in ("status", "approved_amount")
    }
    return (
        skew_join(
            changes, stored_claims, "claim_id", spread_by="change_id", probe=probe
        )
        .withColumns(old_columns)
        .withColumnsRenamed(
            {
                name: f"new_{name}"
                for name in ("status", "approved_amount", "resolution_date")
            }
        )
        .drop("stored", "previous")
    )


def find_status_changes(claims: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the updates to audit when deduplicated `changes` are applied to `claims` by timestamp, then change ID."""
    scans = {"previous": previous_row("status", "approved_amount")}
    changes_with_previous = scan_groups(
        changes, "claim_id", ["changed_at", "change_id"], scans
    )
    return with_old_and_new_values(changes_with_previous, claims, probe=changes).filter(
        is_status_change()
    )


def log_status_changes(
    transaction: Transaction, updates: DataFrame, run_at: datetime | None
) -> None:
    """Assign chronological log IDs to the updates from `find_status_changes` and append them to the audit log."""
    numbered_updates, row_count = add_row_numbers(
        updates, ["changed_at", *AUDITED_CHANGES.key]
    )
    log_id = col("position") + reserve_keys(transaction, AUDIT_LOG, row_count)
    entries = with_audit_columns(numbered_updates.withColumn("log_id", log_id))
    transaction.append(AUDIT_LOG, entries)
    transaction.append(AUDITED_CHANGES, entries.withColumn("run_at", timestamp(run_at)))


def audit_changes(
    transaction: Transaction, claims: DataFrame, changes: DataFrame, run_at: datetime
) -> None:
    """Log the status updates that deduplicated `changes` make to `claims`, skipping any already logged."""
    logged_changes = prune_history(
        transaction.warehouse.read(AUDITED_CHANGES), changes, "change_id"
    )
    updates = find_status_changes(claims, changes).join(
        logged_changes, list(AUDITED_CHANGES.key), "left_anti"
    )
    # Materialize first: sorting samples its input, which would otherwise compute the updates twice.
    log_status_changes(transaction, materialize(updates), run_at)
