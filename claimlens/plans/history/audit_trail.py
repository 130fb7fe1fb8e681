"""Status history, point-in-time snapshots, transition times and audit trail reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    max_by,
    min_by,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from claimlens.functions.dates import seconds_between, timestamp
from claimlens.functions.numbers import ratio
from claimlens.operators.frames import evaluate_once, explode_labels
from claimlens.operators.ordered import (
    Scan,
    count_before,
    exact_median,
    next_row,
    previous_row,
    scan_groups,
)
from claimlens.schema import CLAIMS
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables

_LOG_ORDER = ["changed_at", "log_id"]


def _claim_updates(audit_log: DataFrame) -> DataFrame:
    return audit_log.filter(
        (col("table_name") == CLAIMS.name)
        & (col("action") == "UPDATE")
        & col("record_id").isNotNull()
        & col("changed_at").isNotNull()
    )


def _extract_json_field(
    variant_column: str, name: str, type_pattern: str, sql_type: str
) -> Column:
    """Extract a field from parsed JSON as `sql_type`, or null if its type doesn't match `type_pattern`."""
    value = try_variant_get(variant_column, f"$.{name}", "variant")
    return when(
        schema_of_variant(value).rlike(f"^({type_pattern})"), value.try_cast(sql_type)
    )


def status_entries(audit_log: DataFrame) -> DataFrame:
    """Parse timestamped claim updates, keeping those with a status in both the before and after images."""
    images = {
        "before": try_parse_json("old_value"),
        "after": try_parse_json("new_value"),
    }
    status_fields = {
        "old_status": _extract_json_field("before", "status", "STRING", "string"),
        "new_status": _extract_json_field("after", "status", "STRING", "string"),
    }
    amount = _extract_json_field(
        "after", "approved_amount", "BIGINT|DECIMAL|DOUBLE", "decimal(12,2)"
    )
    return (
        evaluate_once(evaluate_once(_claim_updates(audit_log), images), status_fields)
        .dropna(subset=list(status_fields))
        .select(
            "log_id",
            "record_id",
            "changed_at",
            *status_fields,
            amount.alias("approved_amount"),
        )
    )


def _scan_status_history(tables: Tables, scans: Mapping[str, Scan]) -> DataFrame:
    entries = status_entries(tables.audit_log)
    return scan_groups(
        entries, "record_id", _LOG_ORDER, scans, probe=_claim_updates(tables.audit_log)
    )


def claim_status_history(tables: Tables) -> DataFrame:
    """Build an SCD Type 2 history in which each audit entry is a numbered claim version, valid until the next."""
    return _scan_status_history(
        tables, {"earlier": count_before(), "next": next_row("changed_at")}
    ).select(
        "log_id",
        col("record_id").alias("claim_id"),
        (col("earlier") + 1).alias("version"),
        col("new_status").alias("status"),
        "approved_amount",
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )


def claims_as_of(tables: Tables, as_of: datetime) -> DataFrame:
    """Return the status at `as_of`, and its source, for every claim filed before that date.

    Uses the new status of the last earlier entry, falling back to the old status of the first later entry and
    then to the stored status.
    """
    is_earlier = col("changed_at") < timestamp(as_of)
    nearest_statuses = (
        status_entries(tables.audit_log)
        .groupBy(col("record_id").alias("claim_id"))
        .agg(
            max_by("new_status", when(is_earlier, struct(*_LOG_ORDER))).alias(
                "set_earlier"
            ),
            min_by("old_status", when(~is_earlier, struct(*_LOG_ORDER))).alias(
                "replaced_later"
            ),
        )
    )
    source = (
        when(col("set_earlier").isNotNull(), "earlier_entry")
        .when(col("replaced_later").isNotNull(), "later_entry")
        .otherwise("stored")
    )
    return (
        tables.claims.filter(col("claim_date") < as_of.date())
        .join(nearest_statuses, "claim_id", "left")
        .select(
            *CLAIMS.key,
            coalesce("set_earlier", "replaced_later", "status").alias("status_then"),
            col("status").alias("status_now"),
            source.alias("source"),
        )
    )


def status_transitions(tables: Tables) -> DataFrame:
    """Count each status transition, with the mean and exact median hours spent in the old status.

    An entry has a duration only if its old status matches the new status of the claim's previous entry.
    """
    transition_keys = ["old_status", "new_status"]
    previous = col("previous")
    duration = when(
        previous.new_status == col("old_status"),
        seconds_between(previous.changed_at, "changed_at"),
    )
    history = _scan_status_history(
        tables, {"previous": previous_row("new_status", "changed_at")}
    )
    counts = materialize(
        history.groupBy(*transition_keys, duration.alias("seconds")).agg(
            count("*").alias("entries")
        )
    )
    seconds = col("seconds")
    entries = col("entries")
    mean_seconds = ratio(
        F.sum(seconds.cast("double") * entries),
        F.sum(when(seconds.isNotNull(), entries)),
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("old_status"))
    return (
        counts.groupBy(transition_keys)
        .agg(F.sum(entries).alias("transitions"), mean_seconds.alias("mean"))
        .join(
            exact_median(counts.dropna(), transition_keys, "seconds", "entries"),
            transition_keys,
            "left",
        )
        .select(
            *transition_keys,
            "transitions",
            ratio("transitions", total_outgoing).alias("share_of_old_status"),
            (col("mean") / 3600).alias("mean_hours"),
            (col("median") / 3600).alias("median_hours"),
        )
    )


def audit_reconciliation(tables: Tables) -> DataFrame:
    """Find entries that break a claim's status chain, and latest entries that don't match the claims table."""
    history = _scan_status_history(
        tables, {"previous": previous_row("new_status"), "next": next_row("log_id")}
    )
    is_last = col("next").isNull()
    is_broken_chain = col("previous.new_status") != col("old_status")
    # A claim id has at most one row per day, so the collected set of statuses stays small.
    stored_statuses = tables.claims.groupBy("claim_id").agg(
        collect_set("status").alias("statuses")
    )
    # Only each claim's last entry needs a match. The others use their unique log id as the join key to avoid skew.
    keyed_entries = history.filter(is_last | is_broken_chain).withColumn(
        "claim_id", when(is_last, col("record_id")).otherwise(col("log_id"))
    )
    checks = {
        "broken_chain": is_broken_chain,
        "unknown_claim": is_last & col("statuses").isNull(),
        "status_mismatch": is_last & ~array_contains("statuses", col("new_status")),
    }
    return explode_labels(
        keyed_entries.join(stored_statuses, "claim_id", "left"), "finding", checks
    ).select("log_id", "finding", "record_id", "old_status", "new_status")
