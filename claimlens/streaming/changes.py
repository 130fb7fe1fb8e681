"""Jobs on the stream of claim changes: the audit trail and the set of suspected claims."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from claimlens.functions.measures import is_suspected
from claimlens.jobs.audit import (
    AUDITED_CHANGES,
    is_status_change,
    log_status_changes,
    with_old_and_new_values,
)
from claimlens.jobs.merges import CHANGES
from claimlens.jobs.rows import filter_new_messages
from claimlens.operators.frames import union_all
from claimlens.operators.ordered import max_before, scan_groups
from claimlens.operators.pruning import KeySet
from claimlens.schema import (
    CLAIM_CHANGES,
    CLAIMS,
    FRAUD_SUSPECTED,
    Table,
    unconstrained_fields,
)
from claimlens.sources.scratch import materialize
from claimlens.sources.warehouse import Transaction, Warehouse
from claimlens.streaming.runner import start_stream
from claimlens.streaming.state import SortedCopy, StateTable

# The audit's state: the ids seen, and of each batch the latest change per claim.
_RECEIVED_CHANGES = Table(
    "received_changes", fields=CLAIM_CHANGES.pick("change_id"), clustered_by="change_id"
)
_LATEST_CHANGES = replace(CLAIM_CHANGES, name="latest_changes", clustered_by="claim_id")
_NEW_VALUE_COLUMNS = ("new_status", "new_approved_amount", "new_resolution_date")
LATE_CHANGES = Table(
    "late_changes",
    AUDITED_CHANGES.key,
    AUDITED_CHANGES.pick(*AUDITED_CHANGES.key, "changed_at", *_NEW_VALUE_COLUMNS)
    + unconstrained_fields(claim_id="bigint"),
)
SUSPECTED_CLAIMS = Table(
    "suspected_claims",
    CLAIMS.key,
    CLAIMS.pick(*CLAIMS.key, "policy_id", "claim_amount")
    + unconstrained_fields(
        stored_status="string", last_change_id="bigint", last_changed_at="timestamp_ntz"
    ),
    clustered_by="claim_id",
)


def _latest_per_claim(changes: DataFrame) -> DataFrame:
    return CHANGES.latest(changes).select("claim_id", "latest.*")


def stream_audit(
    changes: DataFrame,
    claims: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Audit changes of status as they arrive in `change_id` order, starting from the values in `claims`.

    An entry is never rewritten, so a change older than one already applied to its claim can't take
    effect. It goes to LATE_CHANGES instead. A batch reads only its own claims' stored values and latest changes.
    """
    stored = SortedCopy(
        "audited_claims",
        claims.select(*CLAIMS.key, "status", "approved_amount"),
        "claim_id",
    )

    def audit(transaction: Transaction, batch: DataFrame) -> None:
        received = KeySet(batch, "change_id").near(warehouse.read(_RECEIVED_CHANGES))
        new = materialize(filter_new_messages(batch, received, "change_id"))
        ids = KeySet(new, "claim_id")
        # The latest change to have arrived before is the last one applied, whether in this batch or an earlier one.
        in_batch = scan_groups(
            new, "claim_id", ["change_id"], {"previous": max_before(CHANGES.version())}
        )
        in_turn = (
            CHANGES.with_latest_of(warehouse.read(_LATEST_CHANGES), in_batch, ids)
            .withColumn("previous", greatest("previous", "latest"))
            .withColumn(
                "is_late",
                coalesce(col("previous.changed_at") > col("changed_at"), lit(False)),
            )
            .drop("latest")
        )
        updates = with_old_and_new_values(
            in_turn,
            ids.fetch(stored.read(transaction), spread_by="claim_date"),
            probe=new,
        )
        updates = materialize(updates.filter(col("is_late") | is_status_change()))
        log_status_changes(transaction, updates.filter(~col("is_late")), run_at=None)
        transaction.append(LATE_CHANGES, updates.filter("is_late"))
        transaction.append(_RECEIVED_CHANGES, new)
        transaction.append(_LATEST_CHANGES, _latest_per_claim(new))

    states = [
        StateTable(_RECEIVED_CHANGES),
        StateTable(_LATEST_CHANGES, _latest_per_claim),
    ]
    return start_stream(changes, warehouse, "audit", audit, every, states)


def audit_outcomes(warehouse: Warehouse) -> DataFrame:
    """What `stream_audit` has written so far, as rows of `kind` audit and late."""
    audited = warehouse.read(AUDITED_CHANGES).withColumns(
        {"claim_id": col("record_id"), "kind": lit("audit")}
    )
    late = warehouse.read(LATE_CHANGES).withColumn("kind", lit("late"))
    return union_all([audited, late]).select(
        *AUDITED_CHANGES.key,
        "claim_id",
        "kind",
        "changed_at",
        "old_status",
        "old_approved_amount",
        *_NEW_VALUE_COLUMNS,
    )


def stream_investigation_queue(
    changes: DataFrame,
    claims: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Keep SUSPECTED_CLAIMS equal to the claims whose latest change, or else stored status, is Fraud Suspected.

    A streaming aggregate remembers each claim's latest change, so an older one arriving late has no effect.
    """
    shown = [
        *CLAIMS.key,
        "policy_id",
        "claim_amount",
        col("status").alias("stored_status"),
    ]
    stored = SortedCopy("queueable_claims", claims.select(shown), "claim_id")
    if not warehouse.holds(SUSPECTED_CLAIMS):
        with warehouse.transaction() as transaction:
            at_start = claims.filter(is_suspected()).select(shown)
            transaction.replace(
                SUSPECTED_CLAIMS,
                union_all([warehouse.read(SUSPECTED_CLAIMS), at_start]),
            )

    def update_queue(transaction: Transaction, batch: DataFrame) -> None:
        # The aggregate's state is saved only once the batch has been read to its end, which a join may not do.
        latest = materialize(batch)
        named = KeySet(latest, "claim_id").fetch(
            stored.read(transaction), spread_by="claim_date"
        )
        changed = materialize(
            named.join(latest, "claim_id").select(
                *named.columns,
                col("latest.change_id").alias("last_change_id"),
                col("latest.changed_at").alias("last_changed_at"),
                (col("latest.status") == FRAUD_SUSPECTED).alias("belongs"),
            )
        )
        transaction.upsert(SUSPECTED_CLAIMS, changed.filter("belongs"), scope=changed)

    states = [StateTable(SUSPECTED_CLAIMS)]
    return start_stream(
        CHANGES.latest(changes),
        warehouse,
        "investigation_queue",
        update_queue,
        every,
        states,
    )
