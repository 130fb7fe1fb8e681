"""Streaming jobs for claim submissions: admission, velocity alerts and first decisions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from claimlens.jobs.admission import admit_claims
from claimlens.jobs.rows import filter_new_messages
from claimlens.operators.frames import union_all
from claimlens.operators.joins import skew_semi_join
from claimlens.operators.ordered import min_before, scan_groups
from claimlens.operators.pruning import KeySet
from claimlens.schema import (
    CLAIM_SUBMISSIONS,
    DECIDED_STATUSES,
    Partitioning,
    Table,
    unconstrained_fields,
)
from claimlens.sources.scratch import materialize
from claimlens.sources.warehouse import Transaction, Warehouse
from claimlens.streaming.runner import start_stream
from claimlens.streaming.state import StateTable


def _monthly_partitioning(time_column: str) -> Partitioning:
    return Partitioning(
        "year_month", f"year({time_column}) * 100 + month({time_column})"
    )


_ADMISSION_FIELDS = CLAIM_SUBMISSIONS.fields + unconstrained_fields(
    accepted="boolean", reject_reason="string"
)
ACCEPTED_SUBMISSIONS = Table(
    "accepted_submissions", CLAIM_SUBMISSIONS.key, _ADMISSION_FIELDS
)
REJECTED_SUBMISSIONS = Table(
    "rejected_submissions", CLAIM_SUBMISSIONS.key, _ADMISSION_FIELDS
)

_CLAIM_SIGHTINGS = Table(
    "claim_sightings", fields=CLAIM_SUBMISSIONS.pick("policy_id", "claim_id", "sent_at")
)
VELOCITY_ALERTS = Table(
    "velocity_alerts",
    key=("policy_id", "window_start"),
    fields=unconstrained_fields(
        policy_id="bigint",
        window_start="timestamp_ntz",
        window_end="timestamp_ntz",
        claim_count="bigint",
        first_sent_at="timestamp_ntz",
        last_sent_at="timestamp_ntz",
    ),
    partitioning=_monthly_partitioning("window_start"),
)

_SUBMISSION_FIELDS = CLAIM_SUBMISSIONS.pick("submission_id", "claim_id", "sent_at")
_DECISION_FIELDS = unconstrained_fields(
    change_id="bigint", decided_at="timestamp_ntz", decision="string"
)
_DECISIONS = Table(
    "decisions",
    fields=unconstrained_fields(claim_id="bigint") + _DECISION_FIELDS,
    clustered_by="claim_id",
)
FIRST_DECISIONS = Table(
    "first_decisions",
    ("claim_id", "submission_id"),
    _SUBMISSION_FIELDS + _DECISION_FIELDS,
    clustered_by="claim_id",
)


def read_routed_submissions(warehouse: Warehouse) -> DataFrame:
    """Return all accepted and rejected submissions written by `stream_admit_claims` so far."""
    return warehouse.read(ACCEPTED_SUBMISSIONS).unionByName(
        warehouse.read(REJECTED_SUBMISSIONS)
    )


def stream_admit_claims(
    submissions: DataFrame,
    policies: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Route each submission exactly once to the accepted or rejected table, based on its policy's status."""

    def route_batch(transaction: Transaction, batch: DataFrame) -> None:
        new_submissions = filter_new_messages(
            batch, read_routed_submissions(warehouse), "submission_id"
        )
        admission_results = materialize(
            admit_claims(new_submissions, policies, "submission_id")
        )
        transaction.append(ACCEPTED_SUBMISSIONS, admission_results.filter("accepted"))
        transaction.append(
            REJECTED_SUBMISSIONS, admission_results.filter(~col("accepted"))
        )

    return start_stream(submissions, warehouse, "admit_claims", route_batch, every)


def stream_velocity_alerts(
    submissions: DataFrame,
    warehouse: Warehouse,
    days: int = 7,
    min_claims: int = 3,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert an alert for each policy and sliding window with at least `min_claims` distinct claims.

    A window of `days` days starts at every midnight. Each micro-batch recomputes only the windows it affects.
    Counts never decrease, so alerts are never retracted.
    """
    window_keys = list(VELOCITY_ALERTS.key)

    def explode_windows(events: DataFrame) -> DataFrame:
        sent_date = col("sent_at").cast("date")
        window_starts = array(
            *(
                date_sub(sent_date, offset).cast("timestamp_ntz")
                for offset in range(days)
            )
        )
        return events.withColumn("window_start", explode(window_starts))

    def upsert_alerts(transaction: Transaction, batch: DataFrame) -> None:
        new_events = explode_windows(batch)
        history = warehouse.read(_CLAIM_SIGHTINGS).filter(
            col("sent_at") >= new_events.agg(F.min("window_start")).scalar()
        )
        prior_events = skew_semi_join(
            explode_windows(history),
            new_events,
            window_keys,
            spread_by=["claim_id", "sent_at"],
        )
        alerts = (
            new_events.unionByName(prior_events)
            .groupBy(window_keys)
            .agg(
                count_distinct("claim_id").alias("claim_count"),
                F.min("sent_at").alias("first_sent_at"),
                F.max("sent_at").alias("last_sent_at"),
            )
            .filter(col("claim_count") >= min_claims)
            .withColumn("window_end", col("window_start") + timedelta(days=days))
        )
        transaction.upsert(VELOCITY_ALERTS, materialize(alerts))
        transaction.append(_CLAIM_SIGHTINGS, batch.distinct())

    return start_stream(
        submissions.select(_CLAIM_SIGHTINGS.columns).dropna(),
        warehouse,
        "velocity_alerts",
        upsert_alerts,
        every,
    )


def first_decisions(
    submissions: DataFrame, decisions: DataFrame, within: timedelta
) -> DataFrame:
    """Join each submission to its claim's first decision in [`sent_at`, `sent_at` + `within`], or to nulls.

    This is an as-of join. Each claim's submissions and decisions are scanned together in reverse time order,
    tracking the next decision, which avoids a many-to-many join.
    """
    events = union_all([submissions, decisions])
    is_decision = col("change_id").isNotNull()
    latest_first = [
        desc(coalesce("decided_at", "sent_at")),
        desc_nulls_last("change_id"),
        col("submission_id"),
    ]
    decision = when(is_decision, struct("decided_at", "change_id", "decision"))
    joined = scan_groups(
        events, "claim_id", latest_first, {"nearest": min_before(decision)}
    ).filter(~is_decision)
    decision_in_range = when(
        col("nearest.decided_at") <= col("sent_at") + within, col("nearest")
    )
    return joined.select(
        *submissions.columns,
        *(
            decision_in_range[field.name].alias(field.name)
            for field in _DECISION_FIELDS
        ),
    )


def stream_first_decision(
    submissions: DataFrame,
    changes: DataFrame,
    warehouse: Warehouse,
    within: timedelta = timedelta(days=30),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one row per submission with its first decision, regardless of arrival order.

    A submission without a decision is written immediately and updated when a decision, or an earlier one, arrives.
    Rows whose first decision is unchanged are not rewritten.
    """
    submission_columns = [field.name for field in _SUBMISSION_FIELDS]
    decisions = changes.filter(col("status").isin(*DECIDED_STATUSES)).select(
        "claim_id",
        "change_id",
        col("changed_at").alias("decided_at"),
        col("status").alias("decision"),
    )
    events = union_all([submissions.select(submission_columns).dropna(), decisions])

    def upsert_first_decisions(transaction: Transaction, batch: DataFrame) -> None:
        new_submissions = batch.select(submission_columns).dropna()
        new_decisions = batch.select(_DECISIONS.columns).dropna()
        stored_matches = KeySet(new_decisions, "claim_id").fetch(
            warehouse.read(FIRST_DECISIONS), spread_by="submission_id"
        )
        stored_decisions = KeySet(batch, "claim_id").fetch(
            warehouse.read(_DECISIONS), spread_by="change_id"
        )
        affected_submissions = new_submissions.unionByName(
            stored_matches.select(submission_columns)
        ).distinct()
        matches = first_decisions(
            affected_submissions,
            new_decisions.unionByName(stored_decisions).distinct(),
            within,
        )
        transaction.upsert(
            FIRST_DECISIONS,
            materialize(matches.subtract(stored_matches.select(matches.columns))),
        )
        transaction.append(_DECISIONS, new_decisions.distinct())

    state_tables = [
        StateTable(FIRST_DECISIONS),
        StateTable(_DECISIONS, lambda df: df.distinct()),
    ]
    return start_stream(
        events, warehouse, "first_decision", upsert_first_decisions, every, state_tables
    )
