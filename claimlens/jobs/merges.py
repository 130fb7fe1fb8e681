"""Merge feeds with late-arriving and duplicate updates: changes into claims, and reviews into fraud flags.

The latest message per row is applied, ordered by event time and then message id, regardless of arrival order.
Messages that match no stored row are saved as unmatched and retried on each later run, in case the row has arrived.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from claimlens.functions.numbers import zero_if_null
from claimlens.jobs.audit import AUDITED_CHANGES, audit_changes
from claimlens.jobs.rows import filter_new_messages
from claimlens.operators.frames import overwrite_columns
from claimlens.operators.joins import skew_join, add_membership_flag
from claimlens.operators.pruning import KeySet
from claimlens.operators.sieve import transform_matching
from claimlens.schema import CLAIM_CHANGES, CLAIMS, FLAG_REVIEWS, FRAUD_FLAGS, Table
from claimlens.sources.scratch import materialize
from claimlens.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class UpdateFeed:
    """A feed whose messages update `columns` on the rows of `table` with a matching id.

    `time` is the event time column. `carried` lists additional columns of these rows that downstream steps need.
    """

    feed: Table
    table: Table
    time: str
    columns: tuple[str, ...]
    carried: tuple[str, ...] = ()

    @property
    def merged(self) -> Table:
        return replace(self.feed, name=f"merged_{self.feed.name}")

    @property
    def unmatched(self) -> Table:
        return replace(self.feed, name=f"unmatched_{self.feed.name}")

    def version(self) -> Column:
        """Return a struct of a message's event time, id and values, so that the latest message sorts highest."""
        return struct(self.time, self.feed.id_column, *self.columns)

    def latest(self, messages: DataFrame) -> DataFrame:
        """Return the `latest` version per row id. Uses an aggregate so that hot keys are reduced before the shuffle."""
        return messages.groupBy(self.table.id_column).agg(
            F.max(self.version()).alias("latest")
        )

    def with_latest_of(
        self, history: DataFrame, messages: DataFrame, ids: KeySet
    ) -> DataFrame:
        """Add each target row's `latest` version in `history` to `messages`. `ids` holds the row ids they reference."""
        row_id = self.table.id_column
        message_id = self.feed.id_column
        latest = self.latest(ids.fetch(history, spread_by=message_id))
        return skew_join(
            messages, latest, row_id, "left", spread_by=message_id, probe=ids.wanted
        )


CHANGES = UpdateFeed(
    CLAIM_CHANGES,
    CLAIMS,
    "changed_at",
    ("status", "approved_amount", "resolution_date"),
    carried=("policy_id",),
)
REVIEWS = UpdateFeed(
    FLAG_REVIEWS, FRAUD_FLAGS, "reviewed_at", ("review_outcome", "reviewed_by")
)


class MergeResult(NamedTuple):
    """The new messages not superseded by a previously merged one, and the stored rows that they update.

    `edits` has each row's key, its old and `carried` values, and the new values in the `latest` struct.
    """

    effective: DataFrame
    edits: DataFrame


def merge_feed(
    transaction: Transaction, spec: UpdateFeed, messages: DataFrame
) -> MergeResult:
    """Merge `messages` into the target table within `transaction`, recording the merged and unmatched messages.

    The table is searched once for the ids in the new messages. All later steps reuse the matched rows.
    """
    warehouse = transaction.warehouse
    table = spec.table
    row_id = table.id_column
    message_id = spec.feed.id_column
    merged = warehouse.read(spec.merged)
    candidates = messages.unionByName(warehouse.read(spec.unmatched))
    new_messages = spec.with_latest_of(
        merged,
        filter_new_messages(candidates, merged, message_id),
        KeySet(candidates, row_id),
    )
    is_effective = ~coalesce(col("latest") > spec.version(), lit(False))
    new_messages = materialize(
        new_messages.select(*spec.feed.columns, is_effective.alias("is_effective"))
    )

    latest_by_id = new_messages.groupBy(row_id).agg(
        F.max(when(col("is_effective"), spec.version())).alias("latest")
    )
    existing = warehouse.locate(
        table, new_messages, [*table.key, *spec.carried, *spec.columns]
    )
    matched = materialize(existing.join(latest_by_id, row_id))
    edits = matched.filter(col("latest").isNotNull())
    updates = edits.select(
        row_id, *(f"latest.{name}" for name in spec.columns)
    ).distinct()
    apply_updates = partial(overwrite_columns, updates=updates, key=row_id)
    transaction.rewrite(
        table, edits, lambda df: transform_matching(df, updates, row_id, apply_updates)
    )

    with_match_flag = add_membership_flag(
        new_messages,
        matched.select(row_id).distinct(),
        "is_known",
        spread_by=message_id,
        probe=new_messages,
    )
    transaction.append(spec.merged, with_match_flag.filter("is_known"))
    transaction.replace(spec.unmatched, with_match_flag.filter(~col("is_known")))
    transaction.write_ahead()
    return MergeResult(
        new_messages.filter("is_effective").select(spec.feed.columns), edits
    )


def merge_claim_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Merge `changes` into claims, and return each claim with its change count and latest change time."""
    with warehouse.transaction() as transaction:
        merge_feed(transaction, CHANGES, changes)
    return _with_message_counts(warehouse, CHANGES).select(
        *CLAIMS.key,
        "policy_id",
        "claim_amount",
        *CHANGES.columns,
        col("messages").alias("changes_seen"),
        col("last_time").alias("last_changed_at"),
    )


def apply_claim_changes(
    warehouse: Warehouse, changes: DataFrame, run_at: datetime
) -> None:
    """Merge `changes` into claims and audit every status transition, in one commit."""
    with warehouse.transaction() as transaction:
        result = merge_feed(transaction, CHANGES, changes)
        audit_changes(transaction, result.edits, result.effective, run_at)


def audit_status_changes(
    warehouse: Warehouse, changes: DataFrame, run_at: datetime
) -> DataFrame:
    """Audit the `changes` that aren't merged yet, without merging them, and return all changes logged so far."""
    unmerged = filter_new_messages(changes, warehouse.read(CHANGES.merged), "change_id")
    with warehouse.transaction() as transaction:
        audit_changes(transaction, warehouse.read(CLAIMS), unmerged, run_at)
    return warehouse.read(AUDITED_CHANGES).drop("run_at")


def merge_flag_reviews(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Merge reviews with a non-null outcome into the fraud flags, and return each flag with its merged review count."""
    with warehouse.transaction() as transaction:
        merge_feed(
            transaction, REVIEWS, reviews.filter(col("review_outcome").isNotNull())
        )
    return _with_message_counts(warehouse, REVIEWS).select(
        "flag_id",
        "claim_id",
        "risk_score",
        "reviewed_by",
        "review_outcome",
        col("messages").alias("reviews_seen"),
    )


def _with_message_counts(warehouse: Warehouse, spec: UpdateFeed) -> DataFrame:
    row_id = spec.table.id_column
    counts = (
        warehouse.read(spec.merged)
        .groupBy(row_id)
        .agg(count("*").alias("messages"), F.max(spec.time).alias("last_time"))
    )
    return (
        warehouse.read(spec.table)
        .join(counts, row_id, "left")
        .withColumn("messages", zero_if_null("messages"))
    )
