"""Append typed rows to stored tables with SQL INSERT semantics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, to_json, when

from claimlens.errors import SchemaMismatchError
from claimlens.functions.column_rules import find_text_violation, parse_value
from claimlens.functions.text import folded, strip_accents
from claimlens.jobs.admission import admission_outcome, with_policy_status
from claimlens.jobs.inserts import (
    InsertFeed,
    rejection_reason,
    commit_inserts,
    with_generated_keys,
)
from claimlens.jobs.rows import apply_defaults, filter_new_messages
from claimlens.operators.frames import require_empty, union_all
from claimlens.operators.joins import skew_join, add_membership_flag, skew_semi_join
from claimlens.operators.ordered import add_row_numbers
from claimlens.operators.pruning import prune_by_keys
from claimlens.schema import CLAIMS, CUSTOMERS, FOREIGN_KEYS, INSERT_ENVELOPE, Table
from claimlens.sources.feeds import parse_outcome, violations
from claimlens.sources.scratch import materialize
from claimlens.sources.warehouse import Warehouse


def build_typed_feed(table: Table) -> InsertFeed:
    """Build the feed that defines where outcomes and rejected rows of typed inserts into `table` are stored."""
    return InsertFeed(
        Table(f"new_{table.name}", ("insert_id",)),
        table,
        "inserted",
        tuple(table.columns),
    )


def _cast_and_validate(table: Table, messages: DataFrame, now: datetime) -> DataFrame:
    """Conform messages to the table schema, adding `violations` and a `message` struct with the input as JSON."""
    if unknown_columns := sorted(
        set(messages.columns)
        - {*table.columns, *(field.name for field in INSERT_ENVELOPE)}
    ):
        raise SchemaMismatchError(
            f"{table.name} has no column {', '.join(unknown_columns)}"
        )
    message = struct(
        "insert_id", to_json(struct("*"), {"ignoreNullFields": "false"}).alias("values")
    )
    df = apply_defaults(messages.withColumn("message", message), table, now)
    typed_columns, checks = {}, {}
    for field in table.fields:
        raw_value = col(field.name)
        typed_columns[field.name] = (
            parse_value(field, raw_value.cast("string"))
            if field.domain
            else raw_value.try_cast(field.type)
        )
        checks[field.name] = find_text_violation(
            field, raw_value.cast("string"), typed_columns[field.name]
        )
    if _needs_generated_keys(table, messages):
        del checks[table.id_column]
    return df.withColumns({**typed_columns, "violations": violations(checks)})


def _needs_generated_keys(table: Table, messages: DataFrame) -> bool:
    return table != CLAIMS and table.id_column not in messages.columns


def _apply_rejection_rule(
    df: DataFrame, rejection_code: Column, reason: str | None = None
) -> DataFrame:
    """Apply a rule to rows that have not been rejected yet. `reason` overrides the code's default message."""
    is_newly_rejected = col("refusal").isNull() & rejection_code.isNotNull()
    updated_reason = when(is_newly_rejected, reason).otherwise(col("reason"))
    return df.withColumns(
        {"refusal": coalesce("refusal", rejection_code), "reason": updated_reason}
    )


def _resolve_rejection_reason() -> Column:
    return coalesce("reason", rejection_reason())


def _reject_duplicates(
    df: DataFrame, table: Table, existing_df: DataFrame, unique_key: Column, reason: str
) -> DataFrame:
    """Reject rows whose non-null `unique_key` matches an existing row or a valid row with a lower `insert_id`.

    Existing rows are filtered to the incoming keys first, so a small insert doesn't shuffle the whole table.
    """
    df = materialize(df.withColumn("unique", unique_key))
    candidates = df.filter(col("refusal").isNull()).select("unique", "insert_id")
    existing_keys = skew_semi_join(
        existing_df.select(unique_key.alias("unique"), *table.key),
        candidates,
        "unique",
        spread_by=table.key,
    )
    key_summary = (
        union_all([candidates, existing_keys.select("unique")])
        .groupBy("unique")
        .agg(
            bool_or(col("insert_id").isNull()).alias("is_stored"),
            F.min("insert_id").alias("first_insert"),
        )
        .dropna()
    )
    is_duplicate = col("is_stored") | (col("first_insert") < col("insert_id"))
    joined_df = skew_join(df, key_summary, "unique", "left", spread_by="insert_id")
    return _apply_rejection_rule(
        joined_df, when(is_duplicate, "duplicate"), reason
    ).drop(*key_summary.columns)


def _validate_messages(
    warehouse: Warehouse, table: Table, messages: DataFrame, now: datetime
) -> DataFrame:
    """Validate deduplicated messages and return full rows with the first rejection code in `refusal`, null if valid."""
    tables = warehouse.tables
    typed_df = materialize(_cast_and_validate(table, messages, now))
    df = typed_df.withColumns(
        {"refusal": parse_outcome(), "reason": lit(None).cast("string")}
    )
    if table == CLAIMS:
        df = with_policy_status(
            df, tables.policies, spread_by="insert_id", probe=typed_df
        )
        df = _apply_rejection_rule(
            df, when(col("policy").isNotNull(), admission_outcome())
        )
    for fk in (fk for fk in FOREIGN_KEYS if fk.child == table and fk.enforced):
        parent_keys = tables[fk.parent].select(
            col(fk.parent.id_column).alias(fk.column)
        )
        df = add_membership_flag(
            df, parent_keys, "is_known", spread_by="insert_id", probe=typed_df
        )
        fk_violation = when(
            col(fk.column).isNotNull() & ~col("is_known"), "unknown_reference"
        )
        df = _apply_rejection_rule(
            df, fk_violation, f"{fk.column}: not in {fk.parent.name}"
        ).drop("is_known")
    if not _needs_generated_keys(table, messages):
        pruned_keys = prune_by_keys(
            tables[table].select(*table.key), typed_df, table.id_column
        )
        df = _reject_duplicates(
            df, table, pruned_keys, struct(*table.key), "The key is taken."
        )
    if table == CUSTOMERS:
        # Typed rows treat empty strings as values, so blank emails must also be unique.
        df = _reject_duplicates(
            df,
            table,
            tables[table],
            strip_accents(folded("email")),
            "The email is taken.",
        )
    return (
        with_generated_keys(warehouse, build_typed_feed(table), df)
        if _needs_generated_keys(table, messages)
        else materialize(df)
    )


def append_messages(
    warehouse: Warehouse,
    table: Table,
    messages: DataFrame,
    now: datetime,
    strict: bool = False,
) -> DataFrame:
    """Insert rows with an `insert_id` and any subset of a stored table's columns, and return all outcomes to date.

    Omitted columns use their defaults, and omitted keys are generated in `insert_id` order. Amounts are rounded to
    cents, and domain matching is ASCII case-insensitive. A row is quarantined if it violates a column rule or foreign
    key, is a claim on an expired or cancelled policy, or has a duplicate key or email. With `strict`, any such row
    fails the whole insert. Email comparison ignores surrounding spaces, case and accents; blank emails count as
    duplicates of each other, but nulls don't. Messages that already have an outcome are skipped.
    """
    feed = build_typed_feed(table)
    new_messages = filter_new_messages(
        messages, warehouse.read(feed.outcomes), "insert_id"
    )
    return commit_inserts(
        warehouse,
        feed,
        _validate_messages(warehouse, table, new_messages, now),
        now,
        strict,
        _resolve_rejection_reason(),
    )


def append_rows(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    now: datetime,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Like `append_messages` in strict mode, but for rows without a message ID. Returns the inserted rows.

    Omitted keys are generated in `order_by` order, which defaults to sorting by all input columns.
    """
    validated_df = _validate_messages(
        warehouse,
        table,
        add_row_numbers(df, order_by or df.columns, "insert_id").rows,
        now,
    )
    rejected_df = validated_df.filter(col("refusal").isNotNull())
    require_empty(
        rejected_df.select(
            "message.values", _resolve_rejection_reason().alias("reason")
        ),
        "A row is refused",
    )
    with warehouse.transaction() as transaction:
        transaction.append(table, validated_df)
    return validated_df.select(table.columns)
