"""Helpers for inserting rows: message deduplication, column defaults and surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimlens.functions.dates import timestamp
from claimlens.functions.numbers import ColumnOrName
from claimlens.operators.ordered import add_row_numbers
from claimlens.schema import Field, Table
from claimlens.sources.warehouse import Transaction


def apply_defaults(df: DataFrame, table: Table, now: datetime | Column) -> DataFrame:
    """Add the table columns missing from `df`, set to their default or null. Explicit nulls are preserved."""
    now = timestamp(now) if isinstance(now, datetime) else now

    def get_default(field: Field) -> Column:
        return now if field.defaults_to_now else lit(field.default).cast(field.type)

    return df.withColumns(
        {
            field.name: get_default(field)
            for field in table.fields
            if field.name not in df.columns
        }
    )


def get_max_key(existing: DataFrame, key: str) -> int:
    """Return the maximum key, or 0 if the table is empty or has no positive keys."""
    return max(existing.agg(F.max(key)).first()[0] or 0, 0)


def reserve_keys(transaction: Transaction, table: Table, count: int) -> int:
    """Reserve `count` keys after the returned value. Records a high-water mark so the next scan skips their files."""
    marker = f"last_{table.id_column}"
    key = table.id_column
    high_water_mark = transaction.warehouse.progress(marker) or 0
    max_key = max(
        get_max_key(
            transaction.warehouse.read(table).filter(col(key) > high_water_mark), key
        ),
        high_water_mark,
    )
    transaction.mark(marker, max_key + count)
    return max_key


def assign_keys(
    df: DataFrame, existing: DataFrame, key: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign consecutive keys after the maximum in `existing`, in `order_by` order. Keys are stable across reads."""
    return add_row_numbers(df, order_by, key).rows.withColumn(
        key, col(key) + get_max_key(existing, key)
    )


def prune_history(history: DataFrame, messages: DataFrame, id_col: str) -> DataFrame:
    """Filter `history` to ids at or above the minimum in `messages`. Ids mostly increase, so few files are scanned."""
    return history.filter(col(id_col) >= messages.agg(F.min(id_col)).scalar())


def filter_new_messages(
    messages: DataFrame, processed: DataFrame, id_col: str
) -> DataFrame:
    """Return the distinct messages whose id is not in `processed`."""
    return messages.distinct().join(
        prune_history(processed, messages, id_col), id_col, "left_anti"
    )
