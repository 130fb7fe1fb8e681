"""Process delete requests for customers, policies and adjusters with ON DELETE RESTRICT semantics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from claimlens.concurrency import run_concurrently
from claimlens.operators.frames import require_empty, union_all
from claimlens.operators.joins import skew_semi_join
from claimlens.operators.pruning import prune_by_keys
from claimlens.schema import FOREIGN_KEYS, ForeignKey, Table
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables
from claimlens.sources.warehouse import Transaction, Warehouse

_ENFORCED_FOREIGN_KEYS = [key for key in FOREIGN_KEYS if key.enforced]


def _outcomes(tables: Tables, requests: DataFrame, key: ForeignKey) -> DataFrame:
    """Return the delete outcome per requested id. Both tables are filtered to those ids first to limit the shuffle."""
    requested_ids = (
        requests.select(col(key.parent.id_column).alias("record_id"))
        .dropna()
        .distinct()
    )

    def find_matching_rows(table: Table, column: str) -> DataFrame:
        df = tables[table].select(
            col(column).alias("record_id"), col(table.id_column).alias("holder")
        )
        return skew_semi_join(
            prune_by_keys(df, requested_ids, "record_id"),
            requested_ids,
            "record_id",
            spread_by="holder",
        )

    reference_counts = (
        find_matching_rows(key.child, key.column)
        .groupBy("record_id")
        .agg(count("*").alias("referring_rows"))
    )
    outcome = when(col("holder").isNull(), "not_found").when(
        col("referring_rows") > 0, "blocked"
    )
    return (
        requested_ids.join(
            find_matching_rows(key.parent, key.parent.id_column), "record_id", "left"
        )
        .join(reference_counts, "record_id", "left")
        .fillna(0, "referring_rows")
        .select(
            lit(key.parent.name).alias("table_name"),
            "record_id",
            outcome.otherwise("deleted").alias("outcome"),
            "referring_rows",
        )
    )


def _delete(transaction: Transaction, table: Table, outcomes: DataFrame) -> None:
    deleted = outcomes.filter(
        (col("table_name") == table.name) & (col("outcome") == "deleted")
    )
    ids = deleted.select(col("record_id").alias(table.id_column))
    transaction.rewrite(
        table, ids, lambda df: df.join(ids, table.id_column, "left_anti")
    )


def restrict_delete(
    warehouse: Warehouse, requests: DataFrame, strict: bool = False
) -> DataFrame:
    """Delete the requested rows that are unreferenced, and return the outcome for each requested row.

    All requests are evaluated against the pre-delete snapshot, and deletes don't cascade. Only files that contain a
    deleted row are rewritten. With `strict`, a blocked request raises DataQualityError and nothing is deleted.
    """
    tables = warehouse.tables
    outcomes = materialize(
        union_all(_outcomes(tables, requests, key) for key in _ENFORCED_FOREIGN_KEYS)
    )
    if strict:
        require_empty(
            outcomes.filter(col("outcome") == "blocked"),
            "A row to delete is still referenced",
        )
    with warehouse.transaction() as transaction:
        run_concurrently(
            warehouse.spark,
            [
                partial(_delete, transaction, key.parent, outcomes)
                for key in _ENFORCED_FOREIGN_KEYS
            ],
        )
    return outcomes
