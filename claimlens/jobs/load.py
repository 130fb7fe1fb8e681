"""Load the stored tables into a warehouse, enforcing their column rules and foreign keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    greatest,
    lit,
    octet_length,
    when,
)

from claimlens.concurrency import run_concurrently
from claimlens.functions.column_rules import find_violation
from claimlens.functions.dates import year_of
from claimlens.functions.numbers import zero_if_null, total
from claimlens.functions.text import null_if_empty
from claimlens.operators.frames import labels, require_empty, union_all
from claimlens.operators.joins import add_membership_flag
from claimlens.schema import (
    CLAIMS,
    FOREIGN_KEYS,
    POLICIES,
    STORED_TABLES,
    ForeignKey,
    Table,
)
from claimlens.sources.folders import read_table, verify_schema
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables
from claimlens.sources.warehouse import Warehouse, list_partitions

_CONTROL_AMOUNTS = {POLICIES: "premium_amount", CLAIMS: "claim_amount"}

# Years up to and including the first share one named range, as do all years after the last.
_FIRST_NAMED_YEAR, _LAST_NAMED_YEAR = 2021, 2024


def get_quarantine_table(table: Table) -> Table:
    """Return the table that stores a table's or feed's rejected rows, each with its `outcome` and `reason`."""
    return Table(f"quarantined_{table.name}")


def _concat_violations(violations: list[Column]) -> Column:
    return null_if_empty(concat_ws("; ", *violations))


def _find_missing_parent_ids(
    key: ForeignKey, children: DataFrame, parents: DataFrame
) -> DataFrame:
    parent_ids = parents.select(col(key.parent.id_column).alias(key.column))
    return materialize(
        children.select(key.column)
        .dropna()
        .distinct()
        .join(parent_ids, key.column, "left_anti")
    )


def validate_rows(table: Table, df: DataFrame, parents: Tables) -> DataFrame:
    """Add `outcome` and `reason` to typed rows: `invalid` for a column rule violation, else `orphan`, else null.

    Missing parent ids are computed first. There are usually few of them, which avoids shuffling the full rows.
    """
    foreign_keys = [key for key in FOREIGN_KEYS if key.child == table and key.enforced]
    tasks = [
        partial(_find_missing_parent_ids, key, df, parents[key.parent])
        for key in foreign_keys
    ]
    with_flags = df
    for key, missing_ids in zip(foreign_keys, run_concurrently(df.sparkSession, tasks)):
        with_flags = add_membership_flag(
            with_flags,
            missing_ids,
            f"lacks_{key.column}",
            spread_by=table.id_column,
            probe=df,
        )

    invalid_reason = _concat_violations(
        [
            concat(lit(f"{field.name}: "), find_violation(field, col(field.name)))
            for field in table.fields
        ]
    )
    orphan_reason = _concat_violations(
        [
            when(col(f"lacks_{key.column}"), f"{key.column}: not in {key.parent.name}")
            for key in foreign_keys
        ]
    )
    outcome = when(invalid_reason.isNotNull(), "invalid").when(
        orphan_reason.isNotNull(), "orphan"
    )
    return with_flags.select(
        *df.columns,
        outcome.alias("outcome"),
        coalesce(invalid_reason, orphan_reason).alias("reason"),
    )


def load_database(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> Warehouse:
    """Overwrite the six stored tables in `target` with the valid rows from `source`, and quarantine the rest.

    A row that references a quarantined row is also an orphan. With `strict`, any rejected row fails the load
    before anything is written. A target that other jobs have written to raises ValueError, since its record of
    processed messages would no longer match its tables.
    """
    run_concurrently(
        spark, [partial(verify_schema, spark, source, table) for table in STORED_TABLES]
    )
    warehouse = Warehouse(spark, target, source)
    loaded = {}
    output_tables = {
        output.name
        for table in STORED_TABLES
        for output in (table, get_quarantine_table(table))
    }
    if not output_tables.issuperset(warehouse.table_names):
        raise ValueError(
            f"{target} holds the work of other jobs. Load into a new folder."
        )
    with warehouse.transaction() as transaction:
        for table in STORED_TABLES:
            validated = validate_rows(
                table, read_table(spark, source, table), Tables.of(**loaded)
            )
            rejected = validated.filter(col("outcome").isNotNull())
            if strict:
                require_empty(
                    rejected.select(*table.key, "reason"),
                    f"A row of {table.name} can't be loaded",
                )
            loaded[table.name] = validated.filter(col("outcome").isNull())
            transaction.replace(table, loaded[table.name])
            transaction.replace(get_quarantine_table(table), rejected)
            if not strict:
                transaction.write_ahead()
    return warehouse


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Return loaded and quarantined row counts and a control total per table, computed from the written files."""
    dfs = []
    for table in STORED_TABLES:
        name, amount = lit(table.name).alias("table_name"), _CONTROL_AMOUNTS.get(
            table, lit(None)
        )
        dfs.append(
            warehouse.read(table).select(name, amount).toDF("table_name", "amount")
        )
        dfs.append(warehouse.read(get_quarantine_table(table)).select(name, "outcome"))
    outcome = col("outcome")
    counts = {
        "rows_read": F.count("*"),
        "rows_loaded": count_if(outcome.isNull()),
        "rows_invalid": count_if(outcome == "invalid"),
        "rows_orphan": count_if(outcome == "orphan"),
    }
    totals = (
        union_all(dfs)
        .groupBy("table_name")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            total("amount").alias("amount_loaded"),
        )
    )
    all_tables = labels(
        warehouse.spark, "table_name", [table.name for table in STORED_TABLES]
    )
    return all_tables.join(totals, "table_name", "left").fillna(0, list(counts))


def write_claims_by_year(warehouse: Warehouse, claims: DataFrame) -> None:
    """Overwrite the year partitions present in `claims`, leaving other partitions untouched."""
    years = list_partitions(CLAIMS, claims)
    with warehouse.transaction() as transaction:
        transaction.replace_partitions(CLAIMS, claims, years)


def build_claim_years_report(warehouse: Warehouse) -> DataFrame:
    """Return control totals for each stored claim year, with the named range that the year belongs to."""
    year = col("claim_year")
    year_label = concat(lit("p"), greatest(year, lit(_FIRST_NAMED_YEAR)).cast("string"))
    totals = (
        warehouse.read(CLAIMS)
        .groupBy(year_of("claim_date").alias("claim_year"))
        .agg(
            F.count("*").alias("row_count"),
            total("claim_amount").alias("total_claimed_eur"),
            F.min("claim_date").alias("first_date"),
            F.max("claim_date").alias("last_date"),
            zero_if_null(F.sum(octet_length("description"))).alias("description_bytes"),
        )
    )
    range_name = when(year > _LAST_NAMED_YEAR, "pFuture").otherwise(year_label)
    return totals.select(year, range_name.alias("range_name"), *totals.columns[1:])
