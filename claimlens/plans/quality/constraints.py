"""Column, uniqueness and referential integrity checks. With `strict`, any violation raises DataQualityError."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, inline, lit

from claimlens import schema
from claimlens.functions.text import email_key
from claimlens.operators.frames import require_empty, union_all
from claimlens.operators.joins import skew_join
from claimlens.schema import ForeignKey, Table
from claimlens.sources.feeds import parse_applications, parse_signups, parse_submissions
from claimlens.sources.tables import Tables

_PARSERS = {
    schema.CUSTOMER_SIGNUPS: parse_signups,
    schema.POLICY_APPLICATIONS: parse_applications,
    schema.CLAIM_SUBMISSIONS: parse_submissions,
}


def _record_id_columns(table: Table) -> list[Column]:
    return [
        lit(table.name).alias("table_name"),
        col(table.id_column).alias("record_id"),
    ]


def check_columns(tables: Tables, strict: bool = False) -> DataFrame:
    """Return one row per column rule violation in the incoming signups, applications and submissions."""
    violations = union_all(
        parse(tables[feed].distinct()).select(
            *_record_id_columns(feed), inline("violations")
        )
        for feed, parse in _PARSERS.items()
    )
    if strict:
        require_empty(violations, "A column rule is broken")
    return violations


def _find_duplicate_values(
    tables: Tables, target: Table, feed: Table, column_name: str, value: Column
) -> DataFrame:
    def select_non_null_values(table: Table, df: DataFrame) -> DataFrame:
        return df.select(*_record_id_columns(table), value.alias("value")).filter(
            col("value").isNotNull()
        )

    feed_records = tables[feed].select(feed.id_column, column_name).distinct()
    records = select_non_null_values(target, tables[target]).unionByName(
        select_non_null_values(feed, feed_records)
    )
    duplicate_values = (
        records.groupBy("value")
        .agg(
            count("*").alias("holders"),
            count_if(col("table_name") == target.name).alias("stored_holders"),
        )
        .filter(col("holders") > 1)
    )
    return skew_join(records, duplicate_values, "value", spread_by="record_id").select(
        "table_name",
        "record_id",
        lit(column_name).alias("column_name"),
        "holders",
        "stored_holders",
    )


def check_unique(tables: Tables, strict: bool = False) -> DataFrame:
    """Return rows with a duplicate email or claim id across the stored and incoming data."""
    emails = _find_duplicate_values(
        tables, schema.CUSTOMERS, schema.CUSTOMER_SIGNUPS, "email", email_key("email")
    )
    claim_ids = _find_duplicate_values(
        tables, schema.CLAIMS, schema.CLAIM_SUBMISSIONS, "claim_id", col("claim_id")
    )
    violations = emails.unionByName(claim_ids.distinct())
    if strict:
        require_empty(violations, "A unique value is held twice")
    return violations


def _find_orphans(tables: Tables, key: ForeignKey) -> DataFrame:
    child_rows = tables[key.child].dropna(subset=key.column)
    parent_keys = tables[key.parent].select(col(key.parent.id_column).alias(key.column))
    return skew_join(
        child_rows, parent_keys, key.column, "left_anti", spread_by=key.child.id_column
    ).select(
        *_record_id_columns(key.child),
        lit(key.column).alias("column_name"),
        col(key.column).alias("missing_id"),
        lit(key.enforced).alias("enforced"),
    )


def check_references(tables: Tables, strict: bool = False) -> DataFrame:
    """Return rows whose foreign key has no matching parent row. Only enforced foreign keys fail a strict check."""
    violations = union_all(
        _find_orphans(tables, key) for key in schema.FOREIGN_KEYS
    ).distinct()
    if strict:
        require_empty(violations.filter("enforced"), "A foreign key is broken")
    return violations
