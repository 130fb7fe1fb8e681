"""Deduplicate customers stored under multiple ids, so that totals and risk tiers are computed per person."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, trim, when

from claimlens.functions.numbers import zero_if_null
from claimlens.functions.text import folded, null_if_empty
from claimlens.operators.frames import overwrite_columns
from claimlens.operators.joins import skew_join
from claimlens.schema import CUSTOMERS, POLICIES, Table, unconstrained_fields
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables
from claimlens.sources.warehouse import Warehouse

# Archive of removed duplicates. If a survivor is merged later, its own row here points to the next survivor.
MERGED_CUSTOMERS = Table(
    "merged_customers",
    CUSTOMERS.key,
    CUSTOMERS.fields + unconstrained_fields(survivor_id="bigint"),
)

_CONTACT_COLUMNS = ("email", "phone")


def find_duplicates(customers: DataFrame) -> DataFrame:
    """Return each `customer_id` in a duplicate group with its `survivor_id`, `person_rows` and latest contact details.

    Customers are matched on date of birth and name, ignoring padding and case. Blank names never match.
    """
    match_key = ["name", "dob"]
    normalized = customers.withColumn(
        "name", null_if_empty(folded("full_name"))
    ).dropna(subset=match_key)
    latest_contacts = (
        max_by(name, when(trim(name) != "", col("customer_id"))).alias(name)
        for name in _CONTACT_COLUMNS
    )
    groups = normalized.groupBy(match_key).agg(
        F.min("customer_id").alias("survivor_id"),
        count("*").alias("person_rows"),
        *latest_contacts,
    )
    duplicate_groups = groups.filter(col("person_rows") > 1)
    return skew_join(
        normalized.select("customer_id", *match_key),
        duplicate_groups,
        match_key,
        spread_by="customer_id",
    ).drop(*match_key)


def merge_duplicate_customers(warehouse: Warehouse) -> DataFrame:
    """Merge each duplicate group into its lowest id, with all policies and the latest email and phone, in one commit.

    Returns the result of `find_duplicates`, which is empty on a rerun. Only files with a changed row are rewritten.
    """
    tables = warehouse.tables
    duplicates = materialize(find_duplicates(tables.customers))
    is_survivor = col("customer_id") == col("survivor_id")
    removed = duplicates.filter(~is_survivor).select("customer_id", "survivor_id")
    policies_to_reassign = skew_join(
        tables.policies, removed, "customer_id", spread_by="policy_id"
    )
    policy_updates = materialize(
        policies_to_reassign.select(
            "policy_id", col("survivor_id").alias("customer_id")
        )
    )

    def merge_customers(customers: DataFrame) -> DataFrame:
        contacts = duplicates.select(
            "customer_id", "survivor_id", struct(*_CONTACT_COLUMNS).alias("latest")
        )
        deduplicated = customers.join(contacts, "customer_id", "left").filter(
            col("survivor_id").isNull() | is_survivor
        )
        return deduplicated.withColumns(
            {name: coalesce(f"latest.{name}", name) for name in _CONTACT_COLUMNS}
        )

    with warehouse.transaction() as transaction:
        if not removed.isEmpty():
            transaction.rewrite(CUSTOMERS, duplicates, merge_customers)
            transaction.rewrite(
                POLICIES,
                policy_updates,
                partial(overwrite_columns, updates=policy_updates, key="policy_id"),
            )
            transaction.append(
                MERGED_CUSTOMERS, tables.customers.join(removed, "customer_id")
            )
    return duplicates


def build_customer_merge_report(
    before: Tables, after: Tables, duplicates: DataFrame
) -> DataFrame:
    """Return each pre-merge customer with its survivor id, policy counts before and after, and final contact details."""

    def count_policies(tables: Tables, name: str) -> DataFrame:
        return tables.policies.groupBy("customer_id").agg(count("*").alias(name))

    return (
        before.customers.select("customer_id")
        .join(duplicates.drop(*_CONTACT_COLUMNS), "customer_id", "left")
        .join(count_policies(before, "policies_before"), "customer_id", "left")
        .join(count_policies(after, "policies_after"), "customer_id", "left")
        .join(
            after.customers.select("customer_id", *_CONTACT_COLUMNS),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            coalesce("survivor_id", "customer_id").alias("survivor_id"),
            coalesce("person_rows", lit(1)).alias("person_rows"),
            *(
                zero_if_null(name).alias(name)
                for name in ("policies_before", "policies_after")
            ),
            *_CONTACT_COLUMNS,
        )
    )
