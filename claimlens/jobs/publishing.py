"""Publish the dashboard datasets and incrementally refresh the stored customer view."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from claimlens.functions.numbers import TOTAL, zero_if_null, total
from claimlens.jobs.merges import CHANGES, merge_feed
from claimlens.operators.frames import labels, union_all
from claimlens.operators.joins import skew_join
from claimlens.operators.pruning import prune_by_keys
from claimlens.operators.sieve import prefilter_matching
from claimlens.plans.links import join_on_policy_id
from claimlens.plans.views.customers import customer_360
from claimlens.plans.views.executive import executive_dashboard
from claimlens.plans.views.queue import investigation_queue
from claimlens.schema import (
    CLAIMS,
    CUSTOMERS,
    FRAUD_FLAGS,
    FRAUD_SUSPECTED,
    POLICIES,
    Table,
)
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables
from claimlens.sources.warehouse import Warehouse

EXECUTIVE_DASHBOARD = Table("executive_dashboard", ("policy_type",))
INVESTIGATION_QUEUE = Table(
    "investigation_queue", ("claim_id", "claim_date", "flag_id")
)
CUSTOMER_360 = Table("customer_360", ("customer_id",), clustered_by="customer_id")

# Maps each published dataset to the column summed for its control total.
_CONTROL_AMOUNTS = {
    EXECUTIVE_DASHBOARD: "total_claimed_eur",
    INVESTIGATION_QUEUE: "claim_amount",
    CUSTOMER_360: "lifetime_claimed_eur",
    CLAIMS: "claim_amount",
    POLICIES: "premium_amount",
    CUSTOMERS: None,
}


def build_dashboard_datasets(tables: Tables, as_of: date) -> dict[Table, DataFrame]:
    """Return the three views and three base tables that the dashboard reads."""
    return {
        EXECUTIVE_DASHBOARD: executive_dashboard(tables),
        INVESTIGATION_QUEUE: investigation_queue(tables, as_of),
        # Published views are always fully overwritten, so clustering is unnecessary.
        replace(CUSTOMER_360, clustered_by=None): customer_360(tables),
        **{table: tables[table] for table in (CLAIMS, POLICIES, CUSTOMERS)},
    }


def publish_reporting(tables: Tables, target_path: str, as_of: date) -> Warehouse:
    """Atomically overwrite the dashboard datasets in `target_path` and register them as views.

    Later sessions can register the views with `Warehouse.create_views`, `register_temp_views` or the `sql` command.
    """
    warehouse = Warehouse(tables.claims.sparkSession, target_path)
    with warehouse.transaction() as transaction:
        for table, df in build_dashboard_datasets(tables, as_of).items():
            transaction.replace(table, df)
    warehouse.create_views()
    return warehouse


def build_publication_report(warehouse: Warehouse) -> DataFrame:
    """Read back each published dataset and return its row count and control total."""
    amounts = union_all(
        warehouse.read(dataset)
        .select(lit(dataset.name), amount_col or lit(None))
        .toDF("dataset", "amount")
        for dataset, amount_col in _CONTROL_AMOUNTS.items()
    )
    totals = amounts.groupBy("dataset").agg(
        count("*").alias("row_count"), total("amount").alias("control_total")
    )
    all_datasets = labels(
        warehouse.spark, "dataset", [dataset.name for dataset in _CONTROL_AMOUNTS]
    )
    return all_datasets.join(totals, "dataset", "left").fillna(0, "row_count")


def store_customer_view(warehouse: Warehouse) -> None:
    """Rebuild the stored customer view in full."""
    with warehouse.transaction() as transaction:
        transaction.replace(CUSTOMER_360, customer_360(warehouse.tables))
        transaction.mark_current(CUSTOMER_360)


def _compute_customer_deltas(tables: Tables, edits: DataFrame) -> DataFrame:
    """Aggregate edits per customer into old (`withdrawn`) and new (`granted`) approved amounts and `suspects_added`.

    As in the view, a claim counts once per flag (once if unflagged), and a sum of only null amounts is null.
    """
    policyholders = prune_by_keys(
        tables.policies.select("policy_id", "customer_id"), edits, "policy_id"
    )
    flag_counts = (
        prune_by_keys(tables.fraud_flags.select("claim_id"), edits, "claim_id")
        .groupBy("claim_id")
        .count()
    )
    rows_per_claim = coalesce("count", lit(1))

    def count_suspected(status_col: str) -> Column:
        return when(col(status_col) == FRAUD_SUSPECTED, rows_per_claim).otherwise(0)

    return (
        join_on_policy_id(edits, policyholders)
        .join(flag_counts, "claim_id", "left")
        .groupBy("customer_id")
        .agg(
            total(col("approved_amount") * rows_per_claim).alias("withdrawn"),
            total(col("latest.approved_amount") * rows_per_claim).alias("granted"),
            F.sum(count_suspected("latest.status") - count_suspected("status")).alias(
                "suspects_added"
            ),
        )
    )


def _filter_customers_with_unedited_amounts(
    tables: Tables, customers: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return the ids of `customers` with an approved amount on an unedited claim. `customers` must be distinct."""
    policyholders = tables.policies.select("policy_id", "customer_id")
    customers = materialize(customers.select("customer_id"))
    customer_policies = materialize(
        skew_join(
            policyholders, customers, "customer_id", "left_semi", spread_by="policy_id"
        )
    )
    claims_with_amount = tables.claims.filter(
        col("approved_amount").isNotNull()
    ).select("claim_id", "policy_id")
    # Claims aren't clustered by policy, so pushing down literal policy ids wouldn't skip any data.
    unedited_claims = join_on_policy_id(
        prefilter_matching(claims_with_amount, customer_policies, "policy_id"),
        customer_policies,
    ).join(edits, "claim_id", "left_anti")
    return unedited_claims.select("customer_id").distinct()


def refresh_customer_view(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Merge `changes` into claims and incrementally update the stored customer view in the same commit.

    A change can affect only two of the view's metrics. Both are sums, so the edited claims' old values are subtracted
    and their new values added, without re-aggregating a fleet customer's other claims. Those are checked only when
    the subtraction leaves 0 and there is no new amount, to distinguish a zero sum from null.

    Returns the old and new metrics of the customers whose values changed; only their files are rewritten. The view
    is rebuilt first if it doesn't exist yet or another job has changed a source table since the last refresh.
    """
    if warehouse.changed_since(
        warehouse.progress(CUSTOMER_360.name), CUSTOMERS, POLICIES, CLAIMS, FRAUD_FLAGS
    ):
        store_customer_view(warehouse)
    old_approved = col("old_lifetime_approved_eur")
    granted = col("granted")
    remaining = old_approved - zero_if_null("withdrawn")
    needs_null_check = coalesce(
        granted.isNull() & (old_approved == col("withdrawn")), lit(False)
    )
    new_approved = coalesce(
        zero_if_null(remaining) + granted,
        when(~needs_null_check | col("has_others"), remaining),
    )
    metrics = {
        "lifetime_approved_eur": new_approved.cast(TOTAL),
        "fraud_flags_count": col("old_fraud_flags_count") + col("suspects_added"),
    }
    tables = warehouse.tables
    old_names = {name: f"old_{name}" for name in metrics}
    with warehouse.transaction() as transaction:
        edits = merge_feed(transaction, CHANGES, changes).edits
        deltas = materialize(_compute_customer_deltas(tables, edits))
        stored = warehouse.locate(CUSTOMER_360, deltas).withColumnsRenamed(old_names)
        affected = materialize(stored.join(deltas, "customer_id"))
        with_unedited_amounts = _filter_customers_with_unedited_amounts(
            tables, affected.filter(needs_null_check), edits
        ).withColumn("has_others", lit(True))
        has_changed = struct(*metrics) != struct(
            *(col(old_name).alias(name) for name, old_name in old_names.items())
        )
        refreshed = materialize(
            affected.join(with_unedited_amounts, "customer_id", "left")
            .withColumns(metrics)
            .filter(has_changed)
        )
        transaction.upsert(CUSTOMER_360, refreshed)
        transaction.mark_current(CUSTOMER_360)
    report_columns = (
        column
        for name, old_name in old_names.items()
        for column in (col(old_name), col(name).alias(f"new_{name}"))
    )
    return refreshed.select("customer_id", *report_columns)
