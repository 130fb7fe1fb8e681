"""Maintenance jobs that expire policies and assign adjusters to open claims."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, row_number, when

from claimlens.functions.numbers import zero_if_null, total
from claimlens.operators.frames import overwrite_columns
from claimlens.operators.joins import skew_join
from claimlens.operators.ordered import count_before, scan_groups
from claimlens.plans.fraud.rules import is_open
from claimlens.plans.links import join_on_policy_id
from claimlens.schema import ACTIVE, CLAIMS, EXPIRED, GENERAL, POLICIES
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables
from claimlens.sources.warehouse import Warehouse


def expire_policies(warehouse: Warehouse, today: date) -> DataFrame:
    """Set the Active policies that ended before `today` to Expired, and return their `policy_id` and `end_date`.

    Intake and the executive view check only the status, so they treat these policies as active until this job runs.
    """
    has_ended = (col("status") == ACTIVE) & (col("end_date") < today)
    expired = warehouse.read(POLICIES).filter(has_ended).select("policy_id", "end_date")
    new_status = when(has_ended, EXPIRED).otherwise(col("status"))
    with warehouse.transaction() as transaction:
        transaction.rewrite(
            POLICIES,
            expired,
            lambda policies: policies.withColumn("status", new_status),
        )
    return expired


def build_expiry_report(tables: Tables, expired: DataFrame) -> DataFrame:
    """Report all policies. For `expired` ones, total the claims accepted after the end date due to the stale status."""
    late_claim_totals = (
        join_on_policy_id(tables.claims, expired)
        .filter(col("claim_date") > col("end_date"))
        .groupBy("policy_id")
        .agg(
            count("*").alias("claims_after_end"),
            total("claim_amount").alias("claimed_after_end_eur"),
        )
    )
    metrics = expired.join(late_claim_totals, "policy_id", "left").select(
        "policy_id",
        lit(True).alias("changed"),
        *(zero_if_null(name).alias(name) for name in late_claim_totals.columns[1:]),
    )
    policies = tables.policies.select("policy_id", "customer_id", "end_date", "status")
    return policies.join(metrics, "policy_id", "left").fillna(False, "changed")


def _compute_adjuster_quotas(
    adjuster_loads: DataFrame, pending_claims: DataFrame
) -> DataFrame:
    """Return each assignee's `first` and `last` position in their pool's claim queue, and their resulting load.

    Uses water-filling: the least loaded adjusters are raised to a common load. An adjuster is included if there
    are enough claims to bring every less loaded adjuster up to their load.
    """
    pool_window = Window.partitionBy("pool")
    load_window = pool_window.orderBy("load", "adjuster_id")
    assignees = (
        adjuster_loads.join(
            pending_claims.groupBy("pool").agg(count("*").alias("claims")), "pool"
        )
        .withColumns(
            {
                "rank": row_number().over(load_window),
                "load_so_far": F.sum("load").over(load_window),
            }
        )
        .filter(col("rank") * col("load") - col("load_so_far") <= col("claims"))
        .withColumns(
            {
                "cases": F.sum("load").over(pool_window) + col("claims"),
                "takers": count("*").over(pool_window),
            }
        )
        .withColumn("open_cases_after", expr("(cases + takers - rank) div takers"))
    )
    quota = col("open_cases_after") - col("load")
    cumulative_quota = F.sum(quota).over(load_window)
    return assignees.select(
        "pool",
        "adjuster_id",
        "open_cases_after",
        (cumulative_quota - quota).alias("first"),
        (cumulative_quota - 1).alias("last"),
    )


def assign_adjusters(warehouse: Warehouse) -> DataFrame:
    """Assign each open claim without an active adjuster to a policy type specialist, falling back to a generalist.

    Open workloads are balanced within each specialization. Returns these claims with their old and new adjuster.
    If no adjuster is eligible, the pool is null and the claim is left unchanged.
    """
    tables = warehouse.tables
    active_adjusters = tables.adjusters.filter("is_active").select(
        "adjuster_id", col("specialization").alias("pool")
    )
    open_claims = tables.claims.filter(is_open()).select(
        *CLAIMS.key, "policy_id", "adjuster_id"
    )
    open_claim_counts = open_claims.groupBy("adjuster_id").agg(count("*").alias("load"))
    adjuster_loads = active_adjusters.join(
        open_claim_counts, "adjuster_id", "left"
    ).fillna(0, "load")

    pools = active_adjusters.select("pool", col("pool").alias("policy_type")).distinct()
    fallback_pool = (
        active_adjusters.filter(col("pool") == GENERAL).agg(F.max("pool")).scalar()
    )
    unassigned = skew_join(
        open_claims, active_adjusters, "adjuster_id", "left_anti", spread_by="claim_id"
    )
    policy_types = tables.policies.select("policy_id", "policy_type")
    with_policy_type = skew_join(
        unassigned, policy_types, "policy_id", spread_by="claim_id", probe=open_claims
    )
    with_pool = materialize(
        skew_join(with_policy_type, pools, "policy_type", "left", spread_by="claim_id")
        .withColumn("pool", coalesce("pool", fallback_pool))
        .withColumnRenamed("adjuster_id", "old_adjuster_id")
    )
    pending_claims = with_pool.dropna(subset="pool")
    queued_claims = scan_groups(
        pending_claims, "pool", CLAIMS.key, {"place": count_before()}
    )
    candidates = skew_join(
        queued_claims,
        materialize(_compute_adjuster_quotas(adjuster_loads, pending_claims)),
        "pool",
        spread_by="place",
        probe=pending_claims,
    )
    assigned = materialize(
        candidates.filter(col("place").between(col("first"), col("last")))
    )

    updates = assigned.select(*CLAIMS.key, "adjuster_id")
    with warehouse.transaction() as transaction:
        transaction.rewrite(
            CLAIMS, updates, partial(overwrite_columns, updates=updates, key=CLAIMS.key)
        )
    return assigned.unionByName(
        with_pool.filter(col("pool").isNull()), allowMissingColumns=True
    ).select(
        *CLAIMS.key,
        "old_adjuster_id",
        "pool",
        col("adjuster_id").alias("new_adjuster_id"),
        "open_cases_after",
    )
