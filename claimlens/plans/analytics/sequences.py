"""Claim sequence reports: per-policy claim velocity and policy-to-claim chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from claimlens.functions.dates import days_between
from claimlens.operators.frames import union_all
from claimlens.operators.joins import skew_join
from claimlens.operators.ordered import group_size, previous_row, scan_groups
from claimlens.plans.links import policies_with_holder
from claimlens.schema import ACTIVE
from claimlens.sources.tables import Tables


def claim_velocity(tables: Tables, ordered: bool = False) -> DataFrame:
    """Return each claim with the days since its policy's previous claim and the policy's claim count.

    Claims without a matching policy and customer are excluded. Same-day claims are ordered by `claim_id`.
    If `ordered` is set, rows are sorted by policy and date.
    """
    claims = tables.claims.select(
        "policy_id", "claim_id", "claim_date", "claim_amount", "status"
    )
    scans = {
        "previous": previous_row("claim_date"),
        "total_claims_on_policy": group_size(),
    }
    timeline = scan_groups(claims, "policy_id", ["claim_date", "claim_id"], scans)
    policies = policies_with_holder(tables, "full_name").select(
        "policy_id", "policy_type", "full_name"
    )
    velocity = skew_join(
        timeline, policies, "policy_id", spread_by="claim_id", probe=claims
    ).select(
        *policies.columns,
        *claims.columns[1:],
        col("previous.claim_date").alias("prev_claim_date"),
        days_between("previous.claim_date", "claim_date").alias(
            "days_since_last_claim"
        ),
        "total_claims_on_policy",
    )
    return (
        velocity.orderBy("policy_id", "claim_date", "claim_id") if ordered else velocity
    )


def policy_claim_chains(
    tables: Tables, max_depth: int = 3, ordered: bool = False
) -> DataFrame:
    """Return every path of up to `max_depth` ids that starts at an Active policy and traverses claims.

    A path is extended by each claim whose `policy_id` equals the path's last id. Depth 2 therefore
    maps policies to their claims; deeper levels treat a claim id as a policy id. Each level adds one
    join. If `ordered` is set, rows are sorted by customer and path.
    """
    if max_depth < 1:
        raise ValueError("max_depth must be at least 1")
    edges = tables.claims.select(col("policy_id").alias("last_id"), "claim_id")
    level = tables.policies.filter(col("status") == ACTIVE).select(
        "customer_id",
        "policy_type",
        lit(1).cast("bigint").alias("depth"),
        col("policy_id").cast("string").alias("chain_path"),
        col("policy_id").alias("last_id"),
    )
    levels = [level]
    for _ in range(max_depth - 1):
        level = skew_join(edges, level, "last_id", spread_by="claim_id").select(
            "customer_id",
            "policy_type",
            (col("depth") + 1).alias("depth"),
            concat("chain_path", lit(" -> "), col("claim_id").cast("string")).alias(
                "chain_path"
            ),
            col("claim_id").alias("last_id"),
        )
        levels.append(level)
    chains = union_all(levels).drop("last_id")
    return chains.orderBy("customer_id", "chain_path") if ordered else chains
