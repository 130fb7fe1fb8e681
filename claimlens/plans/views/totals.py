"""Aggregations shared by the executive and customer views.

The totals are defined over the denormalized join of policies, claims and flags, which fans out each claim
per flag and each premium per claim. That join is never built. Instead, flags are pre-aggregated to a weight
per claim and claims to totals per policy. This avoids row explosion and lets the claims of a hot key, such
as a fleet, be aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from claimlens.functions.measures import is_suspected
from claimlens.functions.numbers import zero_if_null, total
from claimlens.operators.joins import skew_join
from claimlens.operators.sieve import (
    transform_matching,
    prefilter_matching,
    prefilter_duplicates,
)
from claimlens.plans.links import flags_per_claim
from claimlens.sources.tables import Tables


def totals_by_policy_column(
    tables: Tables, group_col: str, *, with_flags: bool, fix_fanout: bool = False
) -> DataFrame:
    """Aggregate totals by the policy column `group_col`. With `fix_fanout`, each claim and premium is counted once.

    `total_policies` and `total_claims` count distinct ids. `claimed`, `approved` and `premiums` are sums over
    the denormalized rows (null if there are no values), and `suspected` counts the denormalized rows of
    suspected claims. With `with_flags`, the result also includes `total_risk_score` and `highest_risk_score`.
    """
    claims = tables.claims
    weight = lit(1)
    score_aggs = []
    if with_flags:
        flags = flags_per_claim(tables.fraud_flags)
        claims = transform_matching(
            claims, flags, "claim_id", lambda df: df.join(flags, "claim_id", "left")
        )
        weight = weight if fix_fanout else coalesce("flag_count", weight)
        score_aggs = [
            total("total_risk_score").alias("total_risk_score"),
            F.max("highest_risk_score").alias("highest_risk_score"),
        ]
    policy_totals = claims.groupBy("policy_id").agg(
        count("*").alias("claim_rows"),
        F.sum(weight).alias("lines"),
        total(col("claim_amount") * weight).alias("claimed"),
        total(col("approved_amount") * weight).alias("approved"),
        F.sum(when(is_suspected(), weight)).alias("suspected"),
        *score_aggs,
    )
    premium_weight = lit(1) if fix_fanout else coalesce("lines", lit(1))
    return (
        tables.policies.join(policy_totals, "policy_id", "left")
        .groupBy(group_col)
        .agg(
            count("*").alias("total_policies"),
            total(col("premium_amount") * premium_weight).alias("premiums"),
            *(total(name).alias(name) for name in ("claimed", "approved")),
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("claim_rows", "suspected")
            ),
            *score_aggs,
        )
        .join(_count_duplicate_claim_ids(tables, group_col), group_col, "left")
        .withColumn("total_claims", col("claim_rows") - zero_if_null("repeats"))
        .drop("claim_rows", "repeats")
    )


def _count_duplicate_claim_ids(tables: Tables, group_col: str) -> DataFrame:
    """Count claim rows minus distinct claim ids per group. Only the few duplicated ids are joined to policies."""
    candidates = prefilter_duplicates(tables.claims, "claim_id").select(
        "claim_id", "policy_id"
    )
    rows_per_id = count("*").over(Window.partitionBy("claim_id"))
    duplicates = candidates.withColumn("uses", rows_per_id).filter(col("uses") > 1)
    policy_groups = prefilter_matching(tables.policies, candidates, "policy_id").select(
        "policy_id", group_col
    )
    return (
        skew_join(
            duplicates,
            policy_groups,
            "policy_id",
            spread_by="claim_id",
            probe=tables.claims,
        )
        .groupBy(group_col)
        .agg((count("*") - count_distinct("claim_id")).alias("repeats"))
    )
