"""Customer 360 view with lifetime metrics per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimlens.functions.bands import risk_tier
from claimlens.functions.numbers import zero_if_null
from claimlens.operators.joins import skew_join
from claimlens.plans.views.totals import totals_by_policy_column
from claimlens.sources.tables import Tables


def customer_360(tables: Tables, fix_fanout: bool = False) -> DataFrame:
    """Return each customer's lifetime policy, claim and premium totals, highest flag score and risk tier.

    Unless `fix_fanout` is set, join fan-out counts claim amounts once per flag and premiums once per claim
    and flag. `fraud_flags_count` counts suspected claims, flagged or not, with the same fan-out.
    """
    totals = totals_by_policy_column(
        tables, "customer_id", with_flags=True, fix_fanout=fix_fanout
    )
    return tables.customers.join(totals, "customer_id", "left").select(
        "customer_id",
        "full_name",
        "city",
        "state",
        zero_if_null("total_policies").alias("total_policies"),
        zero_if_null("total_claims").alias("total_claims"),
        col("claimed").alias("lifetime_claimed_eur"),
        col("approved").alias("lifetime_approved_eur"),
        col("premiums").alias("lifetime_premiums_eur"),
        "highest_risk_score",
        zero_if_null("suspected").alias("fraud_flags_count"),
        risk_tier("highest_risk_score").alias("customer_risk_tier"),
    )


def max_scores_per_customer(tables: Tables, scores: DataFrame) -> DataFrame:
    """Return every customer with the maximum of each score column in `scores` across their claims.

    `scores` has one row per `claim_id`. Few claims are scored, so joining the scores first shrinks the
    input to the policy join and makes this much cheaper than the full customer view.
    """
    scored_claims = tables.claims.select("claim_id", "policy_id").join(
        scores, "claim_id"
    )
    policyholders = tables.policies.select("policy_id", "customer_id")
    max_scores = (
        skew_join(
            scored_claims,
            policyholders,
            "policy_id",
            spread_by="claim_id",
            probe=tables.claims,
        )
        .groupBy("customer_id")
        .agg(
            *(F.max(name).alias(name) for name in scores.columns if name != "claim_id")
        )
    )
    return tables.customers.join(max_scores, "customer_id", "left")
