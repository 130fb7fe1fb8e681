"""Executive dashboard view of active policies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimlens.functions.numbers import rounded_percent
from claimlens.operators.sieve import prefilter_matching
from claimlens.plans.views.totals import totals_by_policy_column
from claimlens.schema import ACTIVE
from claimlens.sources.tables import Tables


def executive_dashboard(tables: Tables, fix_fanout: bool = False) -> DataFrame:
    """Aggregate claims, payouts, suspected fraud and premiums by policy type for active policies.

    By default, join fan-out counts a policy's premium once per claim, or once if it has no claims.
    With `fix_fanout`, each premium is counted exactly once.
    """
    policies = tables.policies.filter(col("status") == ACTIVE)
    active_tables = tables.replace(
        policies=policies,
        claims=prefilter_matching(tables.claims, policies, "policy_id"),
    )
    return totals_by_policy_column(
        active_tables, "policy_type", with_flags=False, fix_fanout=fix_fanout
    ).select(
        "policy_type",
        col("total_policies").alias("active_policies"),
        "total_claims",
        col("claimed").alias("total_claimed_eur"),
        col("approved").alias("total_payout_eur"),
        rounded_percent("approved", "claimed").alias("payout_ratio_pct"),
        col("suspected").alias("fraud_cases"),
        rounded_percent("suspected", "total_claims").alias("fraud_rate_pct"),
        col("premiums").alias("total_premiums_eur"),
    )
