"""Customer, policy and adjuster rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, dense_rank, desc, struct

from claimlens.functions.bands import quartile_label
from claimlens.functions.dates import days_between
from claimlens.functions.measures import is_suspected
from claimlens.functions.numbers import (
    cents_ratio,
    zero_if_null,
    rounded_percent,
    rounded_ratio,
    total,
)
from claimlens.operators.joins import skew_join
from claimlens.operators.ordered import add_row_numbers, tile
from claimlens.plans.links import policies_with_totals
from claimlens.plans.views.totals import totals_by_policy_column
from claimlens.schema import APPROVED, REJECTED
from claimlens.sources.tables import Tables


def risk_leaderboard(
    tables: Tables, fix_fanout: bool = False, ordered: bool = False
) -> DataFrame:
    """Rank customers with claims by total risk score and add their percentage of the total claimed amount.

    Equal scores share a rank, and customers without a score tie for last. A claim's amount counts
    once per flag unless `fix_fanout` is set. If `ordered` is set, rows are sorted by rank.
    """
    totals = totals_by_policy_column(
        tables, "customer_id", with_flags=True, fix_fanout=fix_fanout
    )
    claimants = tables.customers.join(
        totals.filter(col("claimed").isNotNull()), "customer_id"
    ).select(
        "customer_id",
        "full_name",
        "city",
        "total_claims",
        col("claimed").alias("total_claimed_eur"),
        "total_risk_score",
        col("highest_risk_score").alias("max_single_risk"),
    )
    # Unflagged customers have a null score, so wrap it in a struct to get a null-safe join key.
    numbered = add_row_numbers(
        claimants, [desc("total_risk_score"), "customer_id"]
    ).rows
    numbered = numbered.withColumn("tie", struct("total_risk_score"))
    ranks = numbered.groupBy("tie").agg(F.min("position").alias("risk_rank"))
    grand_total = numbered.agg(total("total_claimed_eur")).scalar()
    leaderboard = skew_join(numbered, ranks, "tie", spread_by="customer_id").select(
        "risk_rank",
        *claimants.columns,
        rounded_percent("total_claimed_eur", grand_total).alias("pct_of_total"),
    )
    return leaderboard.orderBy("risk_rank", "customer_id") if ordered else leaderboard


def policy_risk_quartiles(tables: Tables, ordered: bool = False) -> DataFrame:
    """Assign policies to equal-sized quartiles by claim-to-coverage ratio.

    Quartile 1 holds the highest ratios. Ties are broken by `policy_id`, and policies without coverage
    rank last. If `ordered` is set, rows are sorted in the same order.
    """
    policies = policies_with_totals(tables).select(
        "policy_id",
        "policy_type",
        "coverage_amount",
        "premium_amount",
        col("total_claims").alias("num_claims"),
        col("total_claimed_eur").alias("total_claimed"),
        col("total_approved_eur").alias("total_approved"),
    )
    policies_with_ratio = policies.withColumn(
        "share", cents_ratio("total_claimed", "coverage_amount")
    )
    numbered, row_count = add_row_numbers(
        policies_with_ratio, [desc("share"), "policy_id"]
    )
    return (
        (numbered.orderBy("position") if ordered else numbered)
        .select(
            *policies.columns,
            rounded_percent("total_claimed", "coverage_amount").alias(
                "claim_to_coverage_pct"
            ),
            tile(col("position"), row_count, 4).alias("risk_quartile"),
        )
        .withColumn("risk_label", quartile_label("risk_quartile"))
    )


def adjuster_performance(tables: Tables) -> DataFrame:
    """Return each adjuster's workload, outcomes, mean resolution time and approval rate, sorted by payout rank."""
    resolution_days = days_between("claim_date", "resolution_date")
    adjuster_stats = tables.claims.groupBy("adjuster_id").agg(
        count("*").alias("cases_handled"),
        count_if(col("status") == APPROVED).alias("approved"),
        count_if(col("status") == REJECTED).alias("rejected"),
        count_if(is_suspected()).alias("fraud_flagged"),
        rounded_ratio(F.sum(resolution_days), count(resolution_days), places=1).alias(
            "avg_resolution_days"
        ),
        total("approved_amount").alias("total_approved_eur"),
    )
    # An unpartitioned window is safe here: there is only one row per adjuster, regardless of claim volume.
    payout_window = Window.orderBy(desc("total_approved_eur"))
    return (
        tables.adjusters.join(adjuster_stats, "adjuster_id", "left")
        .select(
            "adjuster_id",
            col("full_name").alias("adjuster_name"),
            "specialization",
            *(
                zero_if_null(name).alias(name)
                for name in ("cases_handled", "approved", "rejected", "fraud_flagged")
            ),
            "avg_resolution_days",
            "total_approved_eur",
            rounded_percent("approved", "cases_handled", places=1).alias(
                "approval_rate_pct"
            ),
        )
        .withColumn("payout_rank", dense_rank().over(payout_window).cast("bigint"))
        .orderBy("payout_rank", "adjuster_id")
    )
