"""Time-based patterns in the claim history of a policy or customer.

Where daily granularity is enough, claims are pre-aggregated by day before applying window functions. This
limits each window partition to one row per day, even for a hot key such as a fleet with a third of all claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    min_by,
    unix_date,
    when,
)

from claimlens.functions.measures import is_suspected
from claimlens.functions.numbers import TOTAL, zero_if_null, percent, ratio, total
from claimlens.operators.joins import skew_join
from claimlens.operators.ordered import count_before, scan_groups, sum_before
from claimlens.plans.links import join_on_policy_id, claims_with_policy
from claimlens.schema import CLAIMS
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables

_POLICY_DAY_KEYS = ["policy_id", "claim_date"]


def _join_to_claims(tables: Tables, daily_metrics: DataFrame) -> DataFrame:
    return skew_join(
        tables.claims, daily_metrics, _POLICY_DAY_KEYS, spread_by="claim_id"
    )


def repeat_claim_windows(tables: Tables, large_claim_pct: int = 20) -> DataFrame:
    """Return each claim on a known policy with the policy's rolling 60-, 365- and 548-day totals as of the claim date.

    A claim is large if it exceeds `large_claim_pct` percent of the coverage.
    """
    is_large = col("claim_amount") * 100 > col("coverage_amount") * large_claim_pct
    daily_totals = (
        claims_with_policy(tables, "coverage_amount")
        .groupBy(_POLICY_DAY_KEYS)
        .agg(
            count("*").alias("claims"),
            total("claim_amount").alias("claimed"),
            count_if(is_large).alias("large"),
        )
    )
    policy_window = Window.partitionBy("policy_id").orderBy("day")

    def rolling_sum(measure: str, lookback_days: int) -> Column:
        return F.sum(measure).over(policy_window.rangeBetween(-lookback_days, 0))

    rolling_exprs = {
        "claims_60d": rolling_sum("claims", 60),
        "claims_18m": rolling_sum("claims", 548),
        "claimed_12m_eur": rolling_sum("claimed", 365).cast(TOTAL),
        "large_claims_12m": rolling_sum("large", 365),
    }
    rolling_totals = daily_totals.withColumn(
        "day", unix_date("claim_date")
    ).withColumns(rolling_exprs)
    return _join_to_claims(tables, rolling_totals).select(
        *CLAIMS.key, "policy_id", *rolling_exprs
    )


def amount_spikes(tables: Tables, factor: int = 3) -> DataFrame:
    """Find claims of at least `factor` times their policy's mean amount on earlier days, if that mean is positive."""
    prior_window = (
        Window.partitionBy("policy_id")
        .orderBy("claim_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_count = col("earlier_claims")
    prior_total = col("earlier_claimed")

    def is_spike(amount_col: str) -> Column:
        return (prior_total > 0) & (
            col(amount_col) * prior_count >= prior_total * factor
        )

    # A day has a spike only if its largest claim is one, so most days are filtered out before the join.
    spike_days = (
        tables.claims.groupBy(_POLICY_DAY_KEYS)
        .agg(
            count("*").alias("claims"),
            total("claim_amount").alias("claimed"),
            F.max("claim_amount").alias("highest"),
        )
        .withColumns(
            {
                "earlier_claims": F.sum("claims").over(prior_window),
                "earlier_claimed": F.sum("claimed").over(prior_window).cast(TOTAL),
            }
        )
        .filter(is_spike("highest"))
    )
    return (
        _join_to_claims(tables, spike_days)
        .filter(is_spike("claim_amount"))
        .select(
            *CLAIMS.key,
            "policy_id",
            "claim_amount",
            prior_count,
            ratio(prior_total, prior_count).alias("earlier_mean_eur"),
            percent(col("claim_amount") * prior_count - prior_total, prior_total).alias(
                "rise_pct"
            ),
        )
    )


def claim_bursts(
    tables: Tables, max_gap_days: int = 60, min_claims: int = 3
) -> DataFrame:
    """Sessionize each customer's claims, across all their policies, into bursts with no gap above `max_gap_days`."""
    customer_day_keys = ["customer_id", "claim_date"]
    daily_policy_totals = materialize(
        claims_with_policy(tables, "customer_id")
        .groupBy(*customer_day_keys, "policy_id")
        .agg(
            count("*").alias("claims"),
            total("claim_amount").alias("claimed"),
            count_if(is_suspected()).alias("suspected"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("claim_date")
    is_same_burst = (
        datediff("claim_date", lag("claim_date").over(customer_window)) <= max_gap_days
    )
    burst_days = (
        daily_policy_totals.groupBy(customer_day_keys)
        .agg(F.sum("claims").alias("claims"))
        .withColumn(
            "opens_burst", when(is_same_burst, None).otherwise(col("claim_date"))
        )
        .withColumn("first_date", F.max("opens_burst").over(customer_window))
        .withColumn(
            "claim_count",
            F.sum("claims").over(Window.partitionBy("customer_id", "first_date")),
        )
        .filter(col("claim_count") >= min_claims)
        .select(*customer_day_keys, "first_date")
    )
    # Distinct policy counts aren't additive across days, so join the bursts back to the per-policy rows to count them.
    return (
        skew_join(
            daily_policy_totals, burst_days, customer_day_keys, spread_by="policy_id"
        )
        .groupBy("customer_id", "first_date")
        .agg(
            F.max("claim_date").alias("last_date"),
            F.sum("claims").alias("claim_count"),
            count_distinct("policy_id").alias("policy_count"),
            total("claimed").alias("total_claimed_eur"),
            F.sum("suspected").alias("fraud_cases"),
        )
    )


def coverage_exhaustion(tables: Tables) -> DataFrame:
    """Find the claim at which each policy's running total of payouts first exceeded its coverage."""
    payouts = tables.claims.select(
        "policy_id", *CLAIMS.key, zero_if_null("approved_amount").alias("approved")
    )
    approved = col("approved")
    # Only a policy whose positive payouts exceed its coverage can be exhausted, so filter out the rest before sorting.
    candidate_policies = (
        payouts.groupBy("policy_id")
        .agg(
            total(approved).alias("all_approved"),
            total(greatest(approved, lit(0))).alias("ceiling"),
        )
        .join(tables.policies.select("policy_id", "coverage_amount"), "policy_id")
        .filter(col("ceiling") > col("coverage_amount"))
        .drop("ceiling")
    )
    scans = {"earlier_claims": count_before(), "earlier_approved": sum_before(approved)}
    running_totals = scan_groups(
        join_on_policy_id(payouts, candidate_policies),
        "policy_id",
        ["claim_date", "claim_id"],
        scans,
        probe=payouts,
    )
    claims_over_coverage = running_totals.withColumns(
        {
            "claim_number": col("earlier_claims") + 1,
            "running_approved_eur": (col("earlier_approved") + approved).cast(TOTAL),
        }
    ).filter(col("running_approved_eur") > col("coverage_amount"))
    output_cols = (*CLAIMS.key, "claim_number", "running_approved_eur")
    return (
        claims_over_coverage.groupBy("policy_id", "coverage_amount", "all_approved")
        .agg(*(min_by(name, "claim_number").alias(name) for name in output_cols))
        .withColumn(
            "approved_after_eur",
            (col("all_approved") - col("running_approved_eur")).cast(TOTAL),
        )
        .drop("all_approved")
    )
