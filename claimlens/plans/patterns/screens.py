"""Fraud screening for suspicious claims, adjuster-customer pairs and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    row_number,
    struct,
    when,
)

from claimlens.functions.dates import days_between
from claimlens.functions.numbers import zero_if_null, percent, total
from claimlens.functions.text import folded
from claimlens.operators.frames import explode_labels
from claimlens.operators.joins import skew_join
from claimlens.operators.ordered import group_size, min_before, scan_groups, sum_before
from claimlens.plans.analytics.premiums import policyholder_totals
from claimlens.plans.links import claims_with_policy
from claimlens.schema import APPROVED, CLAIMS, REJECTED
from claimlens.sources.tables import Tables


def claim_date_conflicts(tables: Tables) -> DataFrame:
    """Return one row per conflict among a claim's dates or with its policy term, with the discrepancy in days."""
    date_diffs = {
        "incident_before_start": days_between("incident_date", "start_date"),
        "incident_after_end": days_between("end_date", "incident_date"),
        "filed_before_incident": days_between("claim_date", "incident_date"),
        "resolved_before_filing": days_between("resolution_date", "claim_date"),
    }
    claims = claims_with_policy(tables, "start_date", "end_date", how="left")
    discrepancy_days = coalesce(
        *(when(col("finding") == finding, days) for finding, days in date_diffs.items())
    )
    return explode_labels(
        claims, "finding", {finding: days > 0 for finding, days in date_diffs.items()}
    ).select(
        *CLAIMS.key,
        "finding",
        "policy_id",
        "claim_amount",
        discrepancy_days.alias("days_off"),
    )


def duplicate_filings(tables: Tables) -> DataFrame:
    """Return duplicate claims, each paired only with the earliest filing rather than with other duplicates.

    Duplicates have the same customer, incident date, claim type and amount. `paid_again` is true if both
    the duplicate and an earlier filing were paid.
    """
    loss_keys = ["customer_id", "incident_date", "claim_type", "claim_amount"]
    order_cols = ["claim_date", "claim_id"]
    is_paid = zero_if_null("approved_amount") > 0
    claims = claims_with_policy(tables, "customer_id").select(
        *loss_keys, *order_cols, "approved_amount"
    )
    scans = {
        "original": min_before(struct(*order_cols)),
        "earlier_payouts": sum_before(is_paid.cast("int")),
        "filings": group_size(),
    }
    return (
        scan_groups(claims, loss_keys, order_cols, scans, probe=tables.claims)
        .filter(col("original").isNotNull())
        .select(
            *CLAIMS.key,
            "customer_id",
            "claim_amount",
            col("original.claim_id").alias("original_claim_id"),
            col("original.claim_date").alias("original_claim_date"),
            "filings",
            (is_paid & (col("earlier_payouts") > 0)).alias("paid_again"),
        )
    )


def adjuster_customer_pairs(tables: Tables, min_decisions: int = 3) -> DataFrame:
    """Compare an adjuster's approval rate for each repeat customer with their rate for all other customers."""
    pair_totals = (
        claims_with_policy(tables, "customer_id")
        .filter(col("status").isin(APPROVED, REJECTED) & col("adjuster_id").isNotNull())
        .groupBy("adjuster_id", "customer_id")
        .agg(
            count("*").alias("decisions"),
            count_if(col("status") == APPROVED).alias("approved"),
            zero_if_null(total("approved_amount")).alias("approved_eur"),
        )
    )
    adjuster_totals = (
        pair_totals.groupBy("adjuster_id")
        .agg(
            F.sum("decisions").alias("all_decisions"),
            F.sum("approved").alias("all_approved"),
        )
        .join(tables.adjusters, "adjuster_id", "left_semi")
    )
    decisions = col("decisions")
    approved = col("approved")
    repeat_pairs = pair_totals.filter(decisions >= min_decisions)
    return skew_join(
        repeat_pairs,
        adjuster_totals,
        "adjuster_id",
        spread_by="customer_id",
        probe=tables.claims,
    ).select(
        "adjuster_id",
        "customer_id",
        decisions,
        approved,
        percent(approved, decisions).alias("pair_rate_pct"),
        percent(col("all_approved") - approved, col("all_decisions") - decisions).alias(
            "others_rate_pct"
        ),
        "approved_eur",
    )


def regional_hotspots(
    tables: Tables, top_n: int = 3, min_claims: int = 20
) -> DataFrame:
    """Return each state's `top_n` cities by fraud rate, along with the statewide rate.

    Only cities with at least `min_claims` claims are ranked. State and city names are trimmed and
    lowercased, and customers missing either are excluded.
    """
    city_totals = (
        tables.customers.select(
            "customer_id", folded("state").alias("state"), folded("city").alias("city")
        )
        .filter((col("state") != "") & (col("city") != ""))
        .join(policyholder_totals(tables), "customer_id")
        .groupBy("state", "city")
        .agg(
            F.sum("total_claims").alias("total_claims"),
            F.sum("fraud_cases").alias("fraud_cases"),
        )
    )
    state_rates = city_totals.groupBy("state").agg(
        percent(F.sum("fraud_cases"), F.sum("total_claims")).alias("state_rate_pct")
    )
    rank_window = Window.partitionBy("state").orderBy(
        desc("fraud_rate_pct"), desc("total_claims"), "city"
    )
    return (
        city_totals.filter(col("total_claims") >= min_claims)
        .withColumn("fraud_rate_pct", percent("fraud_cases", "total_claims"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(state_rates, "state")
        .select(
            "state",
            "city",
            col("place").cast("bigint"),
            "total_claims",
            "fraud_cases",
            "fraud_rate_pct",
            "state_rate_pct",
        )
    )
