"""Dashboard measures for arbitrary groupings. To apply filters, pass the tables returned by `cross_filter`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    grouping_id,
    when,
)

from claimlens.functions.bands import HIGH_RISK_SCORE
from claimlens.functions.dates import month_label, year_of
from claimlens.functions.measures import claim_rates, claim_totals, merged_claim_totals
from claimlens.functions.numbers import mean
from claimlens.functions.text import folded
from claimlens.plans.links import (
    join_on_policy_id,
    flags_per_claim,
    policies_with_holder,
)
from claimlens.plans.views.customers import max_scores_per_customer
from claimlens.plans.views.queue import queue_rows
from claimlens.schema import POLICIES
from claimlens.sources.tables import Tables

CLAIM_MEASURES = (
    "total_claims",
    "total_claimed_eur",
    "total_approved_eur",
    "fraud_cases",
    "fraud_rate_pct",
    "payout_ratio_pct",
    "avg_claim_eur",
    "revenue_at_risk_eur",
)


def _rollup_level() -> Column:
    return grouping_id().cast("bigint").alias("rollup_level")


def _claims_with_dimensions(tables: Tables, dimensions: Sequence[str]) -> DataFrame:
    """Add the requested dimension columns to claims, joining only the required tables."""
    claims = tables.claims.withColumns(
        {"claim_year": year_of("claim_date"), "month": month_label("claim_date")}
    )
    missing_cols = [name for name in dimensions if name not in claims.columns]
    if not missing_cols:
        return claims
    customer_cols = [
        name
        for name in missing_cols
        if name not in (*POLICIES.columns, "policy_status")
    ]
    policies = (
        policies_with_holder(tables, *customer_cols, how="left")
        if customer_cols
        else tables.policies
    )
    policies = policies.withColumnRenamed("status", "policy_status")
    return join_on_policy_id(
        claims, policies.select("policy_id", *missing_cols), "left"
    )


def claim_kpis(
    tables: Tables, group_by: Sequence[str] = (), subtotals: bool = False
) -> DataFrame:
    """Compute the claim measures per group, or overall if `group_by` is empty.

    `group_by` accepts `claim_year`, `month`, `policy_status` or any claim, policy or customer column.
    Policy and customer columns are null when there is no match. If `subtotals` is set, every subset of
    `group_by` is reported, and `rollup_level` is a bitmask of the omitted columns, with the last
    column as the least significant bit.
    """
    totals = (
        _claims_with_dimensions(tables, group_by)
        .groupBy(*group_by)
        .agg(*claim_totals())
    )
    if subtotals:
        # Cube the pre-aggregated totals rather than the raw claims to limit row expansion.
        totals = totals.cube(*group_by).agg(_rollup_level(), *merged_claim_totals())
        group_by = ["rollup_level", *group_by]
    return totals.withColumns(claim_rates()).select(*group_by, *CLAIM_MEASURES)


def queue_kpis(
    tables: Tables, group_by: Sequence[str] = (), subtotals: bool = False
) -> DataFrame:
    """Compute the investigation queue's size and mean risk score, grouped by queue columns as in `claim_kpis`."""
    measures = {
        "queue_rows": count("*"),
        "distinct_claims": count_distinct("claim_id"),
        "avg_risk_score": mean("risk_score"),
    }
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    if not subtotals:
        return queue_rows(tables).groupBy(*group_by).agg(*aggregates)
    return (
        queue_rows(tables)
        .cube(*group_by)
        .agg(_rollup_level(), *aggregates)
        .select("rollup_level", *group_by, *measures)
    )


def customer_kpis(tables: Tables, group_by: Sequence[Column | str] = ()) -> DataFrame:
    """Count all customers and those with a high-risk flag, grouped by customer columns."""
    high_risk_scores = flags_per_claim(
        tables.fraud_flags.filter(col("risk_score") >= HIGH_RISK_SCORE)
    )
    return (
        max_scores_per_customer(
            tables, high_risk_scores.select("claim_id", "highest_risk_score")
        )
        .groupBy(*group_by)
        .agg(
            count("*").alias("customer_count"),
            count("highest_risk_score").alias("high_risk_customers"),
        )
    )


def customer_kpis_by_place(tables: Tables) -> DataFrame:
    """Compute `customer_kpis` per city, per state and overall. Names are trimmed and lowercased before grouping."""
    city_kpis = customer_kpis(
        tables, [folded("state").alias("state"), folded("city").alias("city")]
    )
    scope = (
        when(grouping("state") == 1, "all")
        .when(grouping("city") == 1, "state")
        .otherwise("city")
    )
    count_cols = city_kpis.columns[2:]
    return (
        city_kpis.rollup("state", "city")
        .agg(scope.alias("scope"), *(F.sum(name).alias(name) for name in count_cols))
        .select("scope", "state", "city", *count_cols)
    )
