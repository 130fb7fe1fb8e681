"""Investigation queue view of suspected claims."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from claimlens.functions.dates import days_between
from claimlens.functions.measures import is_suspected
from claimlens.operators.joins import skew_join
from claimlens.operators.sieve import prefilter_matching
from claimlens.plans.links import join_on_policy_id
from claimlens.sources.tables import Tables


def queue_rows(tables: Tables) -> DataFrame:
    """Return one row per flag for each suspected claim with a matching policy and customer.

    Unflagged claims appear once, with null flag columns.
    """
    suspected_claims = tables.claims.filter(is_suspected())
    policies = prefilter_matching(tables.policies, suspected_claims, "policy_id")
    customers = prefilter_matching(tables.customers, policies, "customer_id").select(
        "customer_id", col("full_name").alias("customer_name"), "city"
    )
    policies = skew_join(
        policies, customers, "customer_id", spread_by="policy_id", probe=tables.policies
    ).select(
        "policy_id",
        "customer_id",
        "customer_name",
        "city",
        "policy_type",
        "coverage_amount",
    )
    enriched_claims = join_on_policy_id(suspected_claims, policies)
    flags = tables.fraud_flags.select(
        "claim_id", "flag_id", "risk_score", "flag_reason", "review_outcome"
    )
    return skew_join(flags, enriched_claims, "claim_id", "right", spread_by="flag_id")


def investigation_queue(
    tables: Tables, as_of: date, ordered: bool = False
) -> DataFrame:
    """Return the queue rows with each claim's adjuster and age on `as_of`. False positives stay in the queue.

    With `ordered`, rows are sorted by descending risk score, which requires a global sort.
    """
    adjusters = tables.adjusters.select(
        "adjuster_id", col("full_name").alias("assigned_adjuster")
    )
    queue = skew_join(
        queue_rows(tables),
        adjusters,
        "adjuster_id",
        "left",
        spread_by=["claim_id", "flag_id"],
    ).select(
        "claim_id",
        "flag_id",
        "customer_id",
        "customer_name",
        "city",
        "policy_type",
        "coverage_amount",
        "claim_type",
        "claim_date",
        "claim_amount",
        "risk_score",
        "flag_reason",
        "review_outcome",
        "assigned_adjuster",
        days_between("claim_date", lit(as_of)).alias("days_open"),
    )
    return (
        queue.orderBy(desc("risk_score"), "claim_id", "claim_date", "flag_id")
        if ordered
        else queue
    )
