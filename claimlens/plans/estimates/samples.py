"""Samples for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimlens.functions.numbers import ratio
from claimlens.operators.sampling import stratified_sample
from claimlens.plans.links import claims_with_policy
from claimlens.schema import APPROVED, CLAIMS
from claimlens.sources.tables import Tables


def review_sample(tables: Tables, one_in_n: int = 50, seed: int = 0) -> DataFrame:
    """Return a reproducible random sample of approved, never-flagged claims, stratified by policy and claim type.

    Multiply the fraud found in the sample by `weight` to estimate the fraud that flags miss.
    """
    strata = ["policy_type", "claim_type"]
    eligible_claims = (
        claims_with_policy(tables, "policy_type")
        .filter(col("status") == APPROVED)
        .join(tables.fraud_flags.select("claim_id").distinct(), "claim_id", "left_anti")
        .select(*CLAIMS.key, *strata, "claim_amount")
    )
    sample = stratified_sample(eligible_claims, strata, CLAIMS.key, one_in_n, seed)
    return sample.withColumn("weight", ratio("stratum_size", "sample_size"))
