"""Entry points that build approximate reports and samples from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans.estimates import samples, sketches
from claimlens.sources.warehouse import open_tables


def approx_risk_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate claim-to-coverage quartiles for portfolios too large to rank on every refresh."""
    return sketches.approx_risk_quartiles(open_tables(spark, folder))


def approx_distinct_claimants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of customers and policies with claims per month, per year and overall."""
    return sketches.approx_distinct_claimants(open_tables(spark, folder))


def approx_claim_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of claim amount and resolution time."""
    return sketches.approx_claim_percentiles(open_tables(spark, folder))


def claim_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the policies, adjusters and incident dates with a disproportionate share of all claims."""
    return sketches.claim_heavy_hitters(open_tables(spark, folder))


def review_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return a stratified sample of approved claims that were never flagged."""
    return samples.review_sample(open_tables(spark, folder), seed=seed)
