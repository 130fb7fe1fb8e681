"""Entry points for running the data quality reports on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans.quality import constraints
from claimlens.sources.warehouse import open_tables


def check_columns(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Return all column rule violations in the incoming customers, policies and claims."""
    return constraints.check_columns(open_tables(spark, folder), strict)


def check_unique(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Return rows with a duplicate email or claim id."""
    return constraints.check_unique(open_tables(spark, folder), strict)


def check_references(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Return rows that reference a customer, policy, adjuster or claim that doesn't exist."""
    return constraints.check_references(open_tables(spark, folder), strict)
