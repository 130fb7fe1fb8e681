"""Entry points for building the reporting views from a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlens.defaults import SNAPSHOT_DATE
from claimlens.plans.views import customers, executive, queue
from claimlens.sources.warehouse import open_tables


def executive_dashboard(
    spark: SparkSession, folder: str, fix_fanout: bool = False
) -> DataFrame:
    """Aggregate claims, payouts, fraud and premiums by policy type for active policies."""
    return executive.executive_dashboard(
        open_tables(spark, folder), fix_fanout=fix_fanout
    )


def investigation_queue(
    spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE, ordered: bool = False
) -> DataFrame:
    """Return suspected claims with their customer, policy, flags, adjuster and age."""
    return queue.investigation_queue(open_tables(spark, folder), as_of, ordered)


def customer_360(
    spark: SparkSession, folder: str, fix_fanout: bool = False
) -> DataFrame:
    """Return each customer's lifetime totals and risk tier."""
    return customers.customer_360(open_tables(spark, folder), fix_fanout=fix_fanout)
