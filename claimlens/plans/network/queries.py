"""Entry points for running the network reports on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans.network import identities, propagation, renewals
from claimlens.sources.warehouse import open_tables


def customer_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of customers connected by shared phones or identities, with their claim totals."""
    return identities.customer_rings(open_tables(spark, folder))


def fraud_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hop count from customers to the nearest confirmed fraud in the identity graph."""
    return identities.fraud_proximity(open_tables(spark, folder))


def risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate risk scores from confirmed fraud through the customer-adjuster graph."""
    return propagation.risk_propagation(open_tables(spark, folder))


def policy_renewal_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each policy's tenure and claim history across its renewal chain."""
    return renewals.policy_renewal_chains(open_tables(spark, folder))
