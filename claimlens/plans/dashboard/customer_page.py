"""Customer page datasets. Each visual selects from the customer view, and Spark prunes the unused parts of the plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    regr_intercept,
    regr_slope,
    row_number,
    struct,
    when,
)

from claimlens.functions.numbers import total
from claimlens.plans.dashboard.filters import Slicers
from claimlens.plans.links import filter_to_policyholders
from claimlens.plans.views.customers import customer_360
from claimlens.plans.views.queue import queue_rows
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables


def tier_exposure(tables: Tables) -> DataFrame:
    """Return the customer count and total claimed amount per risk tier."""
    return (
        customer_360(tables)
        .groupBy("customer_risk_tier")
        .agg(
            count("*").alias("customer_count"),
            total("lifetime_claimed_eur").alias("lifetime_claimed_eur"),
        )
    )


def claims_vs_risk(tables: Tables) -> DataFrame:
    """Return one point per scored customer, with a linear regression of highest risk score on claim count.

    The regression columns are null if all claim counts are equal.
    """
    x = col("total_claims")
    y = col("highest_risk_score")
    scored_customers = customer_360(tables).filter(y.isNotNull())
    points = materialize(
        scored_customers.select(
            "customer_id", "full_name", x, y, "lifetime_claimed_eur"
        )
    )
    coefficients = struct(
        regr_slope(y, x).alias("slope"), regr_intercept(y, x).alias("intercept")
    )
    trend_line = points.agg(when(F.min(x) < F.max(x), coefficients)).scalar()
    return (
        points.withColumn("line", trend_line)
        .select(*points.columns, "line.slope", "line.intercept")
        .withColumn("trend_score", col("intercept") + col("slope") * x)
    )


def top_customers(tables: Tables, n: int = 10) -> DataFrame:
    """Return the top `n` customers by lifetime claimed amount, breaking ties by lowest `customer_id`."""
    sort_keys = [desc("lifetime_claimed_eur"), col("customer_id")]
    top_n = (
        customer_360(tables)
        .select("customer_id", "full_name", "lifetime_claimed_eur")
        .orderBy(sort_keys)
        .limit(n)
    )
    return top_n.select(
        row_number().over(Window.orderBy(sort_keys)).cast("bigint").alias("place"), "*"
    )


def customer_detail(tables: Tables, slicers: Slicers | None = None) -> DataFrame:
    """Return the customer detail table, optionally limited to customers with a queue row matching `slicers`.

    Totals still cover all of a customer's policies and claims. Customers are matched by id, so those
    with the same name remain distinct.
    """
    if slicers is not None:
        tables = filter_to_policyholders(
            tables, queue_rows(tables).filter(slicers.condition())
        )
    return customer_360(tables).select(
        "customer_id",
        "full_name",
        "city",
        "total_policies",
        "total_claims",
        "lifetime_claimed_eur",
        "fraud_flags_count",
        "customer_risk_tier",
    )
