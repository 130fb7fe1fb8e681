"""Trend page datasets. Claims are aggregated by day or month in one pass, so later steps run on small DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from claimlens.functions.dates import month_label, month_start
from claimlens.functions.measures import claim_totals
from claimlens.functions.numbers import zero_if_null
from claimlens.schema import CLAIM_TYPES
from claimlens.sources.tables import Tables


def _aggregate_by_month(tables: Tables, *measures: Column) -> DataFrame:
    return tables.claims.groupBy(month_start("claim_date").alias("month")).agg(
        *measures
    )


def claimed_vs_approved(tables: Tables) -> DataFrame:
    """Return the claim count, claimed amount and approved amount per filing month."""
    return _aggregate_by_month(tables, *claim_totals()).select(
        month_label("month").alias("month"),
        "total_claims",
        "total_claimed_eur",
        "total_approved_eur",
    )


def claim_type_mix(tables: Tables) -> DataFrame:
    """Return monthly claim counts, pivoted to one column per type in `CLAIM_TYPES`."""
    counts = (
        count_if(col("claim_type") == name).alias(name.lower().replace(" ", "_"))
        for name in CLAIM_TYPES
    )
    return _aggregate_by_month(tables, *counts).withColumn(
        "month", month_label("month")
    )


def rolling_3m_claims(tables: Tables) -> DataFrame:
    """Return the mean daily claim count over the three calendar months ending on each month's last claim date.

    Days without claims are excluded from the mean.
    """
    daily_counts = tables.claims.groupBy("claim_date").agg(count("*").alias("claims"))
    # A day can fall in the rolling window of its own month and of the next three.
    exploded = daily_counts.withColumn(
        "ahead", explode(sequence(lit(0), lit(3)))
    ).withColumn("month", add_months(month_start("claim_date"), "ahead"))
    anchor_date = F.max(when(col("ahead") == 0, col("claim_date"))).over(
        Window.partitionBy("month")
    )
    return (
        exploded.withColumn("anchor_date", anchor_date)
        .filter(col("claim_date") > add_months("anchor_date", -3))
        .groupBy("month", "anchor_date")
        .agg(count("*").alias("active_days"), avg("claims").alias("rolling_3m_claims"))
        .withColumn("month", month_label("month"))
    )


def last_month_fraud(tables: Tables) -> DataFrame:
    """Return one row with the calendar month before the latest claim month and its suspected fraud count."""
    previous_month = add_months(F.max("month").over(Window.partitionBy()), -1)
    return (
        _aggregate_by_month(tables, *claim_totals())
        .withColumn("wanted", previous_month)
        .agg(
            month_label(F.max("wanted")).alias("month"),
            zero_if_null(
                F.sum(when(col("month") == col("wanted"), col("fraud_cases")))
            ).alias("fraud_cases"),
        )
    )
