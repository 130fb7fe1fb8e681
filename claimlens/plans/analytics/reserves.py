"""Loss reserve estimation using the chain-ladder method on quarterly development triangles.

Payments are aggregated by policy type, incident quarter (`origin`) and development quarter (`age`). All subsequent
windows run over triangle cells, so their size depends on the date range rather than on claim volume.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    product,
    quarter,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from claimlens.functions.numbers import (
    TOTAL,
    ColumnOrName,
    cents_ratio,
    zero_if_null,
    total,
)
from claimlens.plans.links import join_on_policy_id
from claimlens.schema import APPROVED
from claimlens.sources.tables import Tables


def _quarters_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return ((year(end) - year(start)) * 4 + quarter(end) - quarter(start)).cast(
        "bigint"
    )


def development_triangles(tables: Tables, valuation_date: date) -> DataFrame:
    """Return incremental (`paid_then`) and cumulative (`paid_eur`) payments per `policy_type`, `origin` and `age`.

    Only payments before `valuation_date` are included. Each origin is extended to the age of the oldest origin
    of its policy type, with `observed` set to false beyond its own `last_age`.
    """
    cutoff_date = lit(valuation_date - timedelta(days=1))
    is_payment = (col("status") == APPROVED) & (col("approved_amount") > 0)
    payments = tables.claims.filter(
        is_payment & col("resolution_date").between(col("incident_date"), cutoff_date)
    )
    origin = trunc("incident_date", "quarter")
    age = _quarters_between("incident_date", "resolution_date")
    oldest_age = F.max("last_age").over(Window.partitionBy("policy_type"))
    cumulative_window = Window.partitionBy("policy_type", "origin").orderBy("age")
    return (
        join_on_policy_id(payments, tables.policies.select("policy_id", "policy_type"))
        .groupBy("policy_type", origin.alias("origin"), age.alias("age"))
        .agg(total("approved_amount").alias("paid"))
        .groupBy("policy_type", "origin")
        .agg(map_from_entries(collect_list(struct("age", "paid"))).alias("by_age"))
        .withColumn("last_age", _quarters_between("origin", cutoff_date))
        .withColumn("oldest_age", oldest_age)
        .withColumn("age", explode(sequence(lit(0), "oldest_age")))
        .withColumn("observed", col("age") <= col("last_age"))
        .withColumn("paid_then", zero_if_null(col("by_age")[col("age")]))
        .withColumn(
            "paid_eur",
            when(col("observed"), F.sum("paid_then").over(cumulative_window)).cast(
                TOTAL
            ),
        )
        .drop("by_age", "oldest_age")
    )


def loss_reserves(tables: Tables, valuation_date: date) -> DataFrame:
    """Complete the triangles with each age's development `factor`, `projected_eur` and outstanding `reserve_eur`.

    The age-to-age factor is the ratio of current to prior cumulative payments across the origins observed at
    that age. It defaults to 1 if those origins have no prior payments.
    """
    age_window = Window.partitionBy("policy_type", "age")
    origin_window = Window.partitionBy("policy_type", "origin")
    is_observed = col("observed")
    paid = col("paid_eur")
    development_factor = cents_ratio(
        F.sum(paid).over(age_window), F.sum(paid - col("paid_then")).over(age_window)
    )
    latest_paid = when(col("age") == col("last_age"), paid.cast("double"))
    projected_paid = product(
        when(is_observed, latest_paid).otherwise(col("factor"))
    ).over(origin_window.orderBy("age"))
    return (
        development_triangles(tables, valuation_date)
        .withColumn("factor", coalesce(development_factor, lit(1.0)))
        .withColumn("projected_eur", coalesce(paid.cast("double"), projected_paid))
        .withColumn(
            "reserve_eur",
            when(
                ~is_observed,
                col("projected_eur") - F.max(latest_paid).over(origin_window),
            ),
        )
        .select(
            "policy_type",
            "origin",
            "age",
            "observed",
            "paid_eur",
            "factor",
            "projected_eur",
            "reserve_eur",
        )
    )
