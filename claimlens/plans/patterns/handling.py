"""Claim backlog and resolution time metrics. After one scan of the claims, all work is on daily aggregates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    least,
    lit,
    product,
    sequence,
    unix_date,
    when,
)

from claimlens.functions.dates import days_between
from claimlens.functions.numbers import TOTAL, zero_if_null, total
from claimlens.operators.frames import explode_labels
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables


def open_backlog_daily(tables: Tables) -> DataFrame:
    """Count opened, closed and still-open claims per claim type for every day from the first filing to the last.

    A claim closes on its resolution date, or on its filing date if that is later.
    """
    events = explode_labels(
        tables.claims,
        "event",
        {"opened": lit(True), "closed": col("resolution_date").isNotNull()},
    )
    is_open_event = col("event") == "opened"
    amount = col("claim_amount")
    event_date = when(is_open_event, col("claim_date")).otherwise(
        greatest("claim_date", "resolution_date")
    )
    daily_changes = materialize(
        events.groupBy("claim_type", event_date.alias("calendar_date")).agg(
            count_if(is_open_event).alias("opened"),
            count_if(~is_open_event).alias("closed"),
            total(when(is_open_event, amount).otherwise(-amount)).alias("net_amount"),
        )
    )
    filing_days = daily_changes.filter(col("opened") > 0)
    min_day, max_day = filing_days.agg(
        F.min(unix_date("calendar_date")), F.max(unix_date("calendar_date"))
    ).first()
    date_spine = (
        daily_changes.select("claim_type")
        .distinct()
        .withColumn(
            "day", explode(sequence(lit(min_day).cast("int"), lit(max_day).cast("int")))
        )
        .select("claim_type", date_from_unix_date("day").alias("calendar_date"))
    )
    cumulative_window = Window.partitionBy("claim_type").orderBy("calendar_date")
    return date_spine.join(daily_changes, date_spine.columns, "left").select(
        *date_spine.columns,
        zero_if_null("opened").alias("opened"),
        zero_if_null("closed").alias("closed"),
        zero_if_null(
            F.sum(col("opened") - col("closed")).over(cumulative_window)
        ).alias("open_claims"),
        zero_if_null(F.sum("net_amount").over(cumulative_window))
        .cast(TOTAL)
        .alias("open_claimed_eur"),
    )


def resolution_survival(tables: Tables, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier curves of the share of claims still open by days since filing, per claim type.

    Claims unresolved on `as_of` are right-censored at that date. Claims filed after `as_of`, or
    resolved before they were filed, are excluded.
    """
    cutoff = lit(as_of)
    durations = (
        tables.claims.withColumn(
            "duration_days",
            days_between("claim_date", least("resolution_date", cutoff)),
        )
        .filter(col("duration_days") >= 0)
        .groupBy("claim_type", "duration_days")
        .agg(
            count("*").alias("ended"),
            count_if(col("resolution_date") <= cutoff).alias("resolved"),
        )
    )
    type_window = Window.partitionBy("claim_type")
    conditional_survival = 1 - col("resolved") / col("at_risk")
    return (
        durations.withColumn(
            "at_risk", F.sum("ended").over(type_window.orderBy(desc("duration_days")))
        )
        .filter(col("resolved") > 0)
        .select(
            "claim_type",
            "duration_days",
            "at_risk",
            "resolved",
            product(conditional_survival)
            .over(type_window.orderBy("duration_days"))
            .alias("share_open"),
        )
    )
