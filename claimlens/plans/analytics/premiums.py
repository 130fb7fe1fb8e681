"""Claim-to-premium ratios, with each premium and claim counted exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    make_date,
    sequence,
    year,
)

from claimlens.functions.dates import year_of
from claimlens.functions.measures import is_suspected
from claimlens.functions.numbers import zero_if_null, percent, rounded_percent, total
from claimlens.plans.links import claims_with_policy, policies_with_totals, verdicts
from claimlens.sources.tables import Tables


def policyholder_totals(tables: Tables) -> DataFrame:
    """Aggregate policy counts, premiums and claim totals for each `customer_id` that holds a policy."""
    return (
        policies_with_totals(tables)
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_policies"),
            F.sum("total_claims").alias("total_claims"),
            total("premium_amount").alias("premiums_eur"),
            total("total_claimed_eur").alias("claimed_eur"),
            total("total_approved_eur").alias("approved_eur"),
            F.sum("fraud_cases").alias("fraud_cases"),
        )
    )


def customer_loss_ratio(tables: Tables) -> DataFrame:
    """Return each customer's totals (0 if missing) and loss ratio: payouts as a percentage of premiums."""
    totals = policyholder_totals(tables)
    return tables.customers.join(totals, "customer_id", "left").select(
        "customer_id",
        *(zero_if_null(name).alias(name) for name in totals.columns[1:]),
        rounded_percent("approved_eur", "premiums_eur").alias("loss_ratio_pct"),
    )


def earned_premiums(policies: DataFrame) -> DataFrame:
    """Compute earned premium per policy type and `claim_year`, prorated daily over each policy's term."""
    # Policies with the same term are prorated identically, so pre-aggregate them before exploding by year.
    premiums_by_term = (
        policies.filter(col("start_date") <= col("end_date"))
        .groupBy("policy_type", "start_date", "end_date")
        .agg(F.sum("premium_amount").alias("premiums"))
        .withColumn("year", explode(sequence(year("start_date"), year("end_date"))))
    )
    first_day = greatest("start_date", make_date("year", lit(1), lit(1)))
    last_day = least("end_date", make_date("year", lit(12), lit(31)))
    covered_days = (datediff(last_day, first_day) + 1).cast("decimal(3,0)")
    earned_premium = (
        col("premiums") * covered_days / (datediff("end_date", "start_date") + 1)
    )
    return premiums_by_term.groupBy(
        "policy_type", col("year").cast("bigint").alias("claim_year")
    ).agg(F.sum(earned_premium).cast("double").alias("earned_premium_eur"))


def fraud_share_of_premium(tables: Tables) -> DataFrame:
    """Return suspected and confirmed fraud amounts as percentages of earned premium, per policy type and year."""
    fraud_totals = (
        claims_with_policy(tables, "policy_type")
        .join(verdicts(tables.fraud_flags), "claim_id", "left")
        .groupBy("policy_type", year_of("claim_date").alias("claim_year"))
        .agg(
            zero_if_null(total("claim_amount", where=is_suspected())).alias(
                "suspected_eur"
            ),
            zero_if_null(total("claim_amount", where=col("label") == 1)).alias(
                "confirmed_eur"
            ),
        )
    )
    return fraud_totals.join(
        earned_premiums(tables.policies), ["policy_type", "claim_year"], "left"
    ).select(
        "policy_type",
        "claim_year",
        zero_if_null("earned_premium_eur").alias("earned_premium_eur"),
        "suspected_eur",
        "confirmed_eur",
        percent("suspected_eur", "earned_premium_eur").alias("suspected_pct"),
        percent("confirmed_eur", "earned_premium_eur").alias("confirmed_pct"),
    )
