"""Joins and per-key aggregates shared by most reports.

A fleet policy can account for a large share of all claims and a fleet owner for a large share of all
policies, so both joins use `skew_join`. Joins from claims on `claim_id` need no skew handling
because an id appears at most once per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from claimlens.functions.measures import claim_totals, is_confirmed, is_false_positive
from claimlens.functions.numbers import ColumnOrName, zero_if_null, total
from claimlens.operators.joins import skew_join, skew_semi_join
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables


def join_on_policy_id(
    claims: DataFrame, policy_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join claims to any DataFrame that has one row per `policy_id`."""
    return skew_join(claims, policy_lookup, "policy_id", how, spread_by="claim_id")


def claims_with_policy(
    tables: Tables, *policy_columns: ColumnOrName, how: str = "inner"
) -> DataFrame:
    """Enrich claims with the given policy columns. By default, claims with no matching policy are dropped."""
    return join_on_policy_id(
        tables.claims, tables.policies.select("policy_id", *policy_columns), how
    )


def policies_with_holder(
    tables: Tables, *customer_columns: ColumnOrName, how: str = "inner"
) -> DataFrame:
    """Enrich policies with the given customer columns. By default, policies with no matching customer are dropped."""
    policyholders = tables.customers.select("customer_id", *customer_columns)
    return skew_join(
        tables.policies, policyholders, "customer_id", how, spread_by="policy_id"
    )


def filter_to_policyholders(tables: Tables, selected_customers: DataFrame) -> Tables:
    """Filter the tables by `customer_id` to the policyholders in `selected_customers` and their policies and claims.

    The matching policies are materialized so that, if they are few, the other tables are filtered without a shuffle.
    """
    policies = materialize(
        skew_semi_join(
            tables.policies, selected_customers, "customer_id", spread_by="policy_id"
        )
    )
    return tables.replace(
        customers=tables.customers.join(
            policies.select("customer_id").distinct(), "customer_id", "left_semi"
        ),
        policies=policies,
        claims=join_on_policy_id(
            tables.claims, policies.select("policy_id"), "left_semi"
        ),
    )


def policies_with_totals(tables: Tables) -> DataFrame:
    """Return every policy with its `claim_totals`, replacing null totals with 0."""
    totals = tables.claims.groupBy("policy_id").agg(*claim_totals())
    joined = tables.policies.join(totals, "policy_id", "left")
    return joined.withColumns({name: zero_if_null(name) for name in totals.columns[1:]})


def flags_per_claim(flags: DataFrame) -> DataFrame:
    """Return one row per flagged `claim_id` with its flag count and its total and maximum risk score."""
    return flags.groupBy("claim_id").agg(
        count("*").alias("flag_count"),
        total("risk_score").alias("total_risk_score"),
        F.max("risk_score").alias("highest_risk_score"),
    )


def verdicts(flags: DataFrame) -> DataFrame:
    """Return one row per `claim_id` with a verdict: `label` is 1 if any flag was confirmed and 0 otherwise."""
    decided_flags = flags.filter(is_confirmed() | is_false_positive())
    return decided_flags.groupBy("claim_id").agg(
        F.max(is_confirmed().cast("bigint")).alias("label")
    )
