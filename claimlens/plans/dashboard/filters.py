"""Bidirectional dashboard cross-filtering across customers, policies and claims.

A row is retained if it lies on a join path that reaches every filtered table and satisfies each filter.
No further matches are required, so a claim filter alone retains claims with no matching policy.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when

from claimlens.functions.numbers import zero_if_null, total
from claimlens.operators.joins import skew_join
from claimlens.plans.links import join_on_policy_id
from claimlens.sources.tables import Tables


@dataclass(frozen=True)
class Selection:
    """Per-table filter predicates, each a Column or SQL expression. None leaves the table unfiltered."""

    customers: Column | str | None = None
    policies: Column | str | None = None
    claims: Column | str | None = None


@dataclass(frozen=True)
class Slicers:
    """The investigation page's filters on queue rows. None disables a filter."""

    review_outcome: str | None = None
    policy_type: str | None = None
    min_score: float | None = None

    def condition(self) -> Column:
        predicate = lit(True)
        if self.review_outcome is not None:
            predicate &= col("review_outcome") == self.review_outcome
        if self.policy_type is not None:
            predicate &= col("policy_type") == self.policy_type
        if self.min_score is not None:
            predicate &= col("risk_score") >= self.min_score
        return predicate


def cross_filter(tables: Tables, selection: Selection) -> Tables:
    """Return the tables cross-filtered by `selection`, for use with any measure or report."""
    has_customer_filter, has_policy_filter, has_claim_filter = (
        condition is not None
        for condition in (selection.customers, selection.policies, selection.claims)
    )
    customers = tables.customers.filter(_to_predicate(selection.customers))
    policies = tables.policies.filter(_to_predicate(selection.policies))
    claims = tables.claims.filter(_to_predicate(selection.claims))

    # Propagate filters to policies first, then from the remaining policies back to customers and claims.
    if has_customer_filter:
        policies = skew_join(
            policies,
            customers.select("customer_id"),
            "customer_id",
            "left_semi",
            spread_by="policy_id",
        )
    if has_claim_filter:
        policies = policies.join(
            claims.select("policy_id").distinct(), "policy_id", "left_semi"
        )
    if has_policy_filter or has_claim_filter:
        customers = customers.join(
            policies.select("customer_id").distinct(), "customer_id", "left_semi"
        )
    if has_policy_filter or has_customer_filter:
        claims = join_on_policy_id(claims, policies.select("policy_id"), "left_semi")
    return tables.replace(
        customers=customers,
        policies=policies.select(tables.policies.columns),
        claims=claims.select(tables.claims.columns),
    )


def selection_totals(tables: Tables, selections: Mapping[str, Selection]) -> DataFrame:
    """Compute counts and totals of the `cross_filter` result for each named selection, scanning each table once.

    Claims are aggregated per policy and policies per customer, with one struct column per selection.
    Full outer joins preserve unmatched rows for selections that don't require a match.
    """
    indexed_selections = list(enumerate(selections.values()))
    per_policy = tables.claims.groupBy("policy_id").agg(
        *(_aggregate_selected_claims(i, sel) for i, sel in indexed_selections)
    )
    per_customer = (
        tables.policies.withColumn("is_policy", lit(True))
        .join(per_policy, "policy_id", "full")
        .groupBy("customer_id")
        .agg(*(_aggregate_selected_policies(i, sel) for i, sel in indexed_selections))
    )
    grand_totals = (
        tables.customers.withColumn("is_customer", lit(True))
        .join(per_customer, "customer_id", "full")
        .agg(
            array(
                *(
                    _aggregate_selection_totals(i, name, selections[name])
                    for i, name in enumerate(selections)
                )
            ).alias("rows")
        )
    )
    return grand_totals.select(inline("rows"))


def _to_predicate(condition: Column | str | None) -> Column:
    if condition is None:
        return lit(True)
    return expr(condition) if isinstance(condition, str) else condition


def _aggregate_selected_claims(index: int, selection: Selection) -> Column:
    predicate = _to_predicate(selection.claims)
    return struct(
        count_if(predicate).alias("claims"),
        total("claim_amount", predicate).alias("claimed"),
    ).alias(f"s{index}")


def _aggregate_selected_policies(index: int, selection: Selection) -> Column:
    policy_totals = col(f"s{index}")
    predicate = col("is_policy") & _to_predicate(selection.policies)
    include_policy = (
        predicate
        if selection.claims is None
        else predicate & (policy_totals.claims > 0)
    )
    include_claims = lit(True) if selection.policies is None else predicate
    return struct(
        count_if(include_policy).alias("policies"),
        total("premium_amount", include_policy).alias("premiums"),
        F.sum(when(include_claims, policy_totals.claims)).alias("claims"),
        total(policy_totals.claimed, include_claims).alias("claimed"),
    ).alias(f"s{index}")


def _aggregate_selection_totals(index: int, name: str, selection: Selection) -> Column:
    customer_totals = col(f"s{index}")
    predicate = col("is_customer") & _to_predicate(selection.customers)
    requires_policy = selection.policies is not None or selection.claims is not None
    include_customer = (
        predicate & (customer_totals.policies > 0) if requires_policy else predicate
    )
    include_totals = lit(True) if selection.customers is None else predicate
    return struct(
        lit(name).alias("selection"),
        count_if(include_customer).alias("customer_count"),
        zero_if_null(F.sum(when(include_totals, customer_totals.policies))).alias(
            "policy_count"
        ),
        zero_if_null(F.sum(when(include_totals, customer_totals.claims))).alias(
            "total_claims"
        ),
        total(customer_totals.premiums, include_totals).alias("total_premiums_eur"),
        total(customer_totals.claimed, include_totals).alias("total_claimed_eur"),
    )
