"""Mine new fraud rules from investigators' verdicts.

A claim meets at most nine conditions. Claims are first aggregated by the set of conditions they meet, which is the only
step that scales with claim volume. The counts for every candidate rule are then derived from that small aggregate.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_get,
    bool_and,
    col,
    concat,
    count_if,
    datediff,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from claimlens.functions.numbers import percent
from claimlens.operators.joins import skew_join
from claimlens.plans.fraud.rules import DEFAULT_RULES
from claimlens.plans.links import verdicts
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables

LARGE_AMOUNT_PCT = 20
LATE_REPORT_DAYS = 7
QUICK_REPEAT_DAYS = 60

_FILING_KEYS = ["policy_id", "claim_date", "claim_type"]
_COUNT_COLUMNS = ("matched", "confirmed", "held_out_matched", "held_out_confirmed")


def _build_filing_history(tables: Tables) -> DataFrame:
    """Return each known policy's terms and claim history, per claim date and claim type.

    Pre-aggregating bounds window partition size by the number of dates and types, even for skewed fleet policies.
    """
    policy_window = Window.partitionBy("policy_id")
    prior_days_window = policy_window.orderBy(unix_date("claim_date")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    history_columns = {
        "claim_count": F.sum("count").over(policy_window),
        "previous_day": F.max("claim_date").over(prior_days_window),
        "first_of_type": F.min("claim_date").over(
            Window.partitionBy("policy_id", "claim_type")
        ),
    }
    policy_terms = tables.policies.select(
        "policy_id", "policy_type", "coverage_amount", "start_date"
    )
    return (
        tables.claims.groupBy(_FILING_KEYS)
        .count()
        .withColumns(history_columns)
        .join(policy_terms, "policy_id")
    )


def _conditions_met() -> Column:
    """Return a sorted array of the names of the conditions that a claim meets."""
    predicates = {
        **{rule.name: rule.fires for rule in DEFAULT_RULES.each()},
        "large_amount": col("claim_amount") * 100
        > col("coverage_amount") * LARGE_AMOUNT_PCT,
        "late_report": datediff("claim_date", "incident_date") > LATE_REPORT_DAYS,
        "quick_repeat": datediff("claim_date", "previous_day") <= QUICK_REPEAT_DAYS,
        "repeat_type": col("first_of_type") < col("claim_date"),
    }
    types = (concat(lit(f"{name}="), name) for name in ("policy_type", "claim_type"))
    return sort_array(
        array_compact(
            array(*types, *(when(expr, name) for name, expr in predicates.items()))
        )
    )


def _power_set(items: Column) -> Column:
    """Return all subsets of a small array, including the empty and full sets, preserving element order."""
    masks = sequence(lit(0), F.pow(2, size(items)).cast("int") - 1)
    return transform(
        masks, lambda mask: F.filter(items, lambda _, index: bit_get(mask, index) == 1)
    )


def count_rule_matches(tables: Tables, holdout_start: date) -> DataFrame:
    """Count the labelled and confirmed claims matching each set of `conditions`, split into training and holdout."""
    labelled = tables.claims.join(verdicts(tables.fraud_flags), "claim_id")
    is_holdout = col("claim_date") >= holdout_start
    is_fraud = col("label") == 1
    predicates = (
        ~is_holdout,
        ~is_holdout & is_fraud,
        is_holdout,
        is_holdout & is_fraud,
    )
    return (
        skew_join(
            labelled,
            _build_filing_history(tables),
            _FILING_KEYS,
            spread_by="claim_id",
            probe=tables.claims,
        )
        .groupBy(_conditions_met().alias("met"))
        .agg(
            *(
                count_if(predicate).alias(name)
                for name, predicate in zip(_COUNT_COLUMNS, predicates)
            )
        )
        .withColumn("conditions", explode(_power_set(col("met"))))
        .groupBy("conditions")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )


def mine_rules(
    tables: Tables, holdout_start: date, min_support_pct: float = 0.5
) -> DataFrame:
    """Find rules that meet the minimum support and have higher precision than every proper subset of their conditions.

    Rules are selected using only claims filed before `holdout_start`, so the holdout counts show whether a rule
    generalizes.
    """
    rule_counts = materialize(count_rule_matches(tables, holdout_start))
    support_threshold = rule_counts.agg(F.max("matched")).scalar() * lit(
        Decimal(str(min_support_pct))
    )
    frequent_rules = rule_counts.filter(
        (col("matched") > 0) & (col("matched") * 100 >= support_threshold)
    )

    subsets = frequent_rules.select(
        col("conditions").alias("part"), struct("matched", "confirmed").alias("rival")
    )
    rule_pairs = frequent_rules.withColumn(
        "part", explode(_power_set(col("conditions")))
    ).join(subsets, "part")
    rule_hits, subset_hits = (
        col(name).cast("decimal(18,0)") for name in ("confirmed", "rival.confirmed")
    )
    return (
        rule_pairs.filter(col("part") != col("conditions"))
        .groupBy("conditions", *_COUNT_COLUMNS)
        .agg(
            bool_and(
                rule_hits * col("rival.matched") > subset_hits * col("matched")
            ).alias("improves")
        )
        .filter("improves")
        .select(
            array_join("conditions", "; ").alias("rule"),
            *_COUNT_COLUMNS[:2],
            percent("confirmed", "matched").alias("precision_pct"),
            *_COUNT_COLUMNS[2:],
        )
    )
