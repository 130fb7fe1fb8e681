"""Fraud rule tuning: backtesting, what-if analysis of thresholds and customer risk tier migration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    when,
)

from claimlens.functions.bands import risk_tier
from claimlens.functions.numbers import zero_if_null, percent, total
from claimlens.operators.frames import union_all
from claimlens.plans.fraud.rules import (
    DEFAULT_RULES,
    FraudRules,
    rule_inputs,
    scoring_candidates,
)
from claimlens.plans.links import verdicts
from claimlens.plans.views.customers import max_scores_per_customer
from claimlens.sources.tables import Tables


def rule_backtest(tables: Tables, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Count verdicts per rule score for claims of any status, with precision and recall at or above each score."""
    label = col("label")
    counts_by_score = (
        rules.score(rule_inputs(tables))
        .join(verdicts(tables.fraud_flags), "claim_id", "left")
        .groupBy("risk_score")
        .agg(
            count_if(label == 1).alias("confirmed"),
            count_if(label == 0).alias("cleared"),
            count_if(label.isNull()).alias("unjudged"),
        )
    )
    # An unpartitioned window is safe: three rules produce at most eight distinct scores.
    cumulative_window = Window.orderBy(desc("risk_score"))
    true_positives = F.sum("confirmed").over(cumulative_window)
    return counts_by_score.withColumns(
        {
            "precision_pct": percent(
                true_positives,
                true_positives + F.sum("cleared").over(cumulative_window),
            ),
            "recall_pct": percent(
                true_positives, F.sum("confirmed").over(Window.partitionBy())
            ),
        }
    )


def rule_what_if(
    tables: Tables,
    coverage_pct: Sequence[int] = (50, 60, 70, 80),
    min_claims: Sequence[int] = (2, 3, 4),
    early_days: Sequence[int] = (30, 60, 90),
    baseline: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the open claims flagged by each threshold combination, and those added or dropped versus `baseline`.

    Claims are pre-aggregated into a few profiles by the thresholds they meet. Only these profiles are
    evaluated against each combination, so additional combinations add very little cost.
    """
    # The key order must match the rule order in `FraudRules.each`.
    grid = {
        "coverage_pct": coverage_pct,
        "min_claims": min_claims,
        "early_days": early_days,
    }
    points_by_param = {
        name: array(
            *(
                replace(baseline, **{name: value}).each()[index].earned()
                for value in values
            )
        )
        for index, (name, values) in enumerate(grid.items())
    }
    # A placeholder row ensures every combination appears in the output, even when there are no open claims.
    placeholder_row = tables.claims.sparkSession.range(1, numPartitions=1).select()
    profiles = (
        baseline.score(union_all([scoring_candidates(tables), placeholder_row]))
        .groupBy(
            "risk_score",
            *(
                points.alias(f"{name}_profile")
                for name, points in points_by_param.items()
            ),
        )
        .agg(count("claim_id").alias("claims"), total("claim_amount").alias("claimed"))
    )
    for name, values in grid.items():
        threshold_points = arrays_zip(
            lit(list(values)).cast("array<bigint>"), f"{name}_profile"
        )
        profiles = profiles.select(
            "*", inline(threshold_points).alias(name, f"{name}_points")
        )
    is_flagged = sum(col(f"{name}_points") for name in grid) > baseline.flag_above
    is_baseline_flagged = col("risk_score") > baseline.flag_above

    def count_claims(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("claims"))))

    return profiles.groupBy(*grid).agg(
        count_claims(is_flagged).alias("flagged"),
        zero_if_null(total("claimed", where=is_flagged)).alias("flagged_eur"),
        count_claims(is_flagged & ~is_baseline_flagged).alias("added"),
        count_claims(is_baseline_flagged & ~is_flagged).alias("dropped"),
    )


def tier_migration(tables: Tables, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Count customers by current risk tier and the tier they would have if the fraud check ran now."""
    stored_scores = tables.fraud_flags.select(
        "claim_id", "risk_score", col("risk_score").alias("stored_score")
    )
    pending_scores = rules.flag(scoring_candidates(tables)).select(
        "claim_id", "risk_score"
    )
    scores = (
        union_all([stored_scores, pending_scores])
        .groupBy("claim_id")
        .agg(
            F.max("stored_score").alias("old_score"),
            F.max("risk_score").alias("new_score"),
        )
    )
    return (
        max_scores_per_customer(tables, scores)
        .groupBy(
            risk_tier("old_score").alias("old_tier"),
            risk_tier("new_score").alias("new_tier"),
        )
        .agg(count("*").alias("customer_count"))
    )
