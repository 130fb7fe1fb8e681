"""Definitions of the three fraud rules, and rule-based claim scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, datediff, when

from claimlens.plans.links import join_on_policy_id
from claimlens.schema import DECIDED_STATUSES
from claimlens.sources.tables import Tables


@dataclass(frozen=True)
class Rule:
    """A predicate on the columns of `rule_inputs`, with its points and flag reason."""

    name: str
    fires: Column
    points: int
    reason: str

    def earned(self) -> Column:
        return when(self.fires, self.points).otherwise(0)


@dataclass(frozen=True)
class FraudRules:
    """Rule thresholds and points. With the defaults, a claim is flagged when any two rules fire."""

    coverage_pct: int = 70
    min_claims: int = 3
    early_days: int = 30
    high_amount_points: int = 40
    many_claims_points: int = 35
    early_claim_points: int = 25
    flag_above: int = 50

    def each(self) -> list[Rule]:
        """Return the rules in the order their reasons appear in `flag_reason`."""
        return [
            Rule(
                "high_amount",
                col("claim_amount") * 100 > col("coverage_amount") * self.coverage_pct,
                self.high_amount_points,
                f"Claim >{self.coverage_pct}% of coverage",
            ),
            Rule(
                "many_claims",
                col("claim_count") >= self.min_claims,
                self.many_claims_points,
                f"Policy has {self.min_claims}+ claims",
            ),
            Rule(
                "early_claim",
                datediff("claim_date", "start_date") < self.early_days,
                self.early_claim_points,
                f"Claim <{self.early_days} days after policy start",
            ),
        ]

    def score(self, claims: DataFrame) -> DataFrame:
        """Add a boolean column per rule, `risk_score`, and `flag_reason`, which is empty if no rule fired."""
        rules = self.each()
        return claims.withColumns(
            {
                **{rule.name: rule.fires for rule in rules},
                "risk_score": sum(rule.earned() for rule in rules).cast("decimal(5,2)"),
                "flag_reason": concat_ws(
                    "; ", *(when(rule.fires, rule.reason) for rule in rules)
                ),
            }
        )

    def flag(self, claims: DataFrame) -> DataFrame:
        """Score the claims and return those whose `risk_score` exceeds `flag_above`."""
        return self.score(claims).filter(col("risk_score") > self.flag_above)


DEFAULT_RULES = FraudRules()


def is_open() -> Column:
    """Return a predicate for claims awaiting a decision. Claims with a null status don't match."""
    return ~col("status").isin(*DECIDED_STATUSES)


def rule_inputs(tables: Tables, *policy_columns: str) -> DataFrame:
    """Return claims on known policies, with the policy's `coverage_amount`, `start_date` and `claim_count`.

    The count includes all of the policy's claims, regardless of date or status. It uses an aggregate
    rather than a window to avoid shuffling all of a fleet policy's claims to a single task.
    """
    claim_counts = tables.claims.groupBy("policy_id").agg(
        count("*").alias("claim_count")
    )
    policies = tables.policies.select(
        "policy_id", "coverage_amount", "start_date", *policy_columns
    )
    return join_on_policy_id(tables.claims, policies.join(claim_counts, "policy_id"))


def scoring_candidates(tables: Tables) -> DataFrame:
    """Return the open claims with the input columns required by the rules."""
    return rule_inputs(tables).filter(is_open())


def score_claims(tables: Tables, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Return each open claim's risk score and the rules that fired."""
    return rules.score(scoring_candidates(tables)).select(
        "claim_id",
        "claim_date",
        "policy_id",
        "claim_amount",
        "coverage_amount",
        "claim_count",
        *(rule.name for rule in rules.each()),
        "risk_score",
        "flag_reason",
    )
