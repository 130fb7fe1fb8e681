"""Entry points that run fraud scoring and evaluation on a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlens.defaults import HOLDOUT_START
from claimlens.plans.fraud import flags, mining, rules, tuning
from claimlens.plans.fraud.rules import DEFAULT_RULES, FraudRules
from claimlens.sources.warehouse import open_tables


def scoring_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open claims eligible for fraud scoring, with their policy's coverage and claim count."""
    candidates = rules.scoring_candidates(open_tables(spark, folder))
    return candidates.select(
        "claim_id",
        "claim_date",
        "policy_id",
        "claim_amount",
        "coverage_amount",
        "claim_count",
    )


def score_claims(
    spark: SparkSession, folder: str, fraud_rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Return each open claim's risk score and the rules that fired."""
    return rules.score_claims(open_tables(spark, folder), fraud_rules)


def rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest rule scores on all historical claims against investigators' verdicts."""
    return tuning.rule_backtest(open_tables(spark, folder))


def rule_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Count the open claims that alternative rule thresholds would flag."""
    return tuning.rule_what_if(open_tables(spark, folder))


def fraud_rule_mining(
    spark: SparkSession,
    folder: str,
    holdout_start: date = HOLDOUT_START,
    min_support_pct: float = 0.5,
) -> DataFrame:
    """Find condition sets that predict confirmed fraud better than their subsets, evaluated on holdout claims."""
    return mining.mine_rules(open_tables(spark, folder), holdout_start, min_support_pct)


def tier_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the risk tier transitions that running the fraud check would cause."""
    return tuning.tier_migration(open_tables(spark, folder))


def score_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall of the stored scores at every threshold."""
    return flags.score_threshold_sweep(open_tables(spark, folder))


def flag_reason_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confirmed fraud rate per flag reason."""
    return flags.flag_reason_outcomes(open_tables(spark, folder))


def reviewer_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return verdict and self-review counts per reviewing adjuster."""
    return flags.reviewer_outcomes(open_tables(spark, folder))


def flag_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find claims whose status is inconsistent with their flags."""
    return flags.flag_reconciliation(open_tables(spark, folder))
