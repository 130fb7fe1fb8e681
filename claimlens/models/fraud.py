"""Logistic regression models trained on fraud investigation outcomes."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    least,
    lit,
    map_from_arrays,
)

from claimlens.functions.numbers import log_scale, zero_if_null, ratio
from claimlens.operators.frames import labels
from claimlens.plans.fraud.rules import DEFAULT_RULES, FraudRules, rule_inputs
from claimlens.plans.links import verdicts
from claimlens.schema import CLAIM_TYPES, CLAIMS, POLICY_TYPES
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables

_NEWTON_STEPS = 100

# Classifier inputs. Status, payout, resolution and flags depend on the verdict, so they would cause target leakage.
_INPUT_COLUMNS = (
    "incident_date",
    "claim_amount",
    "claim_type",
    "policy_type",
    "coverage_amount",
    "start_date",
    "claim_count",
)


@dataclass(frozen=True)
class FraudModel:
    """A fitted logistic regression, with one weight per feature in `claim_features`."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        features = claim_features()
        log_odds = sum(
            (features[name] * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


def claim_features() -> dict[str, Column]:
    """Build the classifier's feature expressions, cast to double, from the claim date and input columns."""
    coverage_ratio = zero_if_null(ratio("claim_amount", "coverage_amount"))
    features = {
        **{rule.name: rule.fires for rule in DEFAULT_RULES.each()},
        "amount": log_scale("claim_amount"),
        "claimed_share": least(greatest(coverage_ratio, lit(0)), lit(1)),
        "over_half_of_coverage": coverage_ratio > 0.5,
        "reporting_delay": log_scale(datediff("claim_date", "incident_date")),
        "policy_age": log_scale(datediff("claim_date", "start_date")),
        "few_claims": 1 / col("claim_count"),
        **{f"{name} claim": col("claim_type") == name for name in CLAIM_TYPES},
        **{f"{name} policy": col("policy_type") == name for name in POLICY_TYPES},
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def fit_fraud_model(labelled_df: DataFrame) -> FraudModel:
    """Fit on claims with a binary `label`, falling back to the smoothed base rate if either class is missing."""
    features = claim_features()
    train_df = labelled_df.select(
        "label", array_to_vector(array(*features.values())).alias("features")
    )
    positives, negatives = train_df.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    if not (positives and negatives):
        return FraudModel(math.log((positives + 1) / (negatives + 1)), {})
    # Regularisation acts as a fixed prior on the weights, so it weakens as the training set grows.
    estimator = LogisticRegression(
        regParam=10 / (positives + negatives), maxIter=50, tol=1e-4
    )
    model = estimator.fit(train_df)
    return FraudModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def fraud_classifier(tables: Tables, holdout_start: date) -> DataFrame:
    """Predict fraud probability for every claim on a known policy, training on those filed before `holdout_start`."""
    claims = materialize(
        rule_inputs(tables, "policy_type")
        .join(verdicts(tables.fraud_flags), "claim_id", "left")
        .select(
            *CLAIMS.key,
            *_INPUT_COLUMNS,
            "label",
            (col("claim_date") >= holdout_start).alias("held_out"),
        )
    )
    model = fit_fraud_model(claims.filter(col("label").isNotNull() & ~col("held_out")))
    return claims.select(
        *CLAIMS.key, "label", "held_out", model.probability().alias("fraud_probability")
    )


def rule_weight_fit(tables: Tables, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Estimate odds ratios for each rule and the intercept by ridge logistic regression on all labelled claims.

    Three binary rules give eight combinations, whose label counts are sufficient statistics for the fit.
    A single aggregation therefore replaces the repeated passes of an iterative estimator.
    """
    terms = {"intercept": lit(True), **{rule.name: rule.fires for rule in rules.each()}}
    counts_df = (
        rule_inputs(tables)
        .join(verdicts(tables.fraud_flags), "claim_id")
        .groupBy(*(term.alias(name) for name, term in terms.items()))
        .agg(count("*"), F.sum("label"))
    )
    contingency = np.array(counts_df.collect(), dtype=float).reshape(-1, len(terms) + 2)
    design = contingency[:, :-2]
    claim_counts = contingency[:, -2]
    fraud_counts = contingency[:, -1]

    def lookup_by_term(values: np.ndarray) -> Column:
        return map_from_arrays(lit(list(terms)), lit(values.tolist()))[col("term")]

    return labels(counts_df.sparkSession, "term", list(terms)).withColumns(
        {
            "labelled_claims": lookup_by_term(claim_counts @ design).cast("bigint"),
            "odds_ratio": lookup_by_term(
                np.exp(_fit_ridge_logistic(design, claim_counts, fraud_counts))
            ),
        }
    )


def _fit_ridge_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Minimise total log loss plus half the squared coefficients, using Newton steps clipped to unit L1 norm."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (trials * probabilities - successes) + coefficients
        hessian = (
            design.T * (trials * probabilities * (1 - probabilities))
        ) @ design + np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).sum())
        if np.abs(step).max() < 1e-13:
            break
    return coefficients
