"""Entry points for running the ML models on a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlens.defaults import FORECAST_ORIGIN, HOLDOUT_START
from claimlens.models import anomalies, forecast, fraud, payouts, segments
from claimlens.sources.warehouse import open_tables


def fraud_classifier(
    spark: SparkSession, folder: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict each claim's fraud probability with a model trained on investigation outcomes."""
    return fraud.fraud_classifier(open_tables(spark, folder), holdout_start)


def rule_weight_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each fraud rule's odds ratio, to validate the points assigned to it."""
    return fraud.rule_weight_fit(open_tables(spark, folder))


def payout_model(
    spark: SparkSession, folder: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict each claim's payout if approved."""
    return payouts.payout_model(open_tables(spark, folder), holdout_start)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster policyholders into four behavioural segments."""
    return segments.customer_segments(open_tables(spark, folder))


def monthly_claim_forecast(
    spark: SparkSession, folder: str, origin: date = FORECAST_ORIGIN
) -> DataFrame:
    """Forecast six months of claim counts per policy type and claim type."""
    return forecast.monthly_claim_forecast(open_tables(spark, folder), origin)


def claim_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank claims by how anomalous their amount, timing and history are within their peer group."""
    return anomalies.claim_anomaly_scores(open_tables(spark, folder))
