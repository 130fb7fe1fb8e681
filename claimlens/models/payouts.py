"""Payout prediction for claims, conditional on approval."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
)

from claimlens.functions.numbers import ratio
from claimlens.operators.joins import skew_join
from claimlens.plans.links import claims_with_policy
from claimlens.schema import APPROVED, CLAIMS
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables


def fit_payout_shares(approved_claims: DataFrame) -> DataFrame:
    """Estimate the `share` of the claimed amount that is paid per `claim_type`, and overall under a null type.

    The estimate is the amount-weighted median, which minimises absolute error in euros, computed from a
    histogram with 0.1% bins. Payouts that reached the coverage limit are censored, so they are excluded.
    """
    claim_amount = col("claim_amount")
    paid_amount = col("approved_amount")
    share = F.round(
        least(greatest(ratio(paid_amount, claim_amount), lit(0)), lit(2)), 3
    )
    histogram = (
        approved_claims.filter(
            (claim_amount > 0) & (paid_amount < col("coverage_amount"))
        )
        .groupBy("claim_type", share.alias("share"))
        .agg(F.sum(claim_amount).alias("claimed"))
        .withColumn("claim_type", explode(array("claim_type", lit(None))))
    )
    type_window = Window.partitionBy("claim_type")
    reaches_median = F.sum("claimed").over(type_window.orderBy("share")) * 2 >= F.sum(
        "claimed"
    ).over(type_window)
    upper_half = histogram.withColumn("past_half", reaches_median).filter("past_half")
    return upper_half.groupBy("claim_type").agg(F.min("share").alias("share"))


def payout_model(tables: Tables, holdout_start: date) -> DataFrame:
    """Predict the payout of every claim on a known policy as its type's share of the amount, capped at the coverage.

    Shares are fitted on the approved claims filed before `holdout_start`; later ones form the test split.
    """
    is_settled = (col("status") == APPROVED) & col("approved_amount").isNotNull()
    is_before_holdout = col("claim_date") < holdout_start
    split = (
        when(is_settled & is_before_holdout, "train")
        .when(is_settled, "test")
        .otherwise("other")
    )
    claims = claims_with_policy(tables, "coverage_amount").withColumn(
        "data_split", split
    )

    shares = materialize(fit_payout_shares(claims.filter(col("data_split") == "train")))
    overall_share = shares.filter(col("claim_type").isNull()).select("share").scalar()
    uncapped_payout = col("claim_amount").cast("double") * coalesce(
        "share", overall_share, lit(1.0)
    )
    prediction = greatest(
        least(uncapped_payout, col("coverage_amount").cast("double")), lit(0.0)
    )
    return skew_join(
        claims, shares, "claim_type", "left", spread_by="claim_id", probe=tables.claims
    ).select(
        *CLAIMS.key,
        "data_split",
        "claim_amount",
        "approved_amount",
        prediction.alias("predicted_eur"),
    )
