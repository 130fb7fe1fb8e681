"""Fraud risk propagation over the bipartite graph of customers and the adjusters who handle their claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from claimlens.functions.numbers import zero_if_null
from claimlens.operators.joins import skew_join
from claimlens.operators.skew import fits_broadcast
from claimlens.plans.links import claims_with_policy, verdicts
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables


def _weighted_mean(score: Column) -> Column:
    return F.sum(score * col("weight")) / F.sum("weight")


def _links(tables: Tables) -> DataFrame:
    """Build one edge per customer and known adjuster, with the claim count (`weight`) and the customer's `prior`."""
    assigned_claims = skew_join(
        tables.claims,
        tables.adjusters.select("adjuster_id"),
        "adjuster_id",
        "left_semi",
        spread_by="claim_id",
    )
    return (
        claims_with_policy(tables.replace(claims=assigned_claims), "customer_id")
        .join(verdicts(tables.fraud_flags), "claim_id", "left")
        .groupBy("customer_id", "adjuster_id")
        .agg(count("*").alias("weight"), zero_if_null(F.max("label")).alias("prior"))
        .withColumn("prior", F.max("prior").over(Window.partitionBy("customer_id")))
    )


def risk_propagation(tables: Tables, steps: int = 10) -> DataFrame:
    """Compute customer and adjuster risk scores after `steps` propagation steps.

    Each step sets every node's score to half its prior plus half its neighbours' mean score, weighted by
    claim count. A customer's prior is 1 if any of their claims is confirmed fraud; all other priors are 0.

    The graph is bipartite, so adjuster scores can be derived from the adjuster scores two steps earlier.
    The loop therefore tracks only adjuster scores, for two consecutive steps, and each pass over the edges
    advances two steps. A customer's window partition has at most one row per adjuster.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    edges = materialize(_links(tables))
    partitioned_edges = edges.filter(col("adjuster_id").isNotNull()).repartition(
        "customer_id"
    )
    can_broadcast_adjusters = fits_broadcast(tables.adjusters)

    def join_scores_to_edges(adjuster_scores: DataFrame) -> DataFrame:
        if can_broadcast_adjusters:
            # Broadcast the scores so that every pass reuses the same shuffle of the edges.
            return partitioned_edges.join(broadcast(adjuster_scores), "adjuster_id")
        return skew_join(
            edges, materialize(adjuster_scores), "adjuster_id", spread_by="customer_id"
        )

    # At steps 0, 1 and 2, an adjuster's score is 0, 0.5 and 0.25 times their customers' mean prior.
    prior = col("prior")
    customer_window = Window.partitionBy("customer_id")
    prev_factor, latest_factor = (0.0, 0.5) if steps % 2 else (0.5, 0.25)
    adjuster_scores = edges.groupBy("adjuster_id").agg(
        (_weighted_mean(prior) * prev_factor).alias("before"),
        (_weighted_mean(prior) * latest_factor).alias("latest"),
    )
    for _ in range((steps - 1) // 2):
        total_weight = F.sum("weight").over(customer_window)
        customer_score_exprs = {
            name: (
                prior
                + F.sum(col(name) * col("weight")).over(customer_window) / total_weight
            )
            / 2
            for name in ("before", "latest")
        }
        adjuster_scores = (
            join_scores_to_edges(adjuster_scores)
            .withColumns(customer_score_exprs)
            .groupBy("adjuster_id")
            .agg(
                *(
                    (_weighted_mean(col(name)) / 2).alias(name)
                    for name in customer_score_exprs
                )
            )
        )

    adjuster_scores = materialize(adjuster_scores)
    customer_scores = (
        join_scores_to_edges(adjuster_scores)
        .groupBy(
            lit("customer").alias("node_type"),
            col("customer_id").alias("node_id"),
            prior,
        )
        .agg(((prior + _weighted_mean(col("before"))) / 2).alias("score"))
    )
    return customer_scores.union(
        adjuster_scores.select(lit("adjuster"), "adjuster_id", lit(0), "latest")
    )
