"""Unsupervised anomaly detection for claims within peer groups, requiring no rules or labels.

Each signal's score is the negative log of the fraction of peers that are at least as extreme, and a claim's
score is the sum over its signals (empirical-distribution outlier detection; Li et al., 2022). Tail probabilities
come from log-scale histograms, so they use exact counts, need no sort and assume no distribution.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    desc,
    floor,
    get,
    greatest,
    lit,
    ln,
    map_from_entries,
    sequence,
    struct,
    transform,
    when,
)

from claimlens.functions.numbers import log_scale, zero_if_null, percent, ratio
from claimlens.operators.joins import skew_join
from claimlens.operators.ordered import add_row_numbers
from claimlens.plans.links import join_on_policy_id, policies_with_holder
from claimlens.schema import CLAIMS
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables

# Values in adjacent histogram bins differ by about one eighth.
_BINS_PER_LOG_UNIT = 8


class Signal(NamedTuple):
    """A claim feature, its category (`aspect`), and whether high or low values are suspicious."""

    aspect: str
    value: Column
    high_is_suspect: bool


def _build_signals() -> dict[str, Signal]:
    term_days = greatest(datediff("end_date", "start_date") + 1, lit(365))
    return {
        "large_amount": Signal("amount", col("claim_amount"), True),
        "large_share_of_coverage": Signal(
            "amount", percent("claim_amount", "coverage_amount"), True
        ),
        "reported_late": Signal(
            "timing", datediff("claim_date", "incident_date"), True
        ),
        "early_in_term": Signal(
            "timing", datediff("incident_date", "start_date"), False
        ),
        "frequent_claims": Signal(
            "history", ratio(col("claim_count") * 365, term_days), True
        ),
        "new_customer": Signal(
            "history", datediff("claim_date", "customer_since"), False
        ),
    }


def claim_anomaly_scores(tables: Tables) -> DataFrame:
    """Compute each claim's anomaly score and rank, its amount, timing and history subscores, and its strongest signal.

    Peer groups are defined by policy type and claim type. A signal that can't be computed, e.g. for an
    unknown policy or customer, scores 0. Rank 1 is the most anomalous claim.
    """
    signals = _build_signals()
    output_cols = [
        *CLAIMS.key,
        "policy_id",
        "customer_id",
        "policy_type",
        "claim_type",
        "claim_amount",
    ]
    claim_counts = tables.claims.groupBy("policy_id").agg(
        count("*").alias("claim_count")
    )
    policies = policies_with_holder(
        tables, col("created_at").cast("date").alias("customer_since"), how="left"
    )

    def assign_bin(signal: Signal) -> Column:
        return floor(log_scale(signal.value) * _BINS_PER_LOG_UNIT).cast("int") * (
            1 if signal.high_is_suspect else -1
        )

    binned = materialize(
        join_on_policy_id(
            tables.claims,
            policies.drop("status").join(claim_counts, "policy_id"),
            "left",
        ).select(
            *output_cols,
            *(assign_bin(signal).alias(name) for name, signal in signals.items()),
        )
    ).withColumn("peers", struct("policy_type", "claim_type"))
    scored = skew_join(
        binned,
        materialize(_scores_by_bin(binned, list(signals))),
        "peers",
        spread_by="claim_id",
    ).select(*output_cols, *(_score(name).alias(name) for name in signals))

    subscores = {
        f"{aspect}_score": sum(
            col(name) for name, signal in signals.items() if signal.aspect == aspect
        )
        for aspect in dict.fromkeys(signal.aspect for signal in signals.values())
    }
    strongest = greatest(
        *(
            struct(col(name).alias("score"), lit(name).alias("signal"))
            for name in signals
        )
    )
    claim_scores = scored.withColumns(
        {
            **subscores,
            "anomaly_score": sum(subscores.values()),
            "strongest_signal": when(strongest.score > 0, strongest.signal),
        }
    ).drop(*signals)
    return add_row_numbers(
        claim_scores, [desc("anomaly_score"), *CLAIMS.key], "anomaly_rank"
    ).rows


def _score(signal_name: str) -> Column:
    lookup = col(f"{signal_name}_table")
    return zero_if_null(get(lookup.scores, col(signal_name) - lookup.first_bin))


def _scores_by_bin(binned: DataFrame, signal_names: list[str]) -> DataFrame:
    """Return one row per peer group with each signal's scores by bin. Log scaling yields at most a few hundred bins."""
    per_signal = Window.partitionBy("peers", "signal")
    tail_prob = ratio(
        F.sum("claims").over(per_signal.orderBy(desc("bin"))),
        F.sum("claims").over(per_signal),
    )

    def build_score_lookup(name: str) -> Column:
        entry = when(
            (col("signal") == name) & col("bin").isNotNull(), struct("bin", "score")
        )
        score_by_bin = map_from_entries(collect_list(entry))
        first_bin = F.min(entry.bin)
        last_bin = F.max(entry.bin)
        scores = transform(
            sequence(first_bin, last_bin), lambda bin_index: score_by_bin[bin_index]
        )
        return struct(first_bin.alias("first_bin"), scores.alias("scores")).alias(
            f"{name}_table"
        )

    return (
        binned.unpivot(["policy_type", "claim_type"], signal_names, "signal", "bin")
        .groupBy("policy_type", "claim_type", "signal", "bin")
        .agg(count("bin").alias("claims"))
        .withColumn("peers", struct("policy_type", "claim_type"))
        .withColumn("score", F.abs(ln(tail_prob)))
        .groupBy("peers")
        .agg(*(build_score_lookup(name) for name in signal_names))
    )
