"""Bootstrap context patterns from known identifiers to detect new ones (after Agichtein and Gravano, 2000)."""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from claimlens.llm.pii.patterns import with_background_counts
from claimlens.operators.joins import skew_join
from claimlens.sources.scratch import materialize


class BootstrapResult(NamedTuple):
    """The trusted `pattern`s and the accepted `instance`s, seeds included, each with its `confidence`."""

    patterns: DataFrame
    instances: DataFrame


@dataclass(frozen=True)
class Bootstrap:
    """Iteratively scores the bipartite graph of patterns and the distinct instances they match.

    A pattern's confidence is the mean confidence of its instances, counting unaccepted instances and `prior`
    pseudo-instances as 0, so neither a few chance seed matches nor many copies of one seed make it trusted. The mean
    is scaled by specificity, the fraction of the pattern's corpus occurrences that contain an instance rather than an
    ordinary word, so a generic pattern such as `the _` scores near 0.

    An instance takes the confidence of its best trusted pattern, and a seed has confidence 1. Confidence therefore
    decays with each step from the seeds, which prevents semantic drift. Iteration stops when no new instance is
    accepted, or after `max_iterations` if set.
    """

    min_confidence: float = 0.6
    prior: float = 2.0
    max_iterations: int | None = None

    def __post_init__(self) -> None:
        if self.max_iterations is not None and self.max_iterations < 1:
            raise ValueError("Bootstrapping takes at least one iteration.")

    def graph(self, occurrences: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the distinct (`pattern`, `instance`) edges, each with its pattern's `specificity` in `texts`.

        Patterns that wouldn't be trusted even if all their instances were seeds are pruned.
        """
        edges = materialize(occurrences.groupBy("pattern", "instance").count())
        max_confidence = (count("*") / (count("*") + self.prior)).alias("at_best")
        patterns = edges.groupBy("pattern").agg(
            max_confidence, F.sum("count").alias("mentions")
        )
        counts = with_background_counts(
            materialize(patterns.filter(col("at_best") >= self.min_confidence)), texts
        )
        specificity = col("mentions") / (col("mentions") + col("ordinary_uses"))
        candidate_patterns = counts.filter(
            col("at_best") * specificity >= self.min_confidence
        )
        candidate_patterns = materialize(
            candidate_patterns.select("pattern", specificity.alias("specificity"))
        )
        return materialize(
            skew_join(
                edges.drop("count"), candidate_patterns, "pattern", spread_by="instance"
            )
        )

    def learn(self, edges: DataFrame, seeds: DataFrame) -> BootstrapResult:
        """Alternately score patterns and instances over the materialized `graph` edges, from `seeds` (`instance`)."""
        accepted = seeds = materialize(
            seeds.select("instance", lit(1.0).alias("confidence")).distinct()
        )
        num_accepted = accepted.count()
        # Sum as decimals so the confidence doesn't depend on row order.
        confidence_sum = F.sum(col("confidence").cast("decimal(10,9)")).cast("double")
        for iteration in itertools.count(1):
            trusted_patterns = materialize(
                skew_join(edges, accepted, "instance", "left", spread_by="pattern")
                .groupBy("pattern")
                .agg(
                    (
                        confidence_sum
                        / (count("*") + self.prior)
                        * F.max("specificity")
                    ).alias("confidence")
                )
                .filter(col("confidence") >= self.min_confidence)
            )
            extracted = skew_join(
                edges, trusted_patterns, "pattern", spread_by="instance"
            ).select(seeds.columns)
            accepted = materialize(
                extracted.unionByName(seeds)
                .groupBy("instance")
                .agg(F.max("confidence").alias("confidence"))
            )
            num_accepted, prev_num_accepted = accepted.count(), num_accepted
            if num_accepted == prev_num_accepted or iteration == self.max_iterations:
                return BootstrapResult(trusted_patterns, accepted)
