"""Weighted sampling without replacement via Gumbel top-k: add Gumbel noise to the log weights and keep the highest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    conv,
    floor,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from claimlens.llm.frames import filter_by_ids, deduplicate_by_id
from claimlens.llm.resampling.radix import rank_by_radix_sort
from claimlens.llm.resampling.weights import STEPS_PER_NAT, Features, importance_weights
from claimlens.operators.frames import union_all
from claimlens.sources.scratch import materialize


@dataclass(frozen=True)
class Draw:
    """Settings to sample `percent` (rounded down) of the documents with at least `min_words`, reproducibly by `seed`."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("Expected a share of 0 to 100 percent.")

    def noise(self, doc_id: Column) -> Column:
        """Return Gumbel noise in the units of the weights, from the first 32 bits of a hash of the seed and the id."""
        digest = sha2(concat(lit(f"{self.seed}:"), doc_id.cast("string")), 256)
        uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
        return floor(-STEPS_PER_NAT * ln(-ln(uniform)))


def rank_draws(weighted: DataFrame, sampling: Draw = Draw()) -> DataFrame:
    """Return each row's `doc_id`, `importance_weights` columns, noisy `score` and 1-based `rank` (null if not sampled).

    Ties are broken by the smaller id. Rows with a null id have no score and are never sampled. Rows with the same id
    get the same noise but are ranked separately. Extra columns are ignored, and empty input returns no rows.
    """
    score = (col("weight") + sampling.noise(col("doc_id"))).alias("score")
    scored = materialize(
        weighted.select("doc_id", "n_words", "n_features", "weight", score)
    )
    is_eligible = (col("n_words") >= sampling.min_words) & col("score").isNotNull()
    ranked, n_eligible = rank_by_radix_sort(
        scored.filter(is_eligible), [bitwise_not("score"), col("doc_id")]
    )
    sample_ranks = ranked.withColumn(
        "rank", when(col("rank") <= n_eligible * sampling.percent // 100, col("rank"))
    )
    return union_all([sample_ranks, scored.filter(~is_eligible)])


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: Features = Features(),
    sampling: Draw = Draw(),
) -> DataFrame:
    """Return the sampled documents with all their columns.

    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest text.
    """
    docs = deduplicate_by_id(docs, "doc_id", prefer="text")
    ranked = rank_draws(
        importance_weights(docs.select("doc_id", "text"), target, features), sampling
    )
    return filter_by_ids(
        docs, materialize(ranked.dropna(subset="rank").select("doc_id")), "left_semi"
    )
