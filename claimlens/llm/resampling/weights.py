"""Importance weights: the log-likelihood ratio of a document's hashed n-grams under the target versus the corpus.

Texts are scanned twice, once to count and once to score, and are never shuffled. Only one count per bucket is
collected to the driver, regardless of corpus size.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from claimlens.llm.frames import with_struct_fields
from claimlens.llm.words import tokenize_words
from claimlens.llm.workers import limit_batch_bytes
from claimlens.sources.shipping import ship_library

# Logarithms are stored as fixed-point integers (thousandths), so sums don't depend on summation order.
STEPS_PER_NAT = 1000
# Caps the broadcast array of log ratios at 32 MB.
MAX_BUCKETS = 1 << 22

_MEASURES = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class Features:
    """Hashed n-gram features: n-grams of 1 to `longest` words, joined by spaces and hashed by CRC-32 into `buckets`."""

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Expected runs of one word or more and 1 to {MAX_BUCKETS} buckets."
            )

    def of(self, words: list[bytes]) -> np.ndarray:
        """Return the bucket index of each n-gram, including duplicates."""
        ngrams = (
            zip(*(words[start:] for start in range(n)))
            for n in range(2, self.longest + 1)
        )
        features = itertools.chain(
            words, map(b" ".join, itertools.chain.from_iterable(ngrams))
        )
        return np.fromiter(map(zlib.crc32, features), np.int64) % self.buckets


def count_features_per_bucket(texts: DataFrame, features: Features) -> np.ndarray:
    """Count the features of the `text` column in each hash bucket."""

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in limit_batch_bytes(batches):
            buckets = np.concatenate(
                [
                    features.of(tokenize_words(text))
                    for text in batch["text"].to_pylist()
                ]
            )
            counts += np.bincount(buckets, minlength=features.buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    ship_library(texts.sparkSession)
    partial_counts = texts.select(col("text").cast("binary")).mapInArrow(
        count_partition_features, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-corpus log probability ratio, with add-one smoothing, floored to fixed point."""
    ratios = (
        (target_counts + 1.0)
        * (corpus_counts + 1).sum()
        / ((corpus_counts + 1.0) * (target_counts + 1).sum())
    )
    return np.floor(STEPS_PER_NAT * np.log(ratios)).astype(np.int64)


def importance_weights(
    docs: DataFrame, target: DataFrame, features: Features = Features()
) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`, the floored mean log ratio of the features. Both inputs need `text`.

    A text that is null or has no words gets no features and weight 0. Duplicate rows are all counted. An empty target
    is treated as a uniform distribution over the buckets, and an empty corpus returns no rows. Existing columns with
    the same names are overwritten.
    """
    log_ratios = compute_bucket_log_ratios(
        count_features_per_bucket(docs, features),
        count_features_per_bucket(target, features),
    )
    broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def score_text(text: bytes | None) -> tuple[int, int, int]:
        words = tokenize_words(text)
        feature_log_ratios = broadcast_log_ratios.value[features.of(words)]
        return (
            len(words),
            len(feature_log_ratios),
            int(feature_log_ratios.sum()) // max(len(feature_log_ratios), 1),
        )

    @arrow_udf(", ".join(f"{name} bigint" for name in _MEASURES))
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in limit_batch_bytes(batches):
            yield pa.array(
                map(score_text, texts.to_pylist()),
                pa.struct(dict.fromkeys(_MEASURES, pa.int64())),
            )

    return with_struct_fields(docs, score_batches(col("text").cast("binary")))
