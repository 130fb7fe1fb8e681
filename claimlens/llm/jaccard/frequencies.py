"""Compute shingle document frequencies and find the shingles that each document shares with others.

A token is a shingle's hash: a bucket number and a 32-bit fingerprint. Every shingle in the corpus produces a posting,
so postings are packed many to a row for the shuffle, at about five bytes each. Only shared tokens are shuffled back
to the document shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from claimlens.llm.jaccard.routing import Router, unpack
from claimlens.llm.jaccard.similarity import Similarity
from claimlens.llm.workers import limit_batch_bytes

Ids = TypeVar("Ids", Column, np.ndarray)

# A token's grade is ceil(log2(document frequency)). Hot tokens get this grade without being counted.
TOP_GRADE = 63
MAX_HOT_SHINGLES = 1 << 18

_MIN_SAMPLE_OCCURRENCES = 16
_PRIME, _MULTIPLIER = 2**31 - 1, 48271


def compute_shard(doc_id: Ids, n_shards: int) -> Ids:
    """Hash document ids to shards, with identical results in Spark and NumPy."""
    return (doc_id % _PRIME + _PRIME) * _MULTIPLIER % _PRIME % n_shards


def _hash_shingles(text: bytes, similarity: Similarity) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, similarity.shingles(text)), np.uint64
    ).view(np.int64)


def _find_hot_shingles(
    texts_df: DataFrame, similarity: Similarity, min_doc_freq: int
) -> np.ndarray:
    """Return the hashes of shingles estimated, from a sample, to occur in at least `min_doc_freq` documents.

    The selection does not affect which pairs match.
    """

    def emit_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            hashes = [
                _hash_shingles(text, similarity) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch({"hash": np.concatenate(hashes)})

    sample_df = texts_df.filter(
        pmod(xxhash64("doc_id"), lit(math.ceil(min_doc_freq / _MIN_SAMPLE_OCCURRENCES)))
        == 0
    )
    frequent_df = (
        sample_df.mapInArrow(emit_hashes, "hash bigint")
        .groupBy("hash")
        .count()
        .filter(col("count") >= _MIN_SAMPLE_OCCURRENCES)
    )
    return (
        frequent_df.orderBy(desc("count"), "hash")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()["hash"]
        .to_numpy()
    )


def find_shared_tokens(
    texts_df: DataFrame,
    similarity: Similarity,
    n_buckets: int,
    postings_per_task: int,
    fan_out: int,
) -> DataFrame:
    """Return shared tokens by document `shard`, as packed `ids`, `buckets`, `fingerprints` and `grades`.

    The shard count equals `n_buckets`. Hash collisions count as shared tokens, even within a document, so an
    unreported shingle is guaranteed to occur in no other document. Hot shingles use one extra, dedicated bucket,
    whose postings are salted by shard to avoid skewing a single task.
    """
    hot_hashes = texts_df.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(texts_df, similarity, max(postings_per_task // 8, 1))
    )
    bucket_router = Router(("ids", "fingerprints"), 2 * n_buckets, fan_out)
    shard_router = Router(
        ("ids", "buckets", "fingerprints", "grades"), n_buckets, fan_out
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            hashes_per_doc = [
                _hash_shingles(text, similarity) for text in batch["text"].to_pylist()
            ]
            ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, hashes_per_doc)))
            hashes = np.concatenate(hashes_per_doc)
            routes = np.where(
                np.isin(hashes, hot_hashes.value),
                n_buckets + compute_shard(ids, n_buckets),
                (hashes >> 32) % n_buckets,
            )
            yield bucket_router.send(routes, {"ids": ids, "fingerprints": hashes})

    def count_tokens(key: tuple[pa.Scalar, ...], packed: pa.Table) -> pa.Table:
        bucket = min(key[0].as_py(), n_buckets)
        ids = unpack(packed, "ids")
        fingerprints = unpack(packed, "fingerprints")
        if bucket == n_buckets:
            grades = np.full(len(ids), TOP_GRADE, np.uint8)
        else:
            _, token_indices, doc_freqs = np.unique(
                fingerprints, return_inverse=True, return_counts=True
            )
            grades = np.ceil(np.log2(doc_freqs)).astype(np.uint8)[token_indices]
        shared_indices = np.flatnonzero(grades)
        shared_postings = {
            "ids": ids[shared_indices],
            "buckets": np.full(len(shared_indices), bucket, np.uint32),
            "fingerprints": fingerprints[shared_indices],
            "grades": grades[shared_indices],
        }
        return pa.Table.from_batches(
            [
                shard_router.send(
                    compute_shard(shared_postings["ids"], n_buckets), shared_postings
                )
            ]
        )

    postings_df = bucket_router.deliver(
        texts_df.mapInArrow(emit_postings, bucket_router.schema)
    )
    shared_tokens_df = postings_df.groupBy("route").applyInArrow(
        count_tokens, shard_router.schema
    )
    return shard_router.deliver(shared_tokens_df).select(
        col("route").alias("shard"), *shard_router.fields
    )
