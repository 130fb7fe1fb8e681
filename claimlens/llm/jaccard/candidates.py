"""Find candidate documents for the similarity join without enumerating pairs.

1. Collapse exact duplicates to one representative.
2. Compute shingle frequencies over all documents and build prefix signatures for the representatives.
3. For each signature, pick one of its documents as the hub. Documents with the same hub form a neighbourhood, which
   contains every pair that shares a signature assigned to that hub.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    pmod,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from claimlens.llm.columns import empty_if_null
from claimlens.llm.frames import MAX_BROADCAST_IDS, filter_by_ids
from claimlens.llm.jaccard.frequencies import find_shared_tokens
from claimlens.llm.jaccard.signatures import signatures
from claimlens.llm.jaccard.similarity import Similarity
from claimlens.llm.sessions import SMALL_BATCH_SETTINGS, with_session_settings
from claimlens.llm.workers import limit_batch_bytes
from claimlens.operators.joins import skew_join
from claimlens.sources.scratch import materialize
from claimlens.sources.shipping import ship_library

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Limits:
    """Limits on how much data a task holds in memory. They do not affect results."""

    postings_per_task: int = 1 << 20
    documents_per_block: int = 512
    shingles_per_block: int = 1 << 18
    broadcast_ids: int = MAX_BROADCAST_IDS
    fan_out: int = 4096

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("A batch must be split at least two ways.")

    def blocks(self) -> Column:
        """Return an aggregate expression for the number of blocks a group of documents needs."""
        fractional_blocks = greatest(
            count("*") / self.documents_per_block,
            F.sum("n_shingles") / self.shingles_per_block,
        )
        return ceil(fractional_blocks)


class Candidates(NamedTuple):
    """Inputs to verification, bound to the join's isolated session. Results are returned in the caller's session.

    profiles    `doc_id`, `n_shingles` and text `digest` of every document
    originals   the same for the lowest id of each text with words, plus its `copies` count (including itself)
    members     the originals in each `hub`'s neighbourhood, with their `signatures` for that hub and maximum `reach`
    texts       `doc_id` and `text` of each member
    large       hubs whose neighbourhoods span multiple `blocks`, with the `centre`: the member with the largest
                `reach - n_shingles`
    """

    profiles: DataFrame
    originals: DataFrame
    members: DataFrame
    texts: DataFrame
    large: DataFrame


def _with_isolated_session(docs_df: DataFrame) -> DataFrame:
    """Bind `docs_df` to a session with small batches and eager shuffle file cleanup.

    Every step is materialized, so Spark can delete its shuffle files without waiting for garbage collection.
    """
    return with_session_settings(
        docs_df, {**SMALL_BATCH_SETTINGS, _SHUFFLE_CLEANUP: "true"}
    )


def _build_profiles(texts_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the text `digest` and `n_shingles` for each `doc_id`."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            shingle_counts = [
                len(similarity.shingles(text)) for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "n_shingles", pa.array(shingle_counts, pa.int64())
            )

    hashed_df = texts_df.withColumn("digest", unhex(sha2("text", 256)))
    return hashed_df.mapInArrow(
        count_shingles, "doc_id bigint, digest binary, n_shingles bigint"
    )


def can_be_smaller_in_pair() -> Column:
    """Return a predicate for whether a document can be the smaller side of a similar pair.

    Two documents that both fail it, such as filled-in copies of one template, never match.
    """
    return col("reach") >= col("n_shingles")


def _build_neighbourhoods(signatures_df: DataFrame) -> DataFrame:
    """Return one row per `hub` and member: `doc_id`, `n_shingles`, its `signatures` for that hub and their max `reach`.

    A signature's hub is its document with the most signatures, so in a near-duplicate cluster most signatures share
    a hub. A signature must occur in at least two documents, and is retained only for those whose `reach` covers its
    smallest document that satisfies `can_be_smaller_in_pair`.
    """
    zipped = arrays_zip(col("signatures").alias("key"), col("reaches").alias("reach"))
    postings_df = signatures_df.select(
        "doc_id", "n_shingles", size("signatures").alias("n_signatures"), inline(zipped)
    )
    hubs_df = (
        postings_df.groupBy("key")
        .agg(
            F.max(struct("n_signatures", "doc_id"))["doc_id"].alias("hub"),
            when(
                count("*") > 1, F.min(when(can_be_smaller_in_pair(), col("n_shingles")))
            ).alias("smallest"),
        )
        .dropna()
    )
    joined_df = skew_join(
        postings_df.drop("n_signatures"), hubs_df, "key", spread_by="doc_id"
    )
    return (
        joined_df.filter(col("reach") >= col("smallest"))
        .groupBy("hub", "doc_id", "n_shingles")
        .agg(collect_list("key").alias("signatures"), F.max("reach").alias("reach"))
    )


def assign_block(n_blocks: Column | int, seed: int) -> Column:
    """Hash each member to a block of its neighbourhood. The assignment is deterministic across task retries."""
    return pmod(xxhash64("hub", "doc_id", lit(seed)), n_blocks)


def find_candidates(
    docs_df: DataFrame, similarity: Similarity, limits: Limits
) -> Candidates:
    """Find the join candidates in `docs_df`, which must have one row per `doc_id` and a `text` column."""
    docs_df = _with_isolated_session(docs_df)
    spark = docs_df.sparkSession
    ship_library(spark)
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), empty_if_null("text").cast("binary").alias("text")
    )
    profiles_df = materialize(_build_profiles(texts_df, similarity))
    by_digest = profiles_df.filter(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles"
    )
    originals_df = by_digest.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )

    n_postings = profiles_df.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(
        math.ceil(n_postings / limits.postings_per_task),
        spark.sparkContext.defaultParallelism,
    )
    shared_tokens_df = find_shared_tokens(
        texts_df, similarity, n_buckets, limits.postings_per_task, limits.fan_out
    )
    members_df = materialize(
        _build_neighbourhoods(
            materialize(
                signatures(originals_df, shared_tokens_df, similarity, n_buckets)
            )
        )
    )

    member_ids_df = materialize(members_df.select("doc_id").distinct())
    member_texts_df = materialize(
        filter_by_ids(texts_df, member_ids_df, "left_semi", limits.broadcast_ids)
    )
    centre = F.max(struct(col("reach") - col("n_shingles"), "doc_id"))["doc_id"].alias(
        "centre"
    )
    large_hubs_df = materialize(
        members_df.groupBy("hub")
        .agg(limits.blocks().alias("blocks"), centre)
        .filter(col("blocks") > 1)
    )
    return Candidates(
        profiles_df, originals_df, members_df, member_texts_df, large_hubs_df
    )
