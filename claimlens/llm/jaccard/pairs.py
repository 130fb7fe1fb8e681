"""Full similarity self-join: list every link between distinct texts, or count links per document.

A cluster of n distinct near duplicates has about n^2 / 2 links, and each is verified, so this costs more than
`near_duplicate_groups`. Exact duplicates add no verification cost, and a task holds two bounded blocks at a time.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from claimlens.llm.frames import deduplicate_by_id
from claimlens.llm.jaccard.candidates import (
    Candidates,
    Limits,
    assign_block,
    find_candidates,
    can_be_smaller_in_pair,
)
from claimlens.llm.jaccard.join import group_originals
from claimlens.llm.jaccard.similarity import Similarity
from claimlens.llm.jaccard.verification import verify_all
from claimlens.llm.sessions import bind_to_session
from claimlens.operators.joins import skew_join
from claimlens.sources.scratch import materialize


class SimilarityJoinResult(NamedTuple):
    """Similarity join output. Two documents match if they share a representative or their representatives are a pair.

    pairs        representatives `a` < `b`, with `n_common` of `n_union` shingles and their `jaccard` index
    membership   each `doc_id` with `n_shingles` and its `representative`, the minimum id with the same text
    """

    pairs: DataFrame
    membership: DataFrame


def _links(candidates: Candidates, similarity: Similarity, limits: Limits) -> DataFrame:
    """Return every link between originals exactly once.

    A pair is verified under its lowest shared hub, in the tile for its two blocks. Documents that can't be the smaller
    of a pair under any hub can't match each other, so their blocks come last and are paired only with the other blocks.
    """
    lower_hubs_window = (
        Window.partitionBy("doc_id")
        .orderBy("hub")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    members = materialize(
        candidates.members.join(
            candidates.originals.select("doc_id", "copies"), "doc_id"
        )
        .withColumn(
            "settled", flatten(collect_list("signatures").over(lower_hubs_window))
        )
        .withColumn(
            "is_leader",
            bool_or(can_be_smaller_in_pair()).over(Window.partitionBy("doc_id")),
        )
    )
    can_be_smaller, num_smaller_blocks, num_blocks, own_block, paired_block = map(
        col, ("is_leader", "leading", "blocks", "home", "partner")
    )
    block_counts = (
        members.groupBy("hub", "is_leader")
        .agg(limits.blocks().alias("n"))
        .groupBy("hub")
        .agg(
            F.sum(when(can_be_smaller, col("n"))).alias("leading"),
            F.sum("n").alias("blocks"),
        )
    )
    tiles = (
        skew_join(members, block_counts, "hub", spread_by="doc_id")
        .withColumn(
            "home",
            when(can_be_smaller, assign_block(num_smaller_blocks, 0)).otherwise(
                num_smaller_blocks + assign_block(num_blocks - num_smaller_blocks, 0)
            ),
        )
        .withColumn(
            "partner",
            explode(
                sequence(
                    lit(0),
                    when(can_be_smaller, num_blocks).otherwise(num_smaller_blocks) - 1,
                )
            ),
        )
        .withColumns(
            {
                "block": least(own_block, paired_block),
                "other_block": greatest(own_block, paired_block),
            }
        )
        .withColumn(
            "side", when(own_block == paired_block, col("doc_id")).otherwise(own_block)
        )
    )
    return verify_all(tiles, candidates.texts, similarity)


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), limits: Limits = Limits()
) -> SimilarityJoinResult:
    """Return all similar pairs of distinct texts in `docs` (`doc_id`, `text`), and each document's representative.

    The similarity threshold is inclusive. A null or blank text matches nothing and represents only itself.
    Rows with a null id are dropped, duplicate ids are deduplicated by keeping the greatest text,
    and other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", prefer="text")
    spark = docs.sparkSession
    candidates = find_candidates(docs, similarity, limits)
    jaccard = (col("n_common") / col("n_union")).alias("jaccard")
    by_digest = candidates.originals.select(
        "digest", col("doc_id").alias("representative")
    )
    members = bind_to_session(
        skew_join(candidates.profiles, by_digest, "digest", "left", spread_by="doc_id"),
        spark,
    )
    return SimilarityJoinResult(
        bind_to_session(_links(candidates, similarity, limits), spark).select(
            "a", "b", "n_common", "n_union", jaccard
        ),
        members.select(
            "doc_id",
            "n_shingles",
            coalesce("representative", "doc_id").alias("representative"),
        ),
    )


def count_links(
    docs: DataFrame, similarity: Similarity = Similarity(), limits: Limits = Limits()
) -> DataFrame:
    """Return `near_duplicate_groups` plus `n_links`, the number of other documents matched, exact duplicates included.

    Links are aggregated map-side, so no pair is stored or shuffled. Null or duplicate ids and null or blank texts
    are handled as in `similar_pairs`.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", prefer="text")
    endpoints = [
        struct(col(src).alias("doc_id"), col(f"{dst}_copies").alias("n"))
        for src, dst in ("ab", "ba")
    ]
    candidates = find_candidates(docs, similarity, limits)
    grouped = group_originals(candidates, similarity, limits)
    endpoint_rows = _links(candidates, similarity, limits).select(
        inline(array(*endpoints))
    )
    neighbour_counts = materialize(
        endpoint_rows.groupBy("doc_id").agg(F.sum("n").alias("n_near"))
    )
    n_links = col("copies") - 1 + coalesce("n_near", lit(0))
    by_digest = grouped.join(neighbour_counts, "doc_id", "left").select(
        "digest", "lowest", n_links.alias("n_links")
    )
    return bind_to_session(
        skew_join(candidates.profiles, by_digest, "digest", "left", spread_by="doc_id"),
        docs.sparkSession,
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("lowest", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
