"""Group candidates into near-duplicate clusters, verifying only the pairs needed to connect each cluster.

Neighbourhoods are verified in blocks of bounded size. The blocks of a large neighbourhood overlap slightly and all
include its hub and centre, which connects a set of near duplicates, or a template and its variants, at linear cost.
Members left outside its largest component are then verified against the members that pass the size filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from claimlens.llm.frames import filter_by_ids, deduplicate_by_id
from claimlens.llm.jaccard.candidates import (
    Candidates,
    Limits,
    assign_block,
    find_candidates,
    can_be_smaller_in_pair,
)
from claimlens.llm.jaccard.similarity import Similarity
from claimlens.llm.jaccard.verification import verify_spanning
from claimlens.llm.sessions import bind_to_session
from claimlens.operators.frames import union_all
from claimlens.operators.graph import connected_components
from claimlens.operators.joins import skew_join
from claimlens.sources.scratch import materialize

# One in this many members is also assigned to a second block of its neighbourhood.
_SECOND_BLOCK_ODDS = 8


def _build_initial_tiles(
    members: DataFrame, large_neighbourhoods: DataFrame
) -> DataFrame:
    """Assign each member to one block and a sample to a second. The hub and centre rank first in every block."""
    num_blocks = coalesce("blocks", lit(1))
    is_anchor = (col("doc_id") == col("hub")) | col("doc_id").eqNullSafe(col("centre"))
    second_block = when(
        assign_block(_SECOND_BLOCK_ODDS, seed=1) == 0, assign_block(num_blocks, seed=2)
    )
    assigned_blocks = array_distinct(
        array_compact(array(assign_block(num_blocks, seed=0), second_block))
    )
    return (
        skew_join(members, large_neighbourhoods, "hub", "left", spread_by="doc_id")
        .withColumn(
            "block",
            explode(
                when(is_anchor, sequence(lit(0), num_blocks - 1)).otherwise(
                    assigned_blocks
                )
            ),
        )
        .withColumn("rank", when(is_anchor, 0).otherwise(col("n_shingles")))
        .withColumns(
            {"filed": is_anchor | can_be_smaller_in_pair(), "probes": lit(True)}
        )
        .withColumns({"other_block": lit(0), "component": col("doc_id")})
    )


def _with_minor_component_flag(
    members: DataFrame, large_neighbourhoods: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the members of large neighbourhoods that span several components, each with its `component`.

    `is_stray` flags the members outside their neighbourhood's largest component.
    """
    labelled = materialize(
        skew_join(
            members,
            large_neighbourhoods.select("hub"),
            "hub",
            "left_semi",
            spread_by="doc_id",
        )
        .join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", coalesce("component", "doc_id"))
    )
    component_sizes = labelled.groupBy("hub", "component").count()
    main_components = component_sizes.groupBy("hub").agg(
        when(count("*") > 1, F.max(struct("count", "component"))["component"]).alias(
            "main"
        )
    )
    fragmented = skew_join(
        labelled, main_components.dropna(), "hub", spread_by="doc_id"
    )
    return materialize(
        fragmented.withColumn("is_stray", col("component") != col("main"))
    )


def _build_minor_component_tiles(members: DataFrame, limits: Limits) -> DataFrame:
    """Build tiles for the pairs that include a minor-component member.

    The smaller document of a pair is indexed (`filed`) and the larger one `probes` the index. Each neighbourhood has
    two passes (`heat`): indexable minor-component members against all members, and the other indexable members against
    the minor-component members. Each side is pruned by the other's size bounds before their blocks are paired.
    """
    is_minor = col("is_stray")
    is_indexed = col("filed")
    size = col("n_shingles")
    pass_keys = ["hub", "heat"]
    passes = [
        (is_minor & can_be_smaller_in_pair(), lit(True)),
        (~is_minor & can_be_smaller_in_pair(), is_minor),
    ]
    pass_members = union_all(
        members.filter(side_filter).withColumns(
            {"heat": lit(pass_index), "filed": lit(is_index_side)}
        )
        for pass_index, side_filters in enumerate(passes)
        for side_filter, is_index_side in zip(side_filters, (True, False))
    )
    max_partner_size = least(size, "reach")
    bounds = pass_members.groupBy(pass_keys).agg(
        F.min(when(is_indexed, size)).alias("smallest"),
        F.max(when(~is_indexed, max_partner_size)).alias("largest"),
    )
    in_bounds = when(is_indexed, size <= col("largest")).otherwise(
        max_partner_size >= col("smallest")
    )
    pruned = materialize(
        skew_join(
            pass_members, bounds, pass_keys, spread_by="doc_id", probe=members
        ).filter(in_bounds)
    )
    counts = pruned.groupBy(*pass_keys, "filed").agg(limits.blocks().alias("n"))
    blocks = counts.groupBy(pass_keys).agg(
        map_from_entries(collect_list(struct("filed", "n"))).alias("blocks")
    )

    own_block = assign_block(col("blocks")[is_indexed], seed=0)
    paired_block = col("across")
    return (
        skew_join(pruned, blocks, pass_keys, spread_by="doc_id")
        .withColumn("across", explode(sequence(lit(0), col("blocks")[~is_indexed] - 1)))
        .withColumn(
            "block",
            when(is_indexed, own_block).otherwise(paired_block) * 2 + col("heat"),
        )
        .withColumns(
            {
                "other_block": when(is_indexed, paired_block).otherwise(own_block),
                "rank": size,
                "probes": ~is_indexed,
            }
        )
    )


def _find_components(
    candidates: Candidates, similarity: Similarity, limits: Limits
) -> DataFrame:
    """Return `node` and `component` for every original that has at least one link."""
    edges = verify_spanning(
        _build_initial_tiles(candidates.members, candidates.large),
        candidates.texts,
        similarity,
    )
    labels = connected_components(materialize(edges))
    if (
        candidates.large.isEmpty()
        or (
            fragmented := _with_minor_component_flag(
                candidates.members, candidates.large, labels
            )
        ).isEmpty()
    ):
        return labels
    extra_edges = verify_spanning(
        _build_minor_component_tiles(fragmented, limits), candidates.texts, similarity
    )
    return connected_components(materialize(extra_edges.union(labels).distinct()))


def group_originals(
    candidates: Candidates, similarity: Similarity, limits: Limits
) -> DataFrame:
    """Return `candidates.originals` with `lowest`, the minimum id in each document's group."""
    labels = _find_components(candidates, similarity, limits)
    min_ids = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    linked = skew_join(labels, min_ids, "component", spread_by="node").select(
        col("node").alias("doc_id"), "lowest"
    )
    return candidates.originals.join(linked, "doc_id", "left").withColumn(
        "lowest", coalesce("lowest", "doc_id")
    )


def _group_documents(
    docs: DataFrame, similarity: Similarity, limits: Limits
) -> DataFrame:
    candidates = find_candidates(docs, similarity, limits)
    by_digest = group_originals(candidates, similarity, limits).select(
        "digest", "lowest"
    )
    grouped = bind_to_session(
        skew_join(candidates.profiles, by_digest, "digest", "left", spread_by="doc_id"),
        docs.sparkSession,
    )
    return grouped.select(
        "doc_id", "n_shingles", coalesce("lowest", "doc_id").alias("component_id")
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), limits: Limits = Limits()
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles` and `component_id`, the minimum id in its connected component.

    The grouping is exact and the similarity threshold is inclusive. A null or blank text has no shingles and matches
    nothing. Rows with a null id are dropped, duplicate ids are deduplicated by keeping the greatest text,
    and other columns are ignored.
    """
    return _group_documents(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", prefer="text"),
        similarity,
        limits,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), limits: Limits = Limits()
) -> DataFrame:
    """Keep the row with the minimum id in each of the `near_duplicate_groups`, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", prefer="text")
    duplicates = _group_documents(docs, similarity, limits).filter(
        col("doc_id") != col("component_id")
    )
    return filter_by_ids(
        docs,
        materialize(duplicates.select("doc_id")),
        "left_anti",
        limits.broadcast_ids,
    )
