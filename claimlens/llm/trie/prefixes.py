"""Prefix trie construction: one node per distinct conversation prefix, with the empty prefix as the root.

A node is keyed by its depth and a 128-bit hash of its turns. The hash is derived from a sum of per-turn hashes that
include each turn's position, so the prefixes of a very long conversation can be computed range by range. Text is
hashed map-side and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    md5,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from claimlens.functions.numbers import zero_if_null
from claimlens.llm.columns import empty_if_null
from claimlens.llm.trie.contraction import subtree_totals
from claimlens.operators.frames import union_all
from claimlens.operators.joins import skew_join
from claimlens.operators.ordered import (
    count_before,
    group_size,
    scan_groups,
    sum_before,
)
from claimlens.sources.scratch import materialize

# Hashes are summed in 32-bit limbs to avoid overflow.
_LIMBS, _HEX_PER_LIMB = 4, 8


class Trie(NamedTuple):
    """A prefix trie of conversations. A node's members are the conversations that start with its prefix.

    nodes     `node`, `parent` and `depth`; the minimum member id of the node (`conv_id`) and of its parent
              (`parent_conv_id`); the member count `n_convs`, `n_children`, and the `size` of the last turn's text;
              subtree totals `n_leaves` and `saved` (size saved by computing each node once instead of once per member)
    endings   each `conv_id` with its terminal `node`
    """

    nodes: DataFrame
    endings: DataFrame


def _node_key(depth: Column, limb_sums: Iterable[Column]) -> Column:
    return struct(
        depth.cast("bigint").alias("depth"),
        unhex(md5(concat_ws(" ", *limb_sums))).alias("path"),
    )


def _build_node_visits(turns: DataFrame, size: Callable[[Column], Column]) -> DataFrame:
    """Map each turn to its trie node, returning `conv_id`, `node`, `parent`, `size` and `is_last`."""
    role = empty_if_null("role")
    text = empty_if_null("text")
    content_hash = unhex(sha2(concat_ws(" ", length(role), role, text), 256)).alias(
        "said"
    )
    valid_turns = turns.filter(col("conv_id").isNotNull())
    hashed = materialize(
        valid_turns.select(
            "conv_id", "turn", content_hash, size(text).cast("bigint").alias("size")
        )
    )

    counts = {"earlier": count_before(), "n_turns": group_size()}
    numbered = scan_groups(hashed, "conv_id", [asc_nulls_first("turn"), "said"], counts)
    position = col("earlier").cast("string").cast("binary")
    with_position_hash = numbered.withColumn(
        "placed", sha2(concat("said", position), 256)
    )
    hex_limbs = (
        substring("placed", i * _HEX_PER_LIMB + 1, _HEX_PER_LIMB) for i in range(_LIMBS)
    )
    limbs = {
        f"limb_{i}": conv(hex_limb, 16, 10).cast("bigint")
        for i, hex_limb in enumerate(hex_limbs)
    }
    with_limbs = with_position_hash.withColumns(limbs).select(
        "conv_id", "size", *counts, *limbs
    )
    prefix_sums = {f"{name}_before": sum_before(col(name)) for name in limbs}
    depth = col("earlier") + 1
    return scan_groups(
        with_limbs, "conv_id", ["earlier"], prefix_sums, probe=hashed
    ).select(
        "conv_id",
        _node_key(
            depth, (col(prefix) + col(limb) for prefix, limb in zip(prefix_sums, limbs))
        ).alias("node"),
        _node_key(col("earlier"), map(col, prefix_sums)).alias("parent"),
        "size",
        (depth == col("n_turns")).alias("is_last"),
    )


def _build_root_visits(visits: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Build one root visit per conversation. Conversations without turns end at the root."""
    ids = visits.filter(col("node.depth") == 1).select(
        "conv_id", lit(False).alias("is_last")
    )
    if conversations is not None:
        listed_ids = conversations.select(
            "conv_id", lit(True).alias("is_last")
        ).dropna()
        ids = (
            ids.union(listed_ids)
            .groupBy("conv_id")
            .agg(bool_and("is_last").alias("is_last"))
        )
    return ids.withColumns(
        {"node": _node_key(lit(0), [lit(0)] * _LIMBS), "size": lit(0)}
    )


def _add_parent_child_info(nodes: DataFrame) -> DataFrame:
    """Add each node's `n_children` and `parent_conv_id`."""
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    counted = materialize(
        nodes.join(child_counts, "node", "left").withColumn(
            "n_children", zero_if_null("n_children")
        )
    )
    # Most parents have a single member and so the same `conv_id` as their child. Only shared parents need a lookup.
    shared = counted.filter(col("n_convs") > 1).select(
        col("node").alias("parent"), col("conv_id").alias("first")
    )
    parent_conv_id = when(col("parent").isNotNull(), coalesce("first", "conv_id"))
    joined = skew_join(counted, shared, "parent", "left", spread_by="node")
    return joined.withColumn("parent_conv_id", parent_conv_id).drop("first")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Callable[[Column], Column] = length,
) -> Trie:
    """Build a trie from `turns` (`conv_id`, `turn`, `role`, `text`). `size` measures text, in code points by default.

    `conversations` may supply additional `conv_id`s; those without turns end at the root. Turns are ordered by `turn`,
    nulls first, with ties broken by content hash. Duplicate rows count as separate turns, and a null role or text is
    treated as empty. Rows with a null `conv_id` and extra columns are ignored. With no conversations there is no root.
    """
    turn_visits = materialize(_build_node_visits(turns, size))
    visits = union_all([turn_visits, _build_root_visits(turn_visits, conversations)])
    node_aggs = [
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        F.max("size").alias("size"),
    ]
    nodes = _add_parent_child_info(visits.groupBy("node", "parent").agg(*node_aggs))

    metrics = {
        "n_leaves": (col("n_children") == 0).cast("bigint"),
        "saved": (col("n_convs") - 1) * col("size"),
    }
    with_totals = nodes.join(
        subtree_totals(nodes.withColumns(metrics), list(metrics)), "node"
    )
    return Trie(
        with_totals.withColumn("depth", col("node.depth")),
        visits.filter("is_last").select("conv_id", "node"),
    )
