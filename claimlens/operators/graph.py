"""Distributed connected components and shortest paths.

Spark partitions the edges into blocks of bounded size and merges results across blocks. Each block is
fully traversed in memory, so the number of Spark jobs doesn't grow with path length.
"""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from claimlens.operators.frames import union_all
from claimlens.operators.joins import skew_join
from claimlens.operators.ordered import add_row_numbers
from claimlens.sources.scratch import materialize
from claimlens.sources.shipping import ship_library

# A Python worker needs about one second and 100 MB to process a block of this size.
EDGES_PER_BLOCK = 250_000
_BLOCK_PER_OVERLAP = 32


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each `node` of the undirected `edges` (bigint `a`, `b`) to a representative node, its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration draws a new random ranking
    and maps every node to the lowest-ranked node reachable within any of its blocks. The graph shrinks
    geometrically until it fits in one block, then labels are propagated back through the mappings.
    """

    def label_final_block(remaining_edges: DataFrame) -> DataFrame:
        return _contract_blocks(remaining_edges, 1, seed=0).select(
            "node", col("root").alias("component")
        )

    return _label_components(edges, edges_per_block, label_final_block)


def _label_components(
    edges: DataFrame,
    edges_per_block: int,
    label_final_block: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Contract the graph to one block, assign `component` with `label_final_block`, and propagate it back."""
    mappings: list[DataFrame] = []
    while (num_blocks := math.ceil(edges.count() / edges_per_block)) > 1:
        stars = materialize(_contract_blocks(edges, num_blocks, seed=len(mappings)))
        mapping = materialize(
            stars.groupBy("node").agg(min_by("root", "rank").alias("component"))
        )
        mapped = _remap_nodes(
            _remap_nodes(stars, "node", mapping, spread_by="root"),
            "root",
            mapping,
            spread_by="node",
        )
        endpoints = [
            least("node", "root").alias("a"),
            greatest("node", "root").alias("b"),
        ]
        edges = materialize(
            mapped.where(col("node") != col("root")).select(endpoints).distinct()
        )
        mappings.append(mapping)

    labels = materialize(label_final_block(edges))
    for mapping in reversed(mappings):
        labels = materialize(
            _remap_nodes(mapping, "component", labels, spread_by="node")
        )
    return labels


def _remap_nodes(
    df: DataFrame, column: str, mapping: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in `column` with its target in `mapping`, leaving unmapped nodes unchanged."""
    targets = mapping.select(
        col("node").alias(column), col("component").alias("_target")
    )
    joined_df = skew_join(df, targets, column, "left", spread_by=spread_by)
    return joined_df.withColumn(column, coalesce("_target", column)).select(df.columns)


def _contract_blocks(edges: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    """Return the lowest-ranked `root` connected to each `node` within each block, along with the root's `rank`."""

    def contract_block(block: pd.DataFrame) -> pd.DataFrame:
        endpoints = np.concatenate([block["a"], block["b"]])
        # This hash is a bijection on 64-bit integers, so no two nodes share a rank.
        hashes = pd.util.hash_array(
            pd.util.hash_array(endpoints) + np.uint64(seed)
        ).view("int64")
        ranks, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        left, right = np.split(node_indices, 2)
        root = np.arange(len(ranks))
        # Union-find: link each edge's higher root to its lower root, compress paths, and keep the edges between trees.
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
            roots_differ = root[left] != root[right]
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
        nodes = endpoints[first_indices]
        return pd.DataFrame({"node": nodes, "root": nodes[root], "rank": ranks[root]})

    partitioned_edges = edges.withColumn(
        "_block", pmod(xxhash64("a", "b"), lit(num_blocks))
    )
    return partitioned_edges.groupBy("_block").applyInPandas(
        contract_block, "node bigint, root bigint, rank bigint"
    )


def nearest_seeds(
    edges: DataFrame, seeds: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return the distance in `hops` and the `label` of the nearest seed for every `node` that is or can reach a seed.

    `seeds` has a bigint `label` per node, and ties resolve to the lowest label. Edges are partitioned by locality and
    materialized once. Blocks exchange only improvements at shared boundary nodes, and only blocks that receive one are
    searched again. A path therefore costs one Spark iteration per block boundary it crosses, rather than per hop.
    """
    edges = _partition_edges_by_locality(edges, edges_per_block)
    block_nodes = materialize(
        edges.select("block", explode(array("a", "b")).alias("node")).distinct()
    )
    boundary_nodes = materialize(
        block_nodes.groupBy("node").count().where(col("count") > 1).select("node")
    )
    distances = seeds = materialize(
        seeds.select("node", "label", lit(0).cast("bigint").alias("hops"))
    )
    nearest = F.min(struct("hops", "label", "is_news")).alias("nearest")

    def merge_distances(old: DataFrame, new: DataFrame) -> DataFrame:
        combined = union_all(
            [
                old.withColumn("is_news", lit(False)),
                new.withColumn("is_news", lit(True)),
            ]
        )
        return (
            combined.groupBy("node")
            .agg(nearest)
            .select("node", "nearest.label", "nearest.hops", "nearest.is_news")
        )

    def get_block_ids(nodes: DataFrame) -> set[int]:
        return {
            block
            for (block,) in block_nodes.join(nodes, "node")
            .select("block")
            .distinct()
            .collect()
        }

    active_blocks = get_block_ids(boundary_nodes) & get_block_ids(seeds)
    while active_blocks:
        is_active = col("block").isin(sorted(active_blocks))
        candidates = _search_blocks(
            edges.where(is_active), block_nodes.where(is_active).join(distances, "node")
        )
        distances = materialize(
            merge_distances(distances, candidates.join(boundary_nodes, "node"))
        )
        active_blocks = get_block_ids(distances.where("is_news"))
    return merge_distances(
        seeds, _search_blocks(edges, block_nodes.join(distances, "node"))
    ).drop("is_news")


def _build_adjacency(
    block: pd.DataFrame,
) -> tuple[np.ndarray, Callable[[int], list[int]]]:
    """Return a block's sorted nodes and a function that maps a node's index to its neighbours' indices."""
    nodes, sources = np.unique(
        np.concatenate([block["a"], block["b"]]), return_inverse=True
    )
    targets = np.roll(sources, len(block))[np.argsort(sources)].tolist()
    offsets = np.append(0, np.bincount(sources).cumsum()).tolist()
    return nodes, lambda node: targets[offsets[node] : offsets[node + 1]]


def _partition_edges_by_locality(edges: DataFrame, edges_per_block: int) -> DataFrame:
    """Assign edges to a `block`, following the breadth-first order of the contracted graph.

    This only approximates path order, so adjacent blocks overlap slightly. Without the overlap, a path would
    cross the same block boundary many times.
    """

    def compute_bfs_order(block: pd.DataFrame) -> pd.DataFrame:
        nodes, get_neighbours = _build_adjacency(block)
        visited = {}
        queue = deque()
        start_nodes = list(range(len(nodes)))
        while queue or start_nodes:
            if (node := queue.popleft() if queue else start_nodes.pop()) not in visited:
                visited[node] = None
                queue += get_neighbours(node)
        return pd.DataFrame(
            {"node": nodes[list(visited)], "component": np.arange(len(nodes))}
        )

    def label_final_block(remaining_edges: DataFrame) -> DataFrame:
        return (
            remaining_edges.withColumn("block", lit(0))
            .groupBy("block")
            .applyInPandas(compute_bfs_order, "node bigint, component bigint")
        )

    ship_library(edges.sparkSession)
    node_order = _label_components(edges, edges_per_block, label_final_block).toDF(
        "a", "place"
    )
    numbered_edges = add_row_numbers(
        skew_join(edges, node_order, "a", spread_by="b"), ["place", "a", "b"]
    ).rows
    offsets = (0, edges_per_block // _BLOCK_PER_OVERLAP)
    blocks = array_distinct(
        array(
            *(
                expr(f"(position - 1 - {offset}) div {edges_per_block}")
                for offset in offsets
            )
        )
    )
    return materialize(numbered_edges.select("a", "b", explode(blocks).alias("block")))


def _search_blocks(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Run multi-source Dijkstra per block from `distances` to find each reachable node's minimum (`hops`, `label`)."""

    def search_block(block: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        nodes, get_neighbours = _build_adjacency(block)
        frontier = sorted(
            zip(
                sources["hops"],
                sources["label"],
                nodes.searchsorted(sources["node"]).tolist(),
            )
        )
        settled = {}
        while frontier:
            hops, label, node = heapq.heappop(frontier)
            if node not in settled:
                settled[node] = (nodes[node], label, hops)
                for neighbour in get_neighbours(node):
                    if neighbour not in settled:
                        heapq.heappush(frontier, (hops + 1, label, neighbour))
        return pd.DataFrame(
            settled.values(), columns=["node", "label", "hops"], dtype="int64"
        )

    cogrouped = edges.groupBy("block").cogroup(
        distances.select("block", "node", "label", "hops").groupBy("block")
    )
    return cogrouped.applyInPandas(
        search_block, "node bigint, label bigint, hops bigint"
    )
