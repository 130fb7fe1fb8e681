"""Digests of the conversation ids that end at each node, used to compare tries.

Up to a third of all conversations may be identical, so a node's ids are never collected into one unbounded row. They
are serialized in chunks in parallel. Only hashing, which can't be parallelized, processes a node's chunks sequentially.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from claimlens.llm.trie.prefixes import Trie
from claimlens.llm.workers import limit_batch_bytes
from claimlens.operators.ordered import count_before, group_size, scan_groups
from claimlens.sources.scratch import materialize
from claimlens.sources.shipping import ship_library


def _digest(chunks: Iterable[dict]) -> str:
    hasher = hashlib.sha256()
    for chunk in chunks:
        hasher.update(chunk["ids"].encode())
    return hasher.hexdigest()


def _digest_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk for batch in limit_batch_bytes(batches) for chunk in batch.to_pylist()
    )
    for node, node_chunks in itertools.groupby(chunks, key=itemgetter("node")):
        yield pa.RecordBatch.from_pylist([{**node, "digest": _digest(node_chunks)}])


def ending_digests(trie: Trie, ids_per_piece: int = 1024) -> DataFrame:
    """Return the trie's nodes with `ends_sha256`, the hash of the sorted, comma-separated ids that end at each node."""
    ship_library(trie.endings.sparkSession)
    ranked = scan_groups(
        trie.endings,
        "node",
        ["conv_id"],
        {"earlier": count_before(), "n_ends": group_size()},
    )
    ids_csv = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    chunks = materialize(
        ranked.withColumn("piece", expr(f"earlier DIV {ids_per_piece}"))
        .groupBy("node", "piece", (col("n_ends") <= ids_per_piece).alias("is_whole"))
        .agg(concat_ws("", when(col("piece") > 0, ","), ids_csv).alias("ids"))
    )
    single_chunk = chunks.filter("is_whole").select(
        "node", sha2("ids", 256).alias("digest")
    )
    sorted_chunks = (
        chunks.filter(~col("is_whole"))
        .repartition("node")
        .sortWithinPartitions("node", "piece")
    )
    multi_chunk = sorted_chunks.mapInArrow(
        _digest_nodes, "depth bigint, path binary, digest string"
    )
    joined = trie.nodes.join(
        single_chunk.union(multi_chunk.select(struct("depth", "path"), "digest")),
        "node",
        "left",
    )
    return joined.withColumn("ends_sha256", coalesce("digest", lit(_digest([])))).drop(
        "digest"
    )
