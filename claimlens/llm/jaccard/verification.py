"""Verify candidate pairs against their exact shingle sets, one bounded tile of documents at a time.

Within a tile, sets of shingles and sets of documents are both represented as integer bitsets.
"""

from __future__ import annotations

import itertools
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimlens.llm.jaccard.similarity import Similarity
from claimlens.llm.workers import limit_batch_bytes

TILE = ("hub", "block", "other_block")

_LINKS_PER_BATCH = 10_000


def _to_bitset(members: Iterable[int]) -> int:
    positions = np.fromiter(members, np.int64)
    bits = np.zeros(positions.max() + 1, bool)
    bits[positions] = True
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _with_shingles(
    documents: Iterable[dict], similarity: Similarity
) -> Iterator[tuple[dict, int, int, int]]:
    """Yield each document with its bit mask, shingle bitset and shingle count."""
    shingle_ids: dict[bytes, int] = defaultdict(itertools.count().__next__)
    for index, document in enumerate(documents):
        shingles = similarity.shingles(document["text"])
        yield document, 1 << index, _to_bitset(
            map(shingle_ids.__getitem__, shingles)
        ), len(shingles)


def _probe_and_index(
    inverted_index: dict[int, int], keys: Iterable[int], doc_bit: int
) -> int:
    """Index a document under its keys and return the bitset of previously indexed documents that share any key."""
    hits = 0
    for key in keys:
        hits |= inverted_index[key]
        inverted_index[key] |= doc_bit
    return hits & ~doc_bit


def spanning_links(
    documents: Iterable[dict], similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield verified links forming a spanning forest of the similarity graph, given each document's known `component`.

    Documents must be sorted by `rank`, which is at most their size. A document that `probes` is compared, lowest rank
    first, with the earlier documents that are indexed (`filed`), share a signature, rank within its `reach` and aren't
    yet in its component.
    """
    signature_index: dict[int, int] = defaultdict(int)
    members: dict[int, int] = defaultdict(int)
    parents: dict[int, int] = {}
    seen_docs: list[tuple[int, int, int, int]] = []
    ranks: list[int] = []

    def find_root(component: int) -> int:
        while component in parents:
            component = parents[component]
        return component

    for document, doc_bit, shingles, size in _with_shingles(documents, similarity):
        component = find_root(document["component"])
        members[component] |= doc_bit
        reach_mask = (
            (1 << bisect_right(ranks, document["reach"])) - 1
            if document["probes"]
            else 0
        )
        hits = _probe_and_index(
            signature_index, document["signatures"], doc_bit if document["filed"] else 0
        )
        candidates = hits & reach_mask & ~members[component]
        while candidates:
            other_index = (candidates & -candidates).bit_length() - 1
            candidates ^= 1 << other_index
            other_id, other_component, other_shingles, other_size = seen_docs[
                other_index
            ]
            if similarity.links(
                (shingles & other_shingles).bit_count(), size, other_size
            ):
                yield other_id, document["doc_id"]
                root = parents[component] = find_root(other_component)
                members[root] |= members.pop(component)
                component, candidates = root, candidates & ~members[root]
        seen_docs.append((document["doc_id"], component, shingles, size))
        ranks.append(document["rank"])


def all_links(
    documents: Iterable[dict], similarity: Similarity
) -> Iterator[tuple[int, ...]]:
    """Yield both ids, both `copies` counts, and the intersection and union sizes for each link assigned to this tile.

    Pairs that share a `settled` signature or a `side` are skipped because they are compared in another tile.
    """
    signature_index: dict[int, int] = defaultdict(int)
    side_index: dict[int, int] = defaultdict(int)
    seen_docs: list[tuple[int, int, int, int]] = []

    for document, doc_bit, shingles, size in _with_shingles(documents, similarity):
        doc_id = document["doc_id"]
        copies = document["copies"]
        excluded = _probe_and_index(
            signature_index, document["settled"], doc_bit
        ) | _probe_and_index(side_index, [document["side"]], doc_bit)
        candidates = (
            _probe_and_index(signature_index, document["signatures"], doc_bit)
            & ~excluded
        )
        while candidates:
            other_index = candidates.bit_length() - 1
            candidates ^= 1 << other_index
            other_id, other_copies, other_shingles, other_size = seen_docs[other_index]
            overlap = (shingles & other_shingles).bit_count()
            if similarity.links(overlap, size, other_size):
                yield other_id, doc_id, other_copies, copies, overlap, size + other_size - overlap
        seen_docs.append((doc_id, copies, shingles, size))


def _apply_per_tile(
    documents: DataFrame,
    find_links: Callable[[Iterable[dict]], Iterable[tuple]],
    sort_cols: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply `find_links` to each tile's documents, sorted by `sort_cols`. The input must be partitioned by tile."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in limit_batch_bytes(batches) for row in batch.to_pylist()
        )
        links = (
            link
            for _, tile in itertools.groupby(rows, key=itemgetter(*TILE))
            for link in find_links(tile)
        )
        while chunk := list(itertools.islice(links, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*chunk)], output_cols
            )

    schema = ", ".join(f"{name} bigint" for name in output_cols)
    return documents.sortWithinPartitions(*TILE, *sort_cols).mapInArrow(
        verify_partition, schema
    )


def verify_spanning(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each tile's `spanning_links` as `a` and `b`.

    `tiles` must have the `TILE` columns and every column that `spanning_links` reads except `text`.
    """
    input_cols = [
        "doc_id",
        "component",
        "signatures",
        "rank",
        "reach",
        "filed",
        "probes",
    ]
    documents = (
        tiles.select(*TILE, *input_cols).join(texts, "doc_id").repartition(*TILE)
    )
    return _apply_per_tile(
        documents,
        partial(spanning_links, similarity=similarity),
        ["rank", "doc_id"],
        ["a", "b"],
    )


def verify_all(tiles: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each tile's `all_links`. `tiles` needs `TILE`, `doc_id`, `copies`, `side`, `signatures` and `settled`."""
    documents = tiles.select(
        *TILE, "doc_id", "copies", "side", "signatures", "settled"
    ).join(texts, "doc_id")
    # Near duplicates compress to almost nothing, so coalescing partitions by size would put most work in one task.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    output_cols = ["a", "b", "a_copies", "b_copies", "n_common", "n_union"]
    find_links = partial(all_links, similarity=similarity)
    return _apply_per_tile(
        documents.repartition(num_partitions, *TILE),
        find_links,
        ["doc_id"],
        output_cols,
    )
