"""Prefix-filter signatures from single rare tokens and combinations of frequent tokens (Wang et al., 2016).

A document's tokens are sorted in a global order, rarest first, and partitioned into cells by frequency class and then
by hash. A cell of arity k emits its k-token combinations as signatures. If the cell has c tokens, a document that
shares none of these signatures is missing at least c - k + 1 of them. The prefix is extended until this lower bound
exceeds the number of tokens a matching document may be missing, so every matching pair shares a signature.

Tokens unique to one document come first. They count as missing but match nothing, so most documents have no
signatures. Hash collisions only make sets look more similar, so they cause no false negatives.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from claimlens.llm.jaccard.frequencies import compute_shard
from claimlens.llm.jaccard.routing import unpack
from claimlens.llm.jaccard.similarity import Similarity

# Tokens in up to 16 documents are indexed singly, in up to 1,024 in pairs, and beyond that in triples.
PAIR_GRADE, TRIPLE_GRADE = 5, 11
# A frequency class has at most one cell per this many shingles. This keeps the number of combinations linear in the
# document size and leaves enough tokens to complete every prefix. Smaller documents use only single tokens.
SHINGLES_PER_CELL = 8


def prefix_signatures(
    size: int,
    num_unshared: int,
    tokens: Iterable[tuple[int, int]],
    similarity: Similarity,
) -> dict:
    """Compute a document's signatures from its sorted shared (grade, token) pairs and its unshared shingle count.

    Two documents are matched at the size level of the smaller one. Each signature maps to its reach: the maximum size
    of a partner that shares no earlier signature, and so is missing at least the number of tokens counted so far.
    """
    reach_by_signature = {}
    own_level = size.bit_length() - 1
    levels = range(similarity.smallest_partner(size).bit_length() - 1, own_level + 1)
    for level, sorted_tokens in zip(levels, itertools.tee(tokens, len(levels))):
        cells_per_class = (1 << level) // SHINGLES_PER_CELL
        max_missing = similarity.slack(size)
        max_partner_size = (
            similarity.largest_partner(size, 0)
            if level == own_level
            else (2 << level) - 1
        )
        cells = defaultdict(list)
        num_missing = num_unshared
        for grade, token in sorted_tokens:
            if num_missing > max_missing:
                break
            arity = (
                1 + (grade >= PAIR_GRADE) + (grade >= TRIPLE_GRADE)
                if cells_per_class
                else 1
            )
            cell = cells[arity, token % cells_per_class] if arity > 1 else []
            token_bytes = token.to_bytes(8, "little")
            reach = min(similarity.largest_partner(size, num_missing), max_partner_size)
            for others in itertools.combinations(cell, arity - 1):
                reach_by_signature.setdefault(
                    xxh3_64_intdigest(b"".join((*others, token_bytes)), level) >> 1,
                    reach,
                )
            cell.append(token_bytes)
            num_missing += len(cell) >= arity
    return reach_by_signature


def signatures(
    sizes: DataFrame, shared_tokens: DataFrame, similarity: Similarity, num_shards: int
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `signatures` and their `reaches` for each document that has signatures.

    `sizes` lists the documents with their `n_shingles`, and `shared_tokens` is the output of `find_shared_tokens`.
    """

    def compute_signatures(documents: pa.Table, packed_rows: pa.Table) -> pa.Table:
        ids = unpack(packed_rows, "ids")
        grades = unpack(packed_rows, "grades")
        tokens = unpack(packed_rows, "buckets").astype(np.int64) << 32 | unpack(
            packed_rows, "fingerprints"
        )
        order = np.lexsort((tokens, grades, ids))
        ids = ids[order]
        tokens = tokens[order]
        grades = grades[order]

        doc_ids = documents["doc_id"].to_numpy()
        doc_sizes = documents["n_shingles"].to_numpy()
        starts = np.searchsorted(ids, doc_ids, "left")
        ends = np.searchsorted(ids, doc_ids, "right")
        num_unshared = doc_sizes - (ends - starts)
        candidate_rows = np.flatnonzero(num_unshared <= similarity.slack(doc_sizes))
        keys, reaches = [], []
        for row in candidate_rows:
            doc_slice = slice(starts[row], ends[row])
            distinct_tokens = dict.fromkeys(
                zip(grades[doc_slice].tolist(), tokens[doc_slice].tolist())
            )
            reach_by_signature = prefix_signatures(
                int(doc_sizes[row]), int(num_unshared[row]), distinct_tokens, similarity
            )
            keys.append(np.fromiter(reach_by_signature, np.int64))
            reaches.append(np.fromiter(reach_by_signature.values(), np.int64))
        list_type = pa.list_(pa.int64())
        signature_cols = {
            "signatures": pa.array(keys, list_type),
            "reaches": pa.array(reaches, list_type),
        }
        return pa.table(
            {
                "doc_id": doc_ids[candidate_rows],
                "n_shingles": doc_sizes[candidate_rows],
                **signature_cols,
            }
        )

    sharded = sizes.select(
        compute_shard(col("doc_id"), num_shards).alias("shard"), "doc_id", "n_shingles"
    )
    schema = "doc_id bigint, n_shingles bigint, signatures array<bigint>, reaches array<bigint>"
    return (
        sharded.groupBy("shard")
        .cogroup(shared_tokens.groupBy("shard"))
        .applyInArrow(compute_signatures, schema)
    )
