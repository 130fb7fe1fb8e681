"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and vectors into shards, both of bounded size. Each task multiplies one block
by one shard, tile by tile, and keeps the top k per query. These partial results are merged by tree reduction, so
neither side is broadcast and no row is produced for a pair outside a shard's top k.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from claimlens.llm.frames import deduplicate_by_id
from claimlens.sources.scratch import materialize
from claimlens.sources.shipping import ship_library

# As doubles, a block, a shard and a tile of scores take 32 MB each.
VALUES_PER_SIDE = 1 << 22
SCORES_PER_TILE = 1 << 22
MERGE_FAN_IN = 32

_MAX_SCORE = 2**63 - 1
_MAX_EXACT_DOUBLE_INT = 2**53


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), saturating at 64 bits. Return null if any is null or non-finite."""
    all_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _cast_to_exact_dtype(
    queries: np.ndarray, shard: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to float64 if their inner products stay exact, otherwise to arbitrary-precision integers."""
    dim = min(queries.shape[1], shard.shape[1])
    queries, shard = queries[:, :dim], shard[:, :dim]
    score_bound = dim * math.prod(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (queries, shard)
    )
    dtype = np.float64 if score_bound < _MAX_EXACT_DOUBLE_INT else object
    return queries.astype(dtype), shard.astype(dtype)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's k highest scores, not sorted by score. Ties go to the lowest index."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    top_k_mask = scores >= threshold
    excess_ties = top_k_mask.sum(axis=1) - k
    for row in np.flatnonzero(excess_ties):
        top_k_mask[
            row, np.flatnonzero(scores[row] == threshold[row])[-excess_ties[row] :]
        ] = False
    return np.nonzero(top_k_mask)[1].reshape(-1, k)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard, k = shard.sort_by("vec_id"), min(k, shard.num_rows)
    queries, vectors = _cast_to_exact_dtype(
        _to_matrix(block["vector"]), _to_matrix(shard["vector"])
    )
    top_indices, top_scores = np.zeros((2, block.num_rows, k), np.int64)
    rows_per_tile = max(SCORES_PER_TILE // max(shard.num_rows, 1), 1)
    for start in range(0, block.num_rows if k else 0, rows_per_tile):
        tile = slice(start, start + rows_per_tile)
        scores = (
            (queries[tile] @ vectors.T).clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        )
        top_indices[tile] = _top_k_indices(scores, k)
        top_scores[tile] = np.take_along_axis(scores, top_indices[tile], axis=1)
    ids = shard["vec_id"].to_numpy()[top_indices.ravel()]
    hits = pa.StructArray.from_arrays(
        [-top_scores.ravel(), ids], ["negated_score", "vec_id"]
    )
    offsets = pa.array(np.arange(block.num_rows + 1) * k, pa.int32())
    return pa.table(
        {"query_id": block["vec_id"], "hits": pa.ListArray.from_arrays(offsets, hits)}
    )


def _prepare_vectors(
    df: DataFrame, values_per_side: int, extra_values: int
) -> tuple[DataFrame, int]:
    """Return the null-free vectors, deduplicated by id, and the number of size-bounded partitions they need."""
    valid_vectors = df.filter(forall("vector", lambda x: x.isNotNull()))
    typed_vectors = valid_vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    deduplicated = deduplicate_by_id(
        materialize(typed_vectors), "vec_id", prefer="vector"
    )
    n_vectors, max_dim = deduplicated.agg(count("*"), F.max(size("vector"))).first()
    return deduplicated, max(
        math.ceil(n_vectors * ((max_dim or 0) + extra_values) / values_per_side), 1
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    values_per_side: int = VALUES_PER_SIDE,
    fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Return up to k highest-scoring vectors per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; extra columns are ignored. Ties go to the smaller id,
    and `exclude_self` skips the vector with the query's own id. Rows with a null id, vector or component are dropped,
    and the rest are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. Scores
    are exact and saturate at the 64-bit limits.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2.")
    spark = vectors.sparkSession
    ship_library(spark)
    n_candidates = k + exclude_self
    queries, n_blocks = _prepare_vectors(
        queries, values_per_side, extra_values=2 * n_candidates
    )
    vectors, n_shards = _prepare_vectors(vectors, values_per_side, extra_values=1)
    n_shards = max(
        n_shards, math.ceil(spark.sparkContext.defaultParallelism / n_blocks)
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        partitioned = df.withColumn(
            partition_col, pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")
        )
        return partitioned.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )

    def search_cogroup(
        key: tuple[pa.Scalar, ...], block: pa.Table, shard: pa.Table
    ) -> pa.Table:
        return _search_shard(block, shard, n_candidates).append_column(
            "branch", pa.repeat(key[1], block.num_rows)
        )

    candidates = (
        partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .groupBy("block", "shard")
        .cogroup(
            partition_and_replicate(
                vectors, "shard", n_shards, "block", n_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(
            search_cogroup,
            "query_id bigint, hits array<struct<negated_score:bigint,vec_id:bigint>>, branch int",
        )
    )
    merged_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, n_candidates)
    while n_shards > 1:
        candidates = candidates.groupBy(
            "query_id", floor(col("branch") / fan_in).alias("branch")
        ).agg(merged_hits.alias("hits"))
        n_shards = math.ceil(n_shards / fan_in)

    hits = sort_array("hits")
    if exclude_self:
        hits = F.filter(hits, lambda hit: hit["vec_id"] != col("query_id"))
    return candidates.select("query_id", posexplode(F.slice(hits, 1, k))).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        (-col("col.negated_score")).alias("score"),
    )
