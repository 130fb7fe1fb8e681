import math
import random

import pytest

from claimlens.llm import queries
from claimlens.llm.search import quantize, top_k
from tests.compare import sorted_values, values
from tests.llm.samples import assert_matches_statement, with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_rows, corpus, k):
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(map(math.prod, zip(query, vector))), key)
            for key, vector in corpus
            if key != query_id
        )
        yield from (
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(scored[:k], 1)
        )


def test_nearest_embeddings_match_sql_on_sample_data(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_statement(result_df, "nearest_embeddings", sample_dir, "embeddings")


@pytest.mark.parametrize("k", [3, 500])
def test_top_k_breaks_ties_across_blocks_shards_and_merge_levels(sharded, k):
    rng = random.Random(1)
    rows = [
        (key, [1, 1, 1] if key % 3 == 0 else rng.choices(range(-2, 3), k=3))
        for key in range(-60, 140)
    ]
    vectors_df = with_clashing_columns(
        sharded.createDataFrame(rows, VECTORS_SCHEMA), "shard", "block", "hits"
    )
    result_df = top_k(
        vectors_df.filter("vec_id % 5 = 0"),
        vectors_df,
        k,
        values_per_side=100,
        fan_in=2,
    )
    assert sorted_values(result_df) == list(brute_force_top_k(rows[::5], rows, k))


def test_top_k_handles_ragged_vectors_nulls_and_duplicate_ids(spark):
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1]),
        (3, []),
        (4, [0, 5, 9]),
        (5, [2**30 + 1, 1]),
    ]
    invalid_rows = [
        (None, [1, 1]),
        (6, None),
        (7, [1, None]),
        (4, [0, 4]),
        (4, [0, 5, 9]),
    ]
    vectors_df = spark.createDataFrame(valid_rows + invalid_rows, VECTORS_SCHEMA)
    assert sorted_values(top_k(vectors_df, vectors_df, 10)) == list(
        brute_force_top_k(valid_rows, valid_rows, 10)
    )


def test_scores_saturate_and_self_matches_can_be_included(spark):
    vectors_df = spark.createDataFrame([(1, [2**62]), (2, [-(2**63)])], VECTORS_SCHEMA)
    result_df = top_k(
        vectors_df.filter("vec_id = 1"), vectors_df, 2, exclude_self=False
    )
    assert sorted_values(result_df) == [(1, 1, 1, 2**63 - 1), (1, 2, 2, 1 - 2**63)]


def test_quantize_floors_values_and_returns_null_for_non_finite_input(spark):
    rows = [
        ([-0.001, 0.5],),
        ([],),
        (None,),
        ([None],),
        ([math.nan],),
        ([0.1, -math.inf],),
    ]
    quantized = values(
        spark.createDataFrame(rows, "embedding array<float>"), quantize("embedding", 64)
    )
    assert quantized == [([-1, 32],), ([],), *[(None,)] * 4]


def test_empty_queries_or_corpus_return_no_rows(spark):
    vectors_df = spark.createDataFrame([(1, [1])], VECTORS_SCHEMA)
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert (
        top_k(vectors_df, empty_df, 3).count()
        == top_k(empty_df, vectors_df, 3).count()
        == 0
    )
