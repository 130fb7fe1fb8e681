import hashlib
import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import bitwise_not, col, isnull

from claimlens.llm import queries
from claimlens.llm.frames import read
from claimlens.llm.resampling import (
    Draw,
    Features,
    importance_weights,
    rank_draws,
    resample,
)
from claimlens.llm.resampling.radix import rank_by_radix_sort
from tests.compare import sorted_values, values
from tests.llm.samples import documents, plain_words, prose, with_clashing_columns

OUTPUT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def brute_force_resampling(
    docs, targets, longest=1, buckets=10_000, percent=10, min_words=20, seed=2024
):
    def hash_ngrams(text):
        words = plain_words(text)
        ngrams = [
            words[start : start + n]
            for n in range(1, longest + 1)
            for start in range(len(words) - n + 1)
        ]
        return [zlib.crc32(" ".join(ngram).encode()) % buckets for ngram in ngrams]

    features_by_doc = {doc_id: hash_ngrams(text) for doc_id, text in docs}
    corpus_freq = Counter(
        bucket for features in features_by_doc.values() for bucket in features
    )
    target_freq = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    corpus_size = corpus_freq.total() + buckets
    target_size = target_freq.total() + buckets
    ratios = {
        b: (target_freq[b] + 1) * corpus_size / ((corpus_freq[b] + 1) * target_size)
        for b in corpus_freq
    }
    rows = {}
    for doc_id, features in features_by_doc.items():
        weight = sum(
            math.floor(1000 * math.log(ratios[bucket])) for bucket in features
        ) // max(len(features), 1)
        uniform = (
            int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        rows[doc_id] = (
            len(features),
            weight,
            weight + math.floor(-1000 * math.log(-math.log(uniform))),
        )
    eligible = sorted(
        (-rows[doc_id][2], doc_id)
        for doc_id, text in docs
        if len(plain_words(text)) >= min_words
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(
            eligible[: len(eligible) * percent // 100], 1
        )
    }
    return sorted((doc_id, *row, ranks.get(doc_id)) for doc_id, row in rows.items())


def test_resampling_matches_brute_force_on_sample_corpus(spark, sample_dir):
    docs = values(read(spark, sample_dir, "documents"), "doc_id", "text")
    targets = [text for (text,) in values(read(spark, sample_dir, "benchmark"), "text")]
    result_df = queries.importance_draws(spark, sample_dir)
    assert result_df.dtypes == [(name, "bigint") for name in OUTPUT_COLUMNS]
    assert sorted_values(result_df) == brute_force_resampling(docs, targets)


def test_handles_ngrams_edge_case_texts_and_tied_scores(sharded):
    texts = [
        None,
        "",
        "?! \n",
        "Caf\xc9 CAF\xe9_x\xa0y \U0001f600",
        prose(1, 200_000),
        "one two",
        *["a b c"] * 1500,
    ]
    docs = [((i - 700) * 2**53, text) for i, text in enumerate(texts)]
    df = with_clashing_columns(
        sharded.createDataFrame(docs, "doc_id bigint, text string"),
        "weight",
        "rank",
        "row",
    )
    targets = [None, "A, b", "one two one"]
    weighted_df = importance_weights(
        df, documents(sharded, targets), Features(longest=3, buckets=97)
    )
    expected = brute_force_resampling(
        docs, targets, longest=3, buckets=97, percent=90, min_words=3, seed=7
    )
    assert len({row[3] for row in expected}) < len(expected) - 100
    assert (
        sorted_values(
            rank_draws(weighted_df, Draw(percent=90, min_words=3, seed=7)),
            *OUTPUT_COLUMNS,
        )
        == expected
    )


def test_null_ids_are_not_sampled_and_duplicates_get_consecutive_ranks(spark):
    docs_df = spark.createDataFrame(
        [(None, "a"), (1, "a"), (1, "a")], "doc_id bigint, text string"
    )
    ranked_df = rank_draws(
        importance_weights(docs_df, documents(spark, [])),
        Draw(percent=100, min_words=0),
    )
    actual = sorted_values(ranked_df, "doc_id", isnull("score"), "rank")
    assert actual == [(None, True, None), (1, False, 1), (1, False, 2)]


def test_sample_is_biased_towards_target_and_preserves_columns(spark):
    rng = random.Random(1)
    target_vocab = prose(1, 50).split()
    other_vocab = prose(2, 50).split()
    texts = [
        " ".join(rng.choices(other_vocab if i % 5 else target_vocab, k=30))
        for i in range(500)
    ]
    docs_df = with_clashing_columns(documents(spark, texts), "score", "rank")
    sampled_df = resample(docs_df, documents(spark, [" ".join(target_vocab)] * 200))
    assert sampled_df.columns == docs_df.columns and sampled_df.count() == 50
    assert sampled_df.filter("doc_id % 5 = 0").count() >= 45


def test_empty_corpus_returns_empty_sample(spark):
    assert resample(documents(spark, []), documents(spark, ["a"])).isEmpty()


@pytest.mark.parametrize("digit_bits, rows_per_block", [(3, 7), (16, 10_000)])
def test_radix_ranks_match_stable_sort(sharded, digit_bits, rows_per_block):
    rng = random.Random(digit_bits)
    rows = [
        (rng.choice([None, 0, 0, rng.randint(-20, 20)]), rng.randint(5, 12), n)
        for n in range(600)
    ]
    df = sharded.createDataFrame(rows, "a bigint, b int, place bigint")
    ranked_df, row_count = rank_by_radix_sort(
        df, [col("a"), bitwise_not("b")], "digit", digit_bits, rows_per_block
    )
    expected = sorted(rows, key=lambda row: (row[0] is None, row[0], -row[1]))
    assert row_count == len(rows)
    assert sorted_values(ranked_df, "digit", "a", "b", "place") == [
        (rank, *row) for rank, row in enumerate(expected, 1)
    ]
