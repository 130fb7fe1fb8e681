"""The benchmark items in these tests are synthetic."""

import random
from collections import defaultdict

import pytest

from claimlens.llm import queries
from claimlens.llm.decontamination import Winnowing, drop_contaminated, find_overlaps
from claimlens.llm.decontamination.winnowing import hash_words
from claimlens.llm.words import tokenize_words
from tests.compare import sorted_values, values
from tests.llm.samples import (
    assert_matches_statement,
    documents,
    plain_words,
    prose,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(texts, items, window):
    ngram_index = defaultdict(set)
    for item_id, words in enumerate(map(plain_words, items)):
        width = min(window, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            ngram_index[tuple(words[start : start + width])].add(item_id)
    widths = set(map(len, ngram_index))
    for doc_id, words in enumerate(map(plain_words, texts)):
        ngrams = [
            (start, tuple(words[start : start + n]))
            for n in widths
            for start in range(len(words) - n + 1)
        ]
        hit_positions = {
            start + i
            for start, ngram in ngrams
            if ngram in ngram_index
            for i in range(len(ngram))
        }
        boundaries = sorted(hit_positions ^ {pos + 1 for pos in hit_positions})
        item_ids = sorted(
            {item_id for _, ngram in ngrams for item_id in ngram_index.get(ngram, ())}
        )
        yield doc_id, len(words), len(hit_positions), list(
            zip(boundaries[::2], boundaries[1::2])
        ), item_ids


def generate_contaminated_corpus():
    """Generate documents with partial, edited or uppercased quotes of varied-length items, some using only two words."""
    rng = random.Random(1)
    items = [
        None,
        "",
        "?!",
        "z " * 30,
        "\xc9t\xe9 \U0001f600",
        *(prose(seed, seed) for seed in range(1, 30)),
    ]
    items += [" ".join(rng.choices("ab", k=rng.randint(7, 14))) for _ in range(20)] + [
        items[-1]
    ] * 2
    texts = [
        None,
        "",
        "z " * 9,
        "z " * 500,
        "\xe9t\xe9 \U0001f600",
        "\xc9T\xe9,\U0001f600",
        *items,
    ]
    for i in range(400):
        words = plain_words(rng.choice(items))
        quote = words[rng.randint(0, 3) : rng.randint(8, 30)]
        if quote and i % 3 == 0:
            quote[rng.randrange(len(quote))] = "changed"
        uppercased = rng.choice(" _-").join(quote).upper()
        texts.append(f"{prose(100 + i, i % 4)} {uppercased}. " * (1 + i % 2))
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(100)] + [items[25]] * 300
    return texts, items


@pytest.mark.parametrize(
    "winnowing",
    [Winnowing(), Winnowing(gram=1, filter_bits=64), Winnowing(window=4)],
    ids=["usual", "full filter", "short windows"],
)
def test_spans_and_items_match_brute_force(sharded, winnowing):
    texts, items = generate_contaminated_corpus()
    overlaps = find_overlaps(
        documents(sharded, texts),
        sharded.createDataFrame(enumerate(items), ITEMS_SCHEMA),
        winnowing,
    )
    assert sorted_values(overlaps) == list(
        brute_force_contamination(texts, items, winnowing.window)
    )


def test_sample_corpus_overlaps_match_reference_query(spark, sample_dir):
    overlaps = queries.benchmark_overlaps(spark, sample_dir)
    assert_matches_statement(
        overlaps, "benchmark_overlaps", sample_dir, "documents", "benchmark"
    )
    assert 0 < overlaps.filter("contaminated").count() < 100


def test_fingerprints_match_per_window_selection():
    hashes = hash_words(tokenize_words(prose(1, 3000).encode()))
    winnowing = Winnowing()
    fingerprints = winnowing.select(hashes, 10)
    per_window = [
        value for value, start, end in zip(*fingerprints) for _ in range(start, end - 9)
    ]
    assert per_window == [
        winnowing.select(hashes[start : start + 10], 10).hashes[0]
        for start in range(2991)
    ]
    assert 0.35 < len(fingerprints.hashes) / len(per_window) < 0.45


def test_handles_null_and_duplicate_ids_long_texts_and_column_collisions(spark):
    long_text = prose(1, 100_000)
    short_text = prose(2, 10)
    null_id_text = prose(3, 10)
    items = spark.createDataFrame(
        [(1, long_text), (2, short_text), (2, short_text), (None, null_id_text)],
        ITEMS_SCHEMA,
    )
    rows = [
        (None, "clean"),
        (1, f"x {long_text}"),
        (2, short_text),
        (2, short_text),
        (2, "clean"),
        (3, f"{null_id_text} {'x ' * 90}"),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame([*rows, (4, None)], "doc_id bigint, text string"),
        "row",
        "scan",
    )
    items = with_clashing_columns(items, "doc_id", "scan")
    actual = sorted_values(find_overlaps(docs, items), "doc_id", "n_hit", "items")
    assert actual == [
        (None, 0, []),
        (1, 100_000, [1]),
        (2, 0, []),
        (2, 10, [2]),
        (2, 10, [2]),
        (3, 10, []),
        (4, 0, []),
    ]

    filtered = drop_contaminated(docs, items, tolerated_percent=10)
    assert filtered.columns == docs.columns and sorted_values(filtered, "doc_id") == [
        (None,),
        (3,),
        (4,),
    ]
    single_word_items = spark.createDataFrame([(1, "clean")], ITEMS_SCHEMA)
    assert sorted_values(drop_contaminated(docs, single_word_items), "doc_id") == [
        (1,),
        (3,),
        (4,),
    ]


def test_empty_tables(spark):
    assert values(
        find_overlaps(
            documents(spark, ["a b"]), spark.createDataFrame([], ITEMS_SCHEMA)
        )
    ) == [(0, 2, 0, [], [])]
    assert find_overlaps(
        documents(spark, []), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
