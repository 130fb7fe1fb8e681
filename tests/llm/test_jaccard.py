import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from claimlens.llm import queries
from claimlens.llm.frames import read
from claimlens.llm.jaccard import (
    Limits,
    Similarity,
    count_links,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from claimlens.llm.jaccard.routing import Router, unpack
from claimlens.llm.jaccard.signatures import prefix_signatures
from claimlens.sources.shipping import ship_library
from tests.compare import sorted_values
from tests.llm.samples import documents, prose, with_clashing_columns

SMALL_TASK_LIMITS = Limits(
    postings_per_task=400, documents_per_block=8, broadcast_ids=0, fan_out=8
)


def build_shingle_sets(texts, width=5):
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append(
            {" ".join(words[start : start + width]) for start in starts}
        )
    return shingle_sets


def brute_force_links(texts):
    """Return all index pairs with Jaccard similarity of at least 0.8, with their intersection and union sizes."""
    pairs = itertools.combinations(enumerate(build_shingle_sets(texts)), 2)
    pair_sizes = (
        (a, b, len(left & right), len(left | right)) for (a, left), (b, right) in pairs
    )
    return [
        (a, b, overlap, union)
        for a, b, overlap, union in pair_sizes
        if overlap and 100 * overlap >= 80 * union
    ]


def brute_force_clusters(texts, width=5, percent=80):
    shingle_sets, component = build_shingle_sets(texts, width), list(range(len(texts)))
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if component[a] != component[b] and 100 * min(
            len(left), len(right)
        ) >= percent * max(len(left), len(right), 1):
            if 100 * (overlap := len(left & right)) >= percent * (
                len(left) + len(right) - overlap
            ):
                low, high = sorted((component[a], component[b]))
                component = [low if label == high else label for label in component]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(component)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = rng.choices("xy", k=rng.randint(0, 1))
    return " ".join(words)


def generate_near_duplicate_texts():
    """Generate near-threshold clusters, a transitive chain, a shared passage, exact duplicates and very short texts."""
    rng = random.Random(1)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "oNE\t",
        "\xc9",
        "\xe9",
        "a b",
        "a\xa0b",
        "a b c d e",
        "a a a a a a a a",
    ]
    for seed, (n_words, n_docs) in enumerate(
        [(6, 10), (9, 20), (13, 20), (21, 30), (37, 40), (68, 150), (135, 60)]
    ):
        texts += [
            apply_random_edits(
                rng, prose(seed, n_words), rng.randint(0, 1 + n_words // 30)
            )
            for _ in range(n_docs)
        ]
    chain = prose(20, 400).split()
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 340, 5)]
    texts += [f"{prose(21, 50)} {prose(100 + i, i % 15)}" for i in range(80)]
    texts += [prose(22, 30)] * 100 + [
        " ".join(rng.choices("ab", k=rng.randint(4, 70))) for _ in range(100)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "limits", [Limits(), SMALL_TASK_LIMITS], ids=["whole", "tiled"]
)
def test_groups_match_brute_force(sharded, limits):
    texts = generate_near_duplicate_texts()
    assert sorted_values(
        near_duplicate_groups(documents(sharded, texts), limits=limits)
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize(
    "limits", [Limits(), SMALL_TASK_LIMITS], ids=["whole", "tiled"]
)
def test_each_similar_pair_of_distinct_texts_is_listed_once(spark, limits):
    texts = generate_near_duplicate_texts()
    representatives = [
        texts.index(text) if shingles else i
        for i, (text, shingles) in enumerate(zip(texts, build_shingle_sets(texts)))
    ]
    expected = [
        (a, b, n, union, n / union)
        for a, b, n, union in brute_force_links(texts)
        if (representatives[a], representatives[b]) == (a, b)
    ]
    pairs, membership = similar_pairs(documents(spark, texts), limits=limits)
    assert sorted_values(pairs) == expected
    assert sorted_values(membership, "doc_id", "representative") == list(
        enumerate(representatives)
    )


def test_link_counts_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    degrees = Counter(
        doc_id for link in brute_force_links(texts) for doc_id in link[:2]
    )
    link_counts = count_links(documents(spark, texts), limits=SMALL_TASK_LIMITS)
    assert sorted_values(link_counts) == [
        (*row, degrees[row[0]]) for row in brute_force_clusters(texts)
    ]


def test_pairs_and_link_counts_for_edge_case_rows(spark):
    long_text = prose(1, 50_000)
    words = prose(2, 104).split()
    rows = [
        (-(2**63), long_text),
        (2**63 - 1, long_text + " more"),
        (None, "b"),
        (1, "a"),
        (1, "b"),
        (1, "b"),
        (2, "B"),
    ]
    rows += [
        (3, " ".join(words)),
        (4, " ".join(words[:84])),
        (5, " ".join(words[21:])),
        (6, None),
        (7, ""),
        (8, "b"),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        "copies",
        "n_links",
        "a",
    )
    expected_pairs = [
        (-(2**63), 2**63 - 1, 49_996, 49_997),
        (1, 2, 1, 1),
        (3, 4, 80, 100),
    ]
    assert sorted_values(similar_pairs(docs).pairs.drop("jaccard")) == expected_pairs
    expected_counts = {
        -(2**63): 1,
        1: 2,
        2: 2,
        3: 1,
        4: 1,
        5: 0,
        6: 0,
        7: 0,
        8: 2,
        2**63 - 1: 1,
    }
    assert (
        dict(sorted_values(count_links(docs), "doc_id", "n_links")) == expected_counts
    )


def generate_template_variants(n_variants):
    """Generate templates and variants that mostly match only their template: unique or paired suffixes, word edits."""
    rng = random.Random(2)
    texts = [prose(seed, 100) for seed in range(4)]
    for i in range(n_variants):
        reworded = texts[3].split()
        for pos in rng.sample(range(4, 96, 5), 2):
            reworded[pos] = f"{i}-{pos}"
        texts += [
            f"{texts[0]} {prose(f'a{i}', 18)}",
            f"{texts[1]} {prose(f'b{i}', 8 + i % 32)}",
        ]
        texts += [f"{texts[2]} {prose(f'c{i // 2}', 17)} {i}", " ".join(reworded)]
    rng.shuffle(texts)
    return texts


def make_counting_similarity(spark):
    """Return a Similarity that counts pairwise comparisons, and the accumulator holding the count."""
    comparisons = spark.sparkContext.accumulator(0)

    class CountingSimilarity(Similarity):
        def links(self, *sizes):
            comparisons.add(1)
            return Similarity.links(self, *sizes)

    return CountingSimilarity(), comparisons


def test_template_variants_need_few_comparisons_per_document(spark):
    texts, (similarity, comparisons) = generate_template_variants(
        400
    ), make_counting_similarity(spark)
    groups = near_duplicate_groups(
        documents(spark, texts), similarity, Limits(documents_per_block=64)
    )
    assert sorted_values(groups) == brute_force_clusters(texts)
    assert len(texts) / 2 < comparisons.value < 4 * len(texts)


def test_similar_pairs_compares_variants_only_with_their_template(spark):
    texts = [prose(0, 100), *(f"{prose(0, 100)} {prose(i, 18)}" for i in range(1, 500))]
    similarity, comparisons = make_counting_similarity(spark)
    pairs, _ = similar_pairs(
        documents(spark, texts), similarity, Limits(documents_per_block=64)
    )
    assert sorted_values(pairs, "a", "b") == [(0, i) for i in range(1, 500)]
    assert comparisons.value == 499


def test_router_delivers_one_pack_per_route_when_routes_exceed_fan_out(spark):
    ship_library(spark)
    router = Router(("ids",), size=1000, fan_out=10)

    def route_batches(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield router.send(ids % 1000, {"ids": ids})

    sent = spark.range(-8000, 8000, numPartitions=16).mapInArrow(
        route_batches, router.schema
    )
    packs = router.deliver(sent).toArrow()
    delivered = [
        (key, pack["route"][0].as_py())
        for pack in packs.to_batches(1)
        for key in unpack(pack, "ids")
    ]
    assert sorted(delivered) == [(key, key % 1000) for key in range(-8000, 8000)]
    assert (sent.count(), len(packs)) == (160, 1000)


def test_custom_shingle_size_and_threshold(spark):
    texts = generate_near_duplicate_texts()
    groups = near_duplicate_groups(
        documents(spark, texts), Similarity(words=2, percent=55)
    )
    assert sorted_values(groups) == brute_force_clusters(texts, 2, 55)


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    texts = [
        text
        for _, text in sorted_values(
            read(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]
    assert sorted_values(
        queries.duplicate_groups(spark, sample_dir)
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_sets_share_a_signature_regardless_of_which_tokens_differ(percent):
    rng = random.Random(percent)
    similarity = Similarity(percent=percent)
    for _ in range(1500):
        union = rng.randint(1, 150)
        frequency_buckets = rng.choice([(1,), (6,), (20,), (6, 20), (1, 6, 20)])
        tokens = sorted(
            (rng.choice(frequency_buckets), rng.getrandbits(40)) for _ in range(union)
        )
        # In the worst case, all differing tokens sort first.
        differing = rng.sample(
            tokens[: rng.choice([union, similarity.slack(union)])],
            similarity.slack(union),
        )
        split = rng.randint(0, len(differing))
        sets = (
            [t for t in tokens if t not in excluded]
            for excluded in (differing[:split], differing[split:])
        )
        (size, signatures), (other_size, other_signatures) = (
            (len(s), prefix_signatures(len(s), 0, s, similarity)) for s in sets
        )
        assert any(
            max_size >= other_size and other_signatures.get(key, 0) >= size
            for key, max_size in signatures.items()
        )


def test_signature_count_is_linear_in_document_size_and_zero_for_unique_document():
    frequent_tokens = [
        (20, token) for token in sorted(random.Random(1).sample(range(2**40), 20_000))
    ]
    assert len(prefix_signatures(20_000, 0, frequent_tokens, Similarity())) < 4 * 20_000
    assert prefix_signatures(100, 21, frequent_tokens[:79], Similarity()) == {}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = prose(1, 100_000)
    words = prose(2, 104).split()
    rows = [
        (-(2**63), long_text),
        (2**63 - 1, long_text + " more"),
        (None, "no id"),
        (1, "a"),
        (1, "b"),
        (1, "b"),
        (2, "B"),
    ]
    # Of document 3's 100 shingles, document 4 shares exactly 80 (the threshold) and document 5 shares 79.
    rows += [
        (3, " ".join(words)),
        (4, " ".join(words[:84])),
        (5, " ".join(words[21:])),
        (6, None),
        (7, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs = with_clashing_columns(docs, "component_id", "count", "row")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in sorted_values(deduplicated, "doc_id")] == [
        -(2**63),
        1,
        3,
        5,
        6,
        7,
    ]
    assert deduplicated.filter(col("doc_id") == 1).first()["text"] == "b"


def test_empty_corpus_has_no_groups_or_links(spark):
    docs = documents(spark, [])
    assert all(
        result.isEmpty()
        for result in (
            near_duplicate_groups(docs),
            count_links(docs),
            *similar_pairs(docs),
        )
    )
