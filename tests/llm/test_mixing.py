import re
from collections import Counter

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from claimlens.llm import queries
from claimlens.llm.frames import read
from claimlens.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    plan_mix,
    materialize_doc_sizes,
)
from tests.compare import sorted_values, values
from tests.llm.samples import documents, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight int"


def redistribute_budget(sizes, weights):
    targets, budget, uncapped = {}, 1.5 * sum(sizes.values()), set(sizes)
    while True:
        targets |= {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not capped:
            return targets
        targets, budget, uncapped = (
            targets | capped,
            budget - sum(capped.values()),
            uncapped - set(capped),
        )


def test_weights_cycle_by_code_point_with_null_last(sharded):
    sources = ["b", None, "\U0001f600", "\N{REPLACEMENT CHARACTER}", "B", "", "b"]
    weights = cyclic_weights(
        sharded.createDataFrame([(source,) for source in sources], "source string"),
        (5, 2, 1),
    )
    assert dict(values(weights)) == {
        "": 5,
        "B": 2,
        "b": 1,
        sources[3]: 5,
        sources[2]: 2,
        None: 1,
    }


def test_excess_budget_is_redistributed_and_mix_approximates_targets(
    sharded, folder_of
):
    counts = {"a": 100, "b": 2900, "c": 9000, "d": 9000, "e": 4000, None: 3000}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = sharded.createDataFrame(
        [(i, source, "w\n " * (1 + i % 5)) for i, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )
    mix = queries.source_mix(sharded, folder_of(documents=docs))
    targets = redistribute_budget(
        {source: 3 * count for source, count in counts.items()},
        dict(zip(counts, (5, 2, 1) * 2)),
    )
    for source, size, target, sampled_size in values(
        mix.groupBy("source", "source_size", "target").sum("taken")
    ):
        assert size == 3 * counts[source] and target == pytest.approx(targets[source])
        assert sampled_size == pytest.approx(target, rel=0.03)
    assert (
        mix.filter(
            "taken > 2 * size OR abs(copies - target / source_size) >= 1"
        ).count()
        == 0
    )


def test_sample_corpus_mix_matches_python_reference(spark, sample_dir):
    rows = sorted_values(
        read(spark, sample_dir, "documents"), "doc_id", "source", "text"
    )
    docs = [
        (doc_id, source, len(re.findall(r"[^ \t-\r]+", text)))
        for doc_id, source, text in rows
    ]
    totals = Counter()
    for _, source, size in docs:
        totals[source] += size
    targets = redistribute_budget(
        totals, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(totals))}
    )
    # Spark hashes its arguments sequentially from seed 42; the first argument is the 32-bit MixConfig seed (0).
    seed = xxh64_intdigest(bytes(4), 42)

    def build_expected_row(doc_id, source, size):
        base_copies, fraction = divmod(targets[source] / totals[source], 1)
        copies = base_copies + (
            xxh64_intdigest(str(doc_id).encode(), seed) / 2**64 < fraction
        )
        return (
            doc_id,
            size,
            totals[source],
            pytest.approx(targets[source]),
            size * copies,
            source,
            copies,
        )

    assert sorted_values(queries.source_mix(spark, sample_dir)) == [
        build_expected_row(*document) for document in docs
    ]


def test_sampling_depends_on_seed_but_not_row_order(spark):
    docs = documents(spark, ["w"] * 400)
    weights = spark.createDataFrame([("web", 1)], WEIGHTS_SCHEMA)
    sampled = sorted_values(mix_sources(docs, weights))
    assert 560 < len(sampled) < 640
    assert sampled == sorted_values(mix_sources(docs.repartition(7), weights))
    assert sampled != sorted_values(mix_sources(docs, weights, MixConfig(seed=1)))


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, "a", "w " * 200_000),
        (None, "a", None),
        (2, "a", "w"),
        (2, "a", "w"),
        (3, "blank", ""),
        (4, "z", "w"),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "size", "copies", "RATE", "col"
    )
    weights = spark.createDataFrame(
        [("a", 1), ("a", 1), ("blank", 1), ("z", None), ("absent", 9)], WEIGHTS_SCHEMA
    )
    mixed = mix_sources(docs, weights, MixConfig(scale=10, max_repeats=3))
    assert mixed.columns == docs.columns
    assert sorted_values(mixed.groupBy("doc_id", "size").count()) == [
        (None, "mine", 3),
        (1, "mine", 3),
        (2, "mine", 6),
    ]


def test_plan_from_materialized_sizes_matches_plan_from_texts(spark):
    rows = [(None, "a", "w " * count) for count in range(40)] + [
        (1, None, None),
        (2, None, "w w"),
        (2, None, "w w"),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    columns = ("doc_id", "source", "size", "target", "copies")
    weights = cyclic_weights(docs, [1])
    plan_from_sizes = plan_mix(materialize_doc_sizes(docs), weights, size=col("size"))
    assert sorted_values(plan_from_sizes, *columns) == sorted_values(
        plan_mix(docs, weights), *columns
    )


def test_supports_custom_size_column_and_empty_corpus(spark):
    docs = documents(spark, ["abcd"])
    empty_docs = documents(spark, [])
    assert values(
        plan_mix(docs, cyclic_weights(docs, [1]), size=col("n_chars")), "target"
    ) == [(6.0,)]
    assert mix_sources(empty_docs, cyclic_weights(empty_docs, [1])).count() == 0
