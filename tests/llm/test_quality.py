import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col, floor, lit, pmod, when, xxhash64

from claimlens.llm import queries
from claimlens.llm.binomial import lower_tail, upper_bound
from claimlens.llm.frames import read
from claimlens.llm.quality import (
    RiskPolicy,
    calibrate,
    apply_quality_rules,
    keep_good,
    measure,
)
from tests.compare import sorted_values, values
from tests.llm.samples import (
    assert_matches_statement,
    documents,
    prose,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
SYMBOLS_ONLY_POLICY = RiskPolicy(cutoffs={"symbols_per_word": (0.8, 0.3, 0.1)})


def exact_binomial_cdf(k, n, rate):
    rate = Fraction(rate).limit_denominator(10**12)
    return float(
        sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
    )


def make_labelled_documents(spark, groups):
    """Return 20-word documents with quality metrics, and their labels, from (lang, n_symbols, quality, count)."""
    rows = [
        (lang, n_symbols, quality)
        for lang, n_symbols, quality, count in groups
        for _ in range(count)
    ]
    docs = [
        (doc_id, prose(doc_id, 20) + "#" * n_symbols, lang)
        for doc_id, (lang, n_symbols, _) in enumerate(rows)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, row[2]) for doc_id, row in enumerate(rows)], LABELS_SCHEMA
    )
    return (
        measure(spark.createDataFrame(docs, "doc_id bigint, text string, lang string")),
        labels_df,
    )


def test_binomial_tails_and_bounds_match_exact_cdf(spark):
    cases = [
        (0, 1, 0.5),
        (0, 200, 0.05),
        (3, 19, 0.4),
        (7, 300, 0.05),
        (21, 60, 0.5),
        (430, 900, 0.5),
    ]
    k, n = col("k"), col("n")
    cases_df = spark.createDataFrame(cases, "k bigint, n bigint, rate double")
    for case, (tail, bound) in zip(
        cases,
        values(cases_df, lower_tail(k, n, col("rate")), upper_bound(k, n, lit(0.01))),
    ):
        assert tail == pytest.approx(exact_binomial_cdf(*case), rel=1e-9)
        assert exact_binomial_cdf(*case[:2], bound) == pytest.approx(0.01, rel=1e-6)


def test_lower_tail_matches_normal_approximation_for_large_n(spark):
    k = round(5e7 - 2 * math.sqrt(1e9 * 0.05 * 0.95))
    ((tail,),) = values(
        spark.range(1), lower_tail(lit(k).cast("bigint"), lit(10**9), lit(0.05))
    )
    assert tail == pytest.approx(0.02275, rel=1e-3)


def brute_force_counts(text):
    word_regex = r"[^ \t-\r]+"
    words = re.findall(word_regex, text)
    lines = [line for line in text.split("\n") if re.search(word_regex, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeated, len(words) < 10 or 100 * n_repeated > 20 * len(words)


def test_counts_match_sql_and_python_on_edge_case_and_random_texts(spark, folder_of):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "#",
        "\U0001f600",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\xa0",
    ]
    texts = [
        None,
        "",
        " \n\n ",
        "a a a a a",
        "a a a a a a",
        "x\n\nx\n \n \nx ",
        prose(1, 30_000) * 2,
        "b " * 20_000,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(100)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randint(5, 60))) for _ in range(100)]
    input_dir = folder_of(
        documents=documents(spark, texts),
        labels=spark.createDataFrame([], LABELS_SCHEMA),
    )
    result_df = queries.document_quality(spark, input_dir)
    assert_matches_statement(result_df, "document_counts", input_dir, "documents")
    actual_counts = sorted_values(result_df.drop("kept", "rules"))
    assert actual_counts == [
        (doc_id, *brute_force_counts(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert all(
        is_kept != base_failed
        for is_kept, base_failed in values(result_df, "kept", "base_failed")
    )


def test_calibration_selects_best_cutoff_within_risk_bound_per_stratum(sharded):
    groups = [
        *[("clean", 0, 1, 150), ("clean", 4, 0, 20), ("clean", 2, None, 1)],
        # A cutoff of 0.1 would reject more bad documents than good ones, but its false rejection rate is too high.
        *[
            ("code", 0, 1, 140),
            ("code", 4, 1, 10),
            ("code", 4, 0, 50),
            ("code", 10, 0, 20),
        ],
        *[("rare", 0, 1, 30), ("rare", 20, 0, 30)],
        *[(None, 0, 1, 150), (None, 20, 0, 5)],
    ]
    metrics_df, labels_df = make_labelled_documents(sharded, groups)
    cutoffs_df = calibrate(
        metrics_df.union(metrics_df), labels_df.union(labels_df), SYMBOLS_ONLY_POLICY
    )
    assert sorted_values(
        cutoffs_df,
        "lang",
        "cutoffs.symbols_per_word",
        "n_good",
        "good_rejected",
        "bad_rejected",
    ) == [
        (None, 0.8, 150, 0, 5),
        ("clean", 0.1, 150, 0, 20),
        ("code", 0.3, 150, 0, 20),
    ]
    corrected_alpha = 0.1 / (4 * 3)
    assert cutoffs_df.first()["false_rejection_bound"] == pytest.approx(
        1 - corrected_alpha ** (1 / 150)
    )
    rejected_df = (
        apply_quality_rules(metrics_df, cutoffs_df)
        .filter(~col("kept"))
        .groupBy("lang", "n_symbols")
        .count()
    )
    assert sorted_values(rejected_df) == [
        (None, 20, 5),
        ("clean", 4, 20),
        ("code", 10, 20),
    ]


def test_calibration_corrects_for_multiple_testing_across_strata(spark):
    """Good documents exceed the cutoff just over 5% of the time. Without correction, about 20 strata would pass."""
    is_good = col("id") % 4 > 0
    hash_bucket = pmod(xxhash64("id"), lit(1000))
    labelled_df = spark.range(300 * 400).select(
        col("id").alias("doc_id"),
        floor(col("id") / 400).alias("lang"),
        lit(20).alias("n_words"),
        when(is_good & (hash_bucket >= 51), 0).otherwise(20).alias("n_symbols"),
        is_good.cast("int").alias("quality"),
    )
    assert calibrate(labelled_df, labelled_df, SYMBOLS_ONLY_POLICY).count() == 0


def test_holdout_predictions_match_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    labels_df = read(spark, input_dir, "labels")
    is_holdout = col("doc_id") % 4 == 0
    metrics_df = measure(
        read(spark, input_dir, "documents").join(labels_df, "doc_id")
    ).cache()
    result_df = apply_quality_rules(
        metrics_df.filter(is_holdout),
        calibrate(metrics_df, labels_df.filter(~is_holdout)),
    )
    keep_rates = dict(
        values(
            result_df.filter("NOT base_failed")
            .groupBy("quality")
            .agg(avg(col("kept").cast("int")))
        )
    )
    metrics_df.unpersist()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_filter_preserves_rows_with_conflicting_column_names(sharded):
    docs_df = with_clashing_columns(
        documents(sharded, [prose(1, 10), prose(2, 9), None]),
        "kept",
        "N_WORDS",
        "cutoffs",
    )
    filtered_df = keep_good(
        docs_df.union(docs_df),
        sharded.createDataFrame([(None, 1), (7, 0), (0, None)], LABELS_SCHEMA),
    )
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df) == values(docs_df.filter("doc_id = 0")) * 2


def test_empty_corpus_returns_no_rows(spark):
    assert (
        keep_good(
            documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
        ).count()
        == 0
    )
