"""All addresses, numbers and keys in these tests are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from claimlens.llm import queries
from claimlens.llm.frames import read
from claimlens.llm.pii import Bootstrap, find_personal_data, redact_personal_data
from claimlens.llm.pii.patterns import with_background_counts
from tests.compare import sorted_values, values
from tests.llm.samples import documents, with_clashing_columns


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn_check(match):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn_check(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_identifiers(df):
    rows = df.collect()
    return {
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "identifier"
    }


def test_known_format_spans_match_brute_force(spark, sample_dir, folder_of):
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "\n",
        "\U0001f600",
        "0",
        "1",
        "25",
        "256",
        "000000000007",
    ]
    fragments += [
        "a@b.example",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "4111111111111111",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "+41111111111114",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    texts += [text for (text,) in values(read(spark, sample_dir, "documents"), "text")]
    rows = queries.personal_data(
        spark, folder_of(documents=documents(spark, texts))
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = brute_force_pii_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in expected)
        assert (
            ",".join(
                span
                for span in row.spans.split(",")
                if not span.startswith("identifier")
            )
            == serialized
        )
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PII_FORMATS] == [
            sum(span[0] == kind for span in expected) for kind in PII_FORMATS
        ]


def test_redaction_handles_long_tokens_and_many_spans(spark):
    texts = [
        "a" * 500_000 + " 1",
        "7" * 500_000,
        "x@" + "y." * 100_000 + "z",
        "\xe9 10.0.0.1, " * 30_000,
    ]
    redacted = sorted_values(
        redact_personal_data(documents(spark, texts)), "doc_id", "text"
    )
    assert [text for _, text in redacted] == [
        *texts[:2],
        "[EMAIL]",
        "\xe9 [IP], " * 30_000,
    ]


def test_bootstrap_iteratively_learns_patterns_and_identifiers_from_seeds(sharded):
    texts = [f"Reach me at: user{i}@mail.example today" for i in range(200)]
    texts += [f"Reach me at: QX-{i:05} today" for i in range(20)]
    texts += [f"Their badge QX-{i:05} expired" for i in range(20)]
    texts += [
        "Their badge ZZ9-SECOND expired",
        "unrelated QX-00001",
        "reach me at: 2024-01-15",
        "the part AB12345 broke",
    ]
    # Repeated occurrences of a single seed must not count as evidence for a pattern.
    texts += ["the part one@mail.example broke"] * 50
    docs = documents(sharded, texts)
    first_hop_ids = {f"QX-{i:05}" for i in range(20)}
    detected = find_personal_data(docs)
    assert collect_identifiers(detected) == first_hop_ids | {"ZZ9-SECOND"}
    assert collect_identifiers(
        detected.filter(col("text").startswith("unrelated"))
    ) == {"QX-00001"}
    assert (
        collect_identifiers(
            find_personal_data(docs, bootstrap=Bootstrap(max_iterations=1))
        )
        == first_hop_ids
    )


def test_custom_seeds_work_without_known_formats(spark):
    docs = documents(
        spark, [f"policy no. P{i:06} lapsed" for i in range(12)] + ["serial S123456"]
    )
    seeds = spark.createDataFrame(
        [(f"P{i:06}",) for i in range(10)] + [(None,)], "value string"
    )
    assert collect_identifiers(find_personal_data(docs, seeds)) == {
        f"P{i:06}" for i in range(12)
    }


def test_learns_patterns_from_high_entropy_keys_and_rejects_generic_patterns(spark):
    keys = [hashlib.sha1(bytes([i])).hexdigest() for i in range(20)]
    texts = [f'Set TOKEN = "{key}" there' for key in [*keys, "hunter22"]]
    texts += [f"ask the user{i}@mail.example" for i in range(20)] + [
        "ask the model AB12345 or the XY98765"
    ]
    texts += ["ask the cat, the dog and the bird"] * 30 + [
        "see a-long-title-of-2024-and-then-some-more-words"
    ]
    assert collect_identifiers(find_personal_data(documents(spark, texts))) == {
        *keys,
        "hunter22",
    }


def test_sample_corpus_identifiers_match_known_secrets(spark, sample_dir):
    docs = read(spark, sample_dir, "documents")
    secrets = {
        key
        for (text,) in values(docs, "text")
        for key in re.findall(r'(?i)token = "(\w+)"', text)
    }
    assert secrets and collect_identifiers(find_personal_data(docs)) == secrets


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_background_counts_cover_every_pattern_type(spark, max_broadcast):
    texts = [
        None,
        "",
        "Of THE cat, of the d\xf6g",
        "of the\ncat of the a1b2 of the me@mail.example",
        'key: "the" end',
    ]
    expected = {
        "the _": 2,
        "of the _": 2,
        "the _, of": 1,
        "of _": 5,
        'key: "_': 1,
        'key: "_" end': 1,
        "x _": 0,
        "end _": 0,
    }
    patterns = spark.createDataFrame(
        [(pattern,) for pattern in expected], "pattern string"
    )
    assert (
        dict(
            values(
                with_background_counts(patterns, documents(spark, texts), max_broadcast)
            )
        )
        == expected
    )


def test_bootstrap_follows_six_pattern_chain_and_scores_match_python_reference(spark):
    rng = random.Random(1)
    patterns = [f"{letter} _" for letter in "abcdefghijkl"]
    # Each pattern matches the previous one's new instances, enough seeds to score just below the threshold, and new instances.
    groups = [[f"{hop}-{i}" for i in range(6)] for hop in range(7)]
    seeds = [*groups[0], *(f"seed-{i}" for i in range(19))]
    mentions = [
        (patterns[hop], value)
        for hop in range(6)
        for value in groups[hop] + groups[hop + 1] + seeds[6:]
    ]
    mentions += [
        (rng.choice(patterns[6:]), rng.choice([*seeds, "odd-1", "odd-2"]))
        for _ in range(90)
    ]
    background_counts = Counter(dict(zip(patterns[6:], (0, 1, 2, 5, 20, 100))))

    instances = defaultdict(set)
    mention_counts = Counter(pattern for pattern, _ in mentions)
    for pattern, value in mentions:
        instances[pattern].add(value)
    accepted, prev_accepted = dict.fromkeys(seeds, 1.0), {}
    while len(accepted) > len(prev_accepted):
        means = {
            p: sum(accepted.get(value, 0) for value in matches) / (len(matches) + 2)
            for p, matches in instances.items()
        }
        scores = {
            p: mean * mention_counts[p] / (mention_counts[p] + background_counts[p])
            for p, mean in means.items()
        }
        trusted = {p: score for p, score in scores.items() if score >= 0.6}
        extracted = {
            value: trusted[p]
            for p in sorted(trusted, key=trusted.get)
            for value in instances[p]
        }
        accepted, prev_accepted = extracted | dict.fromkeys(seeds, 1.0), accepted
    assert set(groups[6]) <= set(accepted) and 6 < len(trusted) < 12

    docs = documents(
        spark, [p.replace("_", "word") for p in background_counts.elements()]
    )
    graph = Bootstrap().graph(
        spark.createDataFrame(mentions, "pattern string, instance string"), docs
    )
    learned = Bootstrap().learn(
        graph, spark.createDataFrame([(seed,) for seed in seeds], "instance string")
    )
    assert dict(values(learned.patterns)) == pytest.approx(trusted)
    assert dict(values(learned.instances)) == pytest.approx(accepted)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(sharded):
    rows = [
        (
            1,
            "\N{BYTE ORDER MARK}\U0001f600 a@b.example,10.0.0.1 end",
            "\N{BYTE ORDER MARK}\U0001f600 [EMAIL],[IP] end",
        ),
        (1, "root@10.0.0.1", "[EMAIL]"),
        (None, "+1 (555) 010-0199", "[PHONE]"),
        (None, "+1 (555) 010-0199", "[PHONE]"),
        (
            2,
            "4111-1111-1111-1111 or 4111-1111-1111-1112",
            "[CARD] or 4111-1111-1111-1112",
        ),
        (3, None, None),
        (4, "", ""),
    ]
    docs = sharded.createDataFrame(rows, "doc_id bigint, text string, expected string")
    docs = with_clashing_columns(docs, "spans", "_spans", "_digest", "kind")
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert sorted_values(redacted) == sorted_values(
        docs.withColumn("text", col("expected"))
    )


def test_empty_corpus_has_no_spans(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
