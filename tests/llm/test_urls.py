import random
import re

from claimlens.llm import queries
from claimlens.llm.frames import read
from claimlens.llm.urls import (
    count_rule_tokens,
    index_rules,
    apply_url_rules,
    create_rule_table,
)
from tests.compare import sorted_values, values
from tests.llm.samples import assert_matches_statement, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string"


def matches_pattern(pattern, target):
    """Match a URL rule pattern against the target by translating it to a regex, without using the token index."""
    start = r"^(?:[^/?]*\.)?" * pattern.startswith("||")
    end = r"\Z" * pattern.endswith("|")
    wildcards = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|^|\Z)"}
    body = "".join(wildcards.get(char, re.escape(char)) for char in pattern.strip("|"))
    return re.search(start + body + end, target, re.DOTALL)


def brute_force_verdict(url):
    """Return a URL's host, path, matching site rule and verdict using a linear scan of the rules."""
    host, path, query = re.match(
        "([^/?#]*)([^?#]*)([^#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    for verdict, rule in sorted(queries.SITE_RULES, key=lambda entry: -len(entry[1])):
        domain, _, path_prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}"):
            return host, path, rule, verdict
    is_blocked = any(
        matches_pattern(pattern, host + path + query)
        for pattern in queries.BLOCKED_PATTERNS
    )
    return host, path, None, "block" if is_blocked else "allow"


def test_verdicts_match_sql_and_python(spark, sample_dir, folder_of):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org/",
        "http://EXAMPLE.Org/es/x",
        "http://example.org/ES/",
    ]
    urls += [
        "http://example.org",
        "http://example.org?x=/es/",
        "http://badexample.org/es/",
        "http://example.org:80/es/",
    ]
    urls += [
        "http://a.net/x.org/",
        "http://a.net?u=http://b.org/",
        "http://a.com/de",
        "http://a.com/de/#x",
        "a://\xc9.org/",
    ]
    urls += [
        "http://casino.com/fr/",
        "http://casinos.net/",
        "http://a.net/x.exe#y",
        "http://a.org/\n",
        "http://a.org\n/",
    ]
    urls += ["http://x.example.org/en/1" + "/a" * 100_000]
    urls += [url for (url,) in values(read(spark, sample_dir, "pages"), "url")]
    input_dir = folder_of(pages=spark.createDataFrame(enumerate(urls), PAGES_SCHEMA))
    verdicts_df = queries.url_verdicts(spark, input_dir)
    assert_matches_statement(verdicts_df, "url_verdicts", input_dir, "pages")
    assert sorted_values(verdicts_df) == [
        (page_id, *brute_force_verdict(url)) for page_id, url in enumerate(urls)
    ]


def test_indexed_rule_lookup_matches_brute_force(sharded):
    rng = random.Random(1)

    def generate_text(alphabet, max_fragments):
        return "".join(rng.choices(alphabet, k=rng.randint(2, max_fragments)))

    fragments = ["ab", "a", "b", "c1", ".", "/", "-", "(", "+", "\\"]
    patterns = {
        rng.choice(["", "||"])
        + generate_text([*fragments, "*", "^"], 6)
        + rng.choice("|__")[:1]
        for _ in range(400)
    }
    rules = [
        (rng.choice(["allow", "block"]), pattern.rstrip("_"), rng.randint(0, 1))
        for pattern in sorted(patterns)
    ]
    targets = [generate_text(fragments, 10) for _ in range(400)] + ["a.b/c1"] * 200
    pages_df = sharded.createDataFrame(
        [(i, f"x://{target}") for i, target in enumerate(targets)], PAGES_SCHEMA
    )
    rules_df = sharded.createDataFrame(
        rules * 2 + [("block", None, 9)], "verdict string, pattern string, priority int"
    )
    verdicts_df = apply_url_rules(
        with_clashing_columns(pages_df, "token", "verdict", "_target"),
        rules_df,
        default="review",
    )

    def classify(target):
        matching_rules = [rule for rule in rules if matches_pattern(rule[1], target)]
        return max(
            matching_rules,
            key=lambda rule: (rule[2], len(rule[1]), *rule),
            default=("review", None),
        )[:2]

    assert [
        row[1:] for row in sorted_values(verdicts_df, "page_id", "verdict", "pattern")
    ] == list(map(classify, targets))


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules_df = create_rule_table(
        spark,
        [
            ("block", "||shop.example.org/en/1"),
            ("block", "/ad*/img/"),
            ("block", "track"),
        ],
    )
    counts_df = spark.createDataFrame(
        [("shop", 5), ("example", 90), ("org", 80), ("en", 70), ("img", 99)],
        ["token", "count"],
    )
    assert sorted_values(index_rules(rules_df, counts_df), "token") == [
        ("",),
        ("img",),
        ("shop",),
    ]


def test_counts_only_tokens_used_in_rules(sharded):
    rules_df = create_rule_table(
        sharded, [("block", "||shop.example/a*"), ("allow", "/shop/")]
    )
    tokens = ["shop"] * 200 + ["example", "a", "other"]
    page_tokens_df = sharded.createDataFrame(
        enumerate(tokens), "page_id bigint, token string"
    )
    assert sorted_values(count_rule_tokens(rules_df, page_tokens_df, "page_id")) == [
        ("example", 1),
        ("shop", 200),
    ]


def test_handles_empty_rules_or_pages(spark):
    pages_df = spark.createDataFrame([(None, "http://a.example/")] * 2, PAGES_SCHEMA)
    assert (
        values(apply_url_rules(pages_df, create_rule_table(spark, [])), "verdict")
        == [("allow",)] * 2
    )
    assert (
        apply_url_rules(
            pages_df.limit(0), create_rule_table(spark, [("block", "*")])
        ).count()
        == 0
    )
