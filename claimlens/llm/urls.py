"""Rule-based URL filtering whose cost is nearly independent of the number of rules.

Each rule is indexed by the literal token in its pattern that appears in the fewest URLs. Joining a URL's tokens to
this inverted index yields a few candidate rules, and only those are evaluated as regular expressions.

Patterns are matched case-sensitively against the lowercased host followed by the path and query:

    ||   as a prefix, anchors the match to the start of the host or of one of its labels
    *    matches any text
    ^    matches one character that is not an ASCII letter or digit, or either end of the URL
    |    as a suffix, anchors the match to the end of the URL
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
)

from claimlens.llm.columns import ascii_lower, extract_matches, empty_if_null
from claimlens.llm.frames import join_lookup
from claimlens.operators.frames import unique_column_name
from claimlens.operators.joins import skew_join, skew_semi_join
from claimlens.sources.scratch import materialize

_URL = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN = "[A-Za-z0-9]++"
# Exclude tokens next to a wildcard or an unanchored end of the pattern, which may match only part of a URL token.
_WHOLE_TOKEN = f"(?<=[^A-Za-z0-9*]){_TOKEN}(?=[^*])"
# Fallback index key for rules without a whole token. It is added to every URL's tokens.
_WILDCARD_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]], priority: int = 0
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, pattern) pairs. Prefer reading long lists from files."""
    entries = [
        struct(lit(verdict).alias("verdict"), lit(pattern).alias("pattern"))
        for verdict, pattern in rules
    ]
    rule_array = array(*entries).cast("array<struct<verdict:string,pattern:string>>")
    return (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .withColumn("priority", lit(priority))
    )


def _pattern_to_regex(pattern: Column) -> Column:
    body = regexp_replace(pattern, r"\A\|\||\|\z", "")
    body = regexp_replace(body, r"[\\.\[\]{}()+?$|]", r"\\$0")
    body = regexp_replace(body, r"\*+", ".*?")
    body = replace(body, lit("^"), lit(r"(?:[^A-Za-z0-9]|\A|\z)"))
    start_anchor = when(pattern.startswith("||"), r"\A(?:[^/?]*\.)?")
    end_anchor = when(pattern.endswith("|") & (pattern != "||"), r"\z")
    return concat_ws("", lit("(?s)"), start_anchor, body, end_anchor)


def _extract_whole_tokens() -> Column:
    return extract_matches(col("pattern"), _WHOLE_TOKEN)


def count_rule_tokens(
    rules: DataFrame, url_tokens: DataFrame, spread_by: str
) -> DataFrame:
    """Count the rows of `url_tokens` per `token`, only for tokens that could serve as a rule's index key."""
    rule_tokens = materialize(
        rules.select(explode(_extract_whole_tokens()).alias("token"))
    )
    return (
        skew_semi_join(url_tokens, rule_tokens, "token", spread_by=spread_by)
        .groupBy("token")
        .count()
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Index each distinct rule by its rarest `token` according to `token_counts` (`token`, `count`) and add `regex`.

    Rules with a null field are dropped.
    """
    rule_cols = ["pattern", "verdict", "priority"]
    exploded = (
        rules.select(*rule_cols)
        .dropna()
        .withColumn("token", explode_outer(_extract_whole_tokens()))
    )
    counted = skew_join(
        exploded.fillna(_WILDCARD_TOKEN, "token"),
        token_counts,
        "token",
        "left",
        spread_by="pattern",
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    indexed = counted.groupBy(rule_cols).agg(min_by("token", sort_key).alias("token"))
    return indexed.withColumn("regex", _pattern_to_regex(col("pattern")))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the matched `pattern` (or null) and its `verdict` (or `default`) to pages (`page_id`, `url`).

    `rules` has `pattern`, `verdict` and `priority`. The highest priority takes precedence, then the longest pattern,
    then block over allow. Rules with a null field are ignored. The host runs from the first `://` to `/`, `?` or `#`,
    including the port; a null URL or one without `://` has an empty host and path. Duplicate rows are preserved, and
    the added columns overwrite existing columns of the same name.
    """
    host, path, query = (
        regexp_extract(empty_if_null("url"), _URL, group) for group in (1, 2, 3)
    )
    url_key = unique_column_name("_target", pages)
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    parsed = parsed.withColumn(url_key, concat("host", "path", query))

    tokens = array_append(
        array_distinct(extract_matches(col(url_key), _TOKEN)), _WILDCARD_TOKEN
    )
    url_tokens = parsed.select(url_key, explode(tokens).alias("token"))
    rule_index = materialize(
        index_rules(rules, count_rule_tokens(rules, url_tokens, spread_by=url_key))
    )
    matches = skew_join(url_tokens, rule_index, "token", spread_by=url_key).filter(
        regexp_like(url_key, "regex")
    )

    rank = struct(
        "priority", length("pattern"), col("verdict") == "block", "pattern", "verdict"
    )
    top_rules = (
        matches.groupBy(url_key)
        .agg(F.max(rank).alias("rule"))
        .select(url_key, "rule.pattern", "rule.verdict")
    )
    with_verdict = join_lookup(parsed, top_rules, url_key, spread_by="page_id").drop(
        url_key
    )
    return with_verdict.withColumn("verdict", coalesce("verdict", lit(default)))
