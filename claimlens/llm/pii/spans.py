"""Detect and redact PII spans in documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    md5,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from claimlens.llm.columns import let, empty_if_null, scan_left, substrings
from claimlens.llm.pii.bootstrap import Bootstrap
from claimlens.llm.pii.mentions import IDENTIFIER, mentions
from claimlens.llm.pii.patterns import PII_PREFILTER_PATTERN
from claimlens.operators.frames import unique_column_name
from claimlens.operators.joins import skew_join
from claimlens.sources.scratch import materialize


def _digest() -> Column:
    return md5(concat_ws(" ", F.hash("doc_id"), "text"))


def _spans_by_digest(
    docs: DataFrame, seeds: DataFrame | None, bootstrap: Bootstrap
) -> DataFrame:
    """Return the `digest` and `spans` of each document that contains PII."""
    candidate_docs = docs.filter(empty_if_null("text").rlike(PII_PREFILTER_PATTERN))
    # Use `inline_outer`: with `inline`, the optimizer adds a filter that recomputes the mentions.
    all_mentions = candidate_docs.select(
        _digest().alias("digest"), inline_outer(mentions(empty_if_null("text")))
    )
    all_mentions = materialize(all_mentions.dropna(subset="kind"))
    validated = all_mentions.filter(col("kind") != IDENTIFIER)
    candidates = all_mentions.filter(col("kind") == IDENTIFIER)

    seed_instances = all_mentions.filter("is_seed").select("instance")
    if seeds is not None:
        seed_instances = seed_instances.union(seeds.select(md5("value")).dropna())
    graph = bootstrap.graph(
        all_mentions.select(explode("patterns").alias("pattern"), "instance"),
        docs.select("text"),
    )
    learned = bootstrap.learn(graph, seed_instances)
    discovered = skew_join(
        candidates, learned.instances, "instance", "left_semi", spread_by="digest"
    )

    sorted_spans = sort_array(collect_set(struct("start", "rank", "end", "kind")))
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return validated.unionByName(discovered).groupBy("digest").agg(spans.alias("spans"))


def _with_spans(
    docs: DataFrame, spans_by_digest: DataFrame, output_col: str
) -> DataFrame:
    digest_col = unique_column_name("_digest", docs)
    joined = (
        docs.withColumn(digest_col, _digest())
        .drop(output_col)
        .join(spans_by_digest.toDF(digest_col, output_col), digest_col, "left")
    )
    return joined.drop(digest_col).withColumn(output_col, coalesce(output_col, array()))


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: Bootstrap = Bootstrap(),
    output_col: str = "spans",
) -> DataFrame:
    """Add `output_col`, an array of PII spans (`kind`, `start`, `end`) in code points, ordered by start and then kind.

    Emails, IP addresses, card numbers and phone numbers are detected by format. Together with tokens that look
    like generated keys and the strings in `seeds` (`value`), they seed `bootstrap`, which learns the context patterns
    of PII. Those keys and strings, and other tokens of six or more characters with a digit that occur in a learned
    pattern, are tagged as `identifier` throughout the corpus.

    A null or empty text has no spans, and empty input returns no rows. Each row gets the spans of its own text,
    even if ids are null or duplicated. An existing `output_col` column is overwritten.
    """
    return _with_spans(docs, _spans_by_digest(docs, seeds, bootstrap), output_col)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with a placeholder such as `[EMAIL]`. Overlapping spans are merged."""

    def build_redacted_text(running_max_ends: Column) -> Column:
        def get_preceding_gap(end: Column, index: Column) -> Column:
            next_start = coalesce(get(spans, index)["start"], length(text))
            return struct(end.alias("start"), greatest(end, next_start).alias("end"))

        def append_placeholder(gap: Column, index: Column) -> Column:
            span = get(spans, index)
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return concat_ws(
                "", gap, when(span["start"] >= running_max_ends[index], placeholder)
            )

        return concat_ws(
            "",
            transform(
                substrings(text, transform(running_max_ends, get_preceding_gap)),
                append_placeholder,
            ),
        )

    return when(
        size(spans) > 0, let(scan_left(spans["end"], greatest), build_redacted_text)
    ).otherwise(text)


def redact_personal_data(
    docs: DataFrame, seeds: DataFrame | None = None, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Redact the PII that `find_personal_data` detects in `text`, preserving all rows, other columns and null texts."""
    spans_col = unique_column_name("_spans", docs)
    # Skip the join for texts that cannot contain PII.
    may_contain_pii = empty_if_null("text").rlike(PII_PREFILTER_PATTERN)
    annotated = _with_spans(
        docs.filter(may_contain_pii),
        _spans_by_digest(docs, seeds, bootstrap),
        spans_col,
    )
    redacted = annotated.withColumn(
        "text", replace_spans(col("text"), col(spans_col))
    ).drop(spans_col)
    return docs.filter(~may_contain_pii).unionByName(redacted)
