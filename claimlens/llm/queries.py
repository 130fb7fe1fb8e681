"""Queries that run the corpus operators on an input directory and return reports that are cheap to store and compare."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    substr,
    transform,
    when,
)

from claimlens.llm import mixing, quality, search, urls
from claimlens.llm.bpe import Codec, Vocabulary
from claimlens.llm.decontamination import find_overlaps
from claimlens.llm.extraction import extract_main_text, fit_extractor
from claimlens.llm.frames import read
from claimlens.llm.jaccard import near_duplicate_groups
from claimlens.llm.pii import find_personal_data
from claimlens.llm.pii.mentions import BASE_KINDS, IDENTIFIER
from claimlens.llm.resampling import importance_weights, rank_draws
from claimlens.llm.warc import read_archives, write_archives
from claimlens.sources.scratch import materialize, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
# Allow and block rules that match a domain, including its subdomains, and a path prefix.
SITE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# URL patterns for gambling, pharmacy, adult, spam and tracking sites, and for downloads. Site rules take precedence.
BLOCKED_PATTERNS = (
    *("^casino^", "^bets^", "^betting^", "^poker^"),
    *("^cheap^pills^", "^viagra^"),
    *("||adult-", "^porn^", "^xxx^"),
    *("||spam-", "||ads^", "||adserver^", "||tracker^"),
    *(".exe|", ".apk|", ".torrent|"),
)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level vocabulary from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and rule results, using cutoffs calibrated per language on the labels."""
    docs = read(spark, input_dir, "documents").select("doc_id", "lang", "text")
    doc_metrics = materialize(quality.measure(docs).drop("text"))
    rule_results = quality.apply_quality_rules(
        doc_metrics, quality.calibrate(doc_metrics, read(spark, input_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rule_results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("rules"),
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, counts by kind, and a digest of the format-based spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    return find_personal_data(read(spark, input_dir, "documents")).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(IDENTIFIER),
    )


def token_digests(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read(spark, input_dir, "documents")
    codec = Codec(load_default_vocabulary(tokenizer_dir), docs)
    return docs.select("doc_id", codec.round_trip("text").alias("tokens")).select(
        "doc_id",
        size("tokens.ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("tokens.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, input_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Return the top-k matches, quantized at scale 64, for each vector whose id is a multiple of `query_stride`."""
    vectors = read(spark, input_dir, "embeddings").select(
        "vec_id", search.quantize("embedding", 64).alias("vector")
    )
    return search.top_k(vectors.filter(col("vec_id") % query_stride == 0), vectors, k)


def archived_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the pages to WARC archives in scratch space and return the records read back."""
    records = read_archives(
        write_archives(read(spark, input_dir, "pages"), new_scratch_path(spark))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    pages = read(spark, input_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's URL filter verdict and the site `rule` that determined it, if any."""
    site_rules = [(verdict, f"||{site}") for verdict, site in SITE_RULES]
    blocklist = urls.create_rule_table(
        spark, [("block", pattern) for pattern in BLOCKED_PATTERNS]
    )
    rule_results = urls.apply_url_rules(
        read(spark, input_dir, "pages"),
        urls.create_rule_table(spark, site_rules, priority=1).union(blocklist),
    )
    matched_site_rule = when(
        col("pattern").isin([pattern for _, pattern in site_rules]),
        substr("pattern", lit(3)),
    )
    return rule_results.select(
        "page_id", "host", "path", matched_site_rule.alias("rule"), "verdict"
    )


def duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(read(spark, input_dir, "documents"))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    sizes = mixing.materialize_doc_sizes(read(spark, input_dir, "documents"))
    mix_plan = mixing.plan_mix(
        sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS), size=col("size")
    )
    n_sampled_words = col("size") * col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "copies",
    )


def benchmark_overlaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched items."""
    return find_overlaps(
        read(spark, input_dir, "documents"), read(spark, input_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(
            array_join(sort_array(col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def importance_draws(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 10% sample."""
    weighted = importance_weights(
        read(spark, input_dir, "documents"), read(spark, input_dir, "benchmark")
    )
    return rank_draws(weighted).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
