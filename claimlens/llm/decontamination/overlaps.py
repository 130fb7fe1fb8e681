"""Use fingerprints to find the spans that a document shares with a benchmark.

1. Fingerprint both sides with winnowing. Each fingerprint includes a few words of context, so full texts are read
   once and never shuffled. A Bloom filter drops fingerprints that can't match on the map side.
2. Join on fingerprint.
3. Expand each match to the full windows that selected it, and equi-join on their exact text. This avoids a join
   explosion on phrases that are common on both sides, and rules out false positives from hash collisions.
4. Merge overlapping windows into spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from claimlens.llm.decontamination.winnowing import BloomFilter, Winnowing, hash_words
from claimlens.llm.frames import filter_by_ids
from claimlens.llm.words import tokenize_words
from claimlens.llm.workers import limit_batch_bytes
from claimlens.operators.joins import skew_join, skew_semi_join
from claimlens.sources.scratch import materialize
from claimlens.sources.shipping import ship_library

_FINGERPRINT_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "width": pa.int32(),
        "start": pa.int64(),
        "context": pa.binary(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "prints": pa.list_(_FINGERPRINT_TYPE)}
)


def _scan(
    winnowing: Winnowing,
    get_widths: Callable[[int], Iterable[int]],
    bloom_filter: Broadcast | None = None,
) -> Column:
    """Compute `n_words` and the fingerprints (`prints`) of `text`. `get_widths` maps a word count to window widths."""

    def fingerprint_text(text: bytes | None) -> tuple[int, list[tuple]]:
        words, fingerprints = tokenize_words(text), []
        hashes = hash_words(words)
        for width in (
            width for width in get_widths(len(words)) if 0 < width <= len(words)
        ):
            candidates = winnowing.select(hashes, width)
            indices = (
                np.flatnonzero(bloom_filter.value.admits(candidates.hashes))
                if bloom_filter
                else slice(None)
            )
            selected = zip(*(values[indices].tolist() for values in candidates))
            fingerprints += [
                (value, width, start, b" ".join(words[start:end]))
                for value, start, end in selected
            ]
        return len(words), fingerprints

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in limit_batch_bytes(batches):
            yield pa.array(map(fingerprint_text, texts.to_pylist()), _SCAN_RESULT_TYPE)

    return fingerprint_batches(col("text").cast("binary")).alias("scan")


def _expand_fingerprint_windows(fingerprints: DataFrame, id_col: str) -> DataFrame:
    """Return one row per window that selected a fingerprint: `id_col`, `start`, `end`, and its text as `passage`."""
    tokenized = fingerprints.withColumn(
        "words", split(col("context").cast("string"), " ")
    )
    window_starts = sequence(lit(1), size("words") - col("width") + 1)
    passages = transform(
        window_starts, lambda pos: array_join(F.slice("words", pos, col("width")), " ")
    )
    start = col("start") + col("shift")
    return tokenized.select(
        id_col, "start", "width", posexplode(passages).alias("shift", "passage")
    ).select(
        id_col, "passage", start.alias("start"), (start + col("width")).alias("end")
    )


def _merge_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Merge each `row`'s overlapping or adjacent windows into `spans`, and count the words they cover as `n_hit`."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return each document's benchmark overlap: `doc_id`, `n_words`, `n_hit`, `spans` and `items`.

    `benchmark` must have `item_id` and `text` columns. A document word counts toward `n_hit` if it is part of a match
    of `window` consecutive words of an item, or of an entire shorter item. Spans are zero-based (`start`, `end`)
    word offsets, end exclusive, and `items` holds the sorted ids of the matched items.

    Text that is null or has no words, on either side, matches nothing. Each row of `docs` is evaluated independently,
    even if ids are null or duplicated. Benchmark rows with the same id count as one item; rows with a null id can
    match but aren't listed in `items`. Extra columns are ignored, and an empty benchmark produces no matches.
    """
    spark = docs.sparkSession
    ship_library(spark)
    scanned_items = benchmark.select(
        "item_id", _scan(winnowing, lambda n_words: [min(n_words, winnowing.window)])
    )
    item_fingerprints = materialize(
        scanned_items.select("item_id", inline("scan.prints"))
    )
    n_fingerprints, widths = item_fingerprints.agg(
        count("*"), collect_set("width")
    ).first()
    bloom_filter = spark.sparkContext.broadcast(
        BloomFilter.of(item_fingerprints, n_fingerprints, winnowing.filter_bits)
    )

    scanned_docs = docs.select(
        "doc_id", _scan(winnowing, lambda _: widths, bloom_filter)
    )
    scanned_docs = materialize(
        scanned_docs.select(
            monotonically_increasing_id().alias("row"), "doc_id", "scan.*"
        )
    )
    doc_fingerprints = scanned_docs.select("row", inline("prints"))
    salt_cols = ["row", "start"]
    candidates = materialize(
        skew_semi_join(
            doc_fingerprints, item_fingerprints, "fingerprint", spread_by=salt_cols
        )
    )

    item_windows = _expand_fingerprint_windows(item_fingerprints, "item_id").select(
        "passage", "item_id"
    )
    matched_windows = materialize(
        skew_semi_join(
            _expand_fingerprint_windows(candidates, "row"),
            item_windows,
            "passage",
            spread_by=salt_cols,
        )
    )
    item_matches = skew_join(
        matched_windows.select("row", "passage").distinct(),
        item_windows.distinct(),
        "passage",
        spread_by="row",
    )
    items_by_row = item_matches.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("items")
    )
    return scanned_docs.join(
        _merge_overlapping_windows(matched_windows).join(items_by_row, "row"),
        "row",
        "left",
    ).select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("spans", "items")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: Winnowing = Winnowing(),
    tolerated_percent: int = 0,
) -> DataFrame:
    """Drop documents in which more than `tolerated_percent` of the words match the benchmark. All columns are kept.

    Rows with the same id are kept or dropped together, as are all rows with a null id.
    """
    overlaps = find_overlaps(docs, benchmark, winnowing)
    is_contaminated = col("n_hit") * 100 > col("n_words") * tolerated_percent
    contaminated_ids = materialize(
        overlaps.where(is_contaminated).select("doc_id").distinct()
    )
    if not contaminated_ids.where(isnull("doc_id")).isEmpty():
        docs = docs.where(col("doc_id").isNotNull())
    return filter_by_ids(docs, contaminated_ids, "left_anti")
