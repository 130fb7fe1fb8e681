"""Mix sources to target weights by upsampling or downsampling their documents.

Only one total per source is shuffled. A document's copy count is determined by its source's sampling rate and a hash
of its id, so a rerun or a retried task samples exactly the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from claimlens.llm.columns import word_count
from claimlens.llm.frames import join_lookup
from claimlens.operators.frames import unique_column_name
from claimlens.operators.ordered import add_row_numbers
from claimlens.sources.scratch import materialize

_DRAW_BITS = 53


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `scale` times the corpus size, with each source repeated at most `max_repeats` times."""

    scale: float = 1.5
    max_repeats: float = 2.0
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, with sources sorted by code point, nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [col("source").asc_nulls_last()]
    ).rows
    weight = lit([float(value) for value in cycle])[
        ((col("position") - 1) % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def compute_source_targets(
    docs: DataFrame, weights: DataFrame, size: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each `source` with its `source_size`, `target` size and sampling `rate`.

    The mix is allocated by weight. Sources that would exceed their limit are capped and the excess is redistributed
    until none is over. A source without a positive weight gets a target of 0; duplicate weight rows are summed.
    """
    source_sizes = docs.groupBy("source").agg(
        coalesce(F.sum(size), lit(0)).alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        join_lookup(source_sizes, source_weights, "source", spread_by="source")
    )
    weight = greatest("weight", lit(0.0))
    limit = col("source_size") * float(config.max_repeats)

    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * size_per_weight > limit
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * config.scale
            - F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped

    target = least(limit, weight * size_per_weight)
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _copies(rate: Column, seed: int) -> Column:
    """Round `rate` stochastically: take its floor and add one with probability equal to its fractional part."""
    sampling_key = coalesce(col("doc_id").cast("string"), "text")
    uniform_draw = shiftrightunsigned(
        xxhash64(lit(seed), sampling_key), 64 - _DRAW_BITS
    ) / float(1 << _DRAW_BITS)
    return (floor(rate) + (uniform_draw < rate - floor(rate)).cast("int")).cast("int")


def materialize_doc_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, `source` and `size` in words, so that planning a mix needn't rescan the texts.

    A null text has size 0. `text` is kept only for rows with a null id, where it serves as the sampling key.
    """
    text = when(col("doc_id").isNull(), col("text"))
    return materialize(
        docs.select(
            "doc_id", "source", word_count("text").alias("size"), text.alias("text")
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size`, `target` and `rate`, and its number of `copies`.

    `weights` has `source` and `weight`. `size` defaults to the word count, which is 0 for a null text. A null source
    is treated as a separate source. Duplicate rows are all counted and share a random draw; rows with a null id are
    sampled by text. Nothing is sampled from a source of size 0. Existing columns with the same names are overwritten.
    """
    docs_with_size = docs.withColumn(
        "size", word_count("text") if size is None else size
    )
    targets = compute_source_targets(docs_with_size, weights, col("size"), config)
    docs_with_rate = join_lookup(docs_with_size, targets, "source", spread_by="doc_id")
    return docs_with_rate.withColumn("copies", _copies(col("rate"), config.seed))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Emit each row of `docs` the number of times computed by `plan_mix`, with all columns unchanged."""
    row_col = unique_column_name("_row", docs)
    planned = plan_mix(docs.withColumn(row_col, struct("*")), weights, config, size)
    return planned.select(row_col, explode(array_repeat(lit(0), col("copies")))).select(
        f"{row_col}.*"
    )
