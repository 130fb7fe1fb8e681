"""Approximate frequent item (heavy hitter) detection in a single pass with fixed memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
_MERGE_GROUPS = 256


def frequent_items(df: DataFrame, item: str, min_share: float, by: str) -> DataFrame:
    """Find the values of `item` with an estimated frequency of at least `min_share` within their `by` group.

    Returns `by`, `item`, `approx_rows` and `group_rows`, with at most 1 / `min_share` rows per group.
    Counts come from a frequent-items sketch, with an error of at most `min_share` / 4 times the
    group's row count. Nulls count towards `group_rows` but are never reported.
    """
    top_k = math.ceil(1 / min_share) + 1
    max_tracked = 16 * top_k
    partial_sketches = df.groupBy(
        by, pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    ).agg(
        expr(f"approx_top_k_accumulate({item}, {max_tracked})").alias("sketch"),
        count("*").alias("group_rows"),
    )
    top_items = partial_sketches.groupBy(by).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
        ).alias("top"),
        F.sum("group_rows").alias("group_rows"),
    )
    return top_items.select(
        by, inline("top").alias(item, "approx_rows"), "group_rows"
    ).filter(
        col(item).isNotNull() & (col("approx_rows") >= col("group_rows") * min_share)
    )
