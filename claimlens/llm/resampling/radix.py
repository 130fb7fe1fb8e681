"""Rank rows with a distributed least-significant-digit radix sort.

Each pass is a stable counting sort on one digit. The current order is split into blocks, and rows are counted per
(digit, block) bucket. Prefix sums over those counts give each bucket's offset in the next order, and a row's new
position is that offset plus its index within the bucket. A bucket is never larger than a block, however skewed the
digit is, and no range boundaries are sampled, so the work is balanced for any key distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
)

from claimlens.operators.ordered import NumberedRows
from claimlens.sources.scratch import materialize

_BUCKET_KEYS = ["digit", "block"]
_SIGN_BIT = -(2**63)


def _extract_digits(
    key: Column,
    min_value: int | None,
    max_value: int | None,
    has_nulls: bool,
    digit_bits: int,
) -> Iterator[Column]:
    """Yield the digits needed for the key's range, least significant first, plus one to sort any nulls last."""
    if min_value != max_value:
        range_fits_int64 = max_value - min_value < 2**63
        unsigned_key, key_bits = (
            (key - min_value, (max_value - min_value).bit_length())
            if range_fits_int64
            else (key.bitwiseXOR(_SIGN_BIT), 64)
        )
        width = math.ceil(key_bits / math.ceil(key_bits / digit_bits))
        for shift in range(0, key_bits, width):
            yield coalesce(
                shiftrightunsigned(unsigned_key, shift).bitwiseAND((1 << width) - 1),
                lit(0),
            )
    if has_nulls:
        yield key.isNull().cast("int")


def _count_preceding_rows(window: WindowSpec) -> Column:
    return F.sum("count").over(window) - col("count")


def _counting_sort_pass(df: DataFrame, digit: Column, rows_per_block: int) -> DataFrame:
    """Reassign the 0-based position `place` in digit order, breaking ties by the previous `place`."""
    bucketed = df.withColumns(
        {"digit": digit, "block": expr(f"place DIV {rows_per_block}")}
    )
    bucket_counts = bucketed.groupBy(_BUCKET_KEYS).count()
    # The unpartitioned window and the broadcast hold only one row per digit value.
    digit_counts = bucket_counts.groupBy("digit").agg(F.sum("count").alias("count"))
    digit_offsets = broadcast(
        digit_counts.select(
            "digit", _count_preceding_rows(Window.orderBy("digit")).alias("start")
        )
    )
    offset = col("start") + _count_preceding_rows(
        Window.partitionBy("digit").orderBy("block")
    )
    bucket_offsets = bucket_counts.join(digit_offsets, "digit").select(
        *_BUCKET_KEYS, offset.alias("offset")
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(_BUCKET_KEYS).orderBy("place")) - 1
    )
    return (
        bucketed.join(bucket_offsets, _BUCKET_KEYS)
        .withColumn("place", col("offset") + index_in_bucket)
        .select(df.columns)
    )


def rank_by_radix_sort(
    df: DataFrame,
    keys: Sequence[Column],
    output_col: str = "rank",
    digit_bits: int = 11,
    rows_per_block: int = 1 << 21,
) -> NumberedRows:
    """Number all rows 1, 2, 3, ... by their integer `keys`, ascending with nulls last. `bitwise_not` reverses a key.

    Rows with equal keys keep their input order, and an existing `output_col` column is overwritten. Each pass shuffles
    and materializes all columns, so rows should be narrow, and losing an executor only recomputes part of one pass.
    """
    if not 1 <= digit_bits <= 16:
        raise ValueError("A digit has 1 to 16 bits.")
    keys_by_name = {
        f"key_{index}": key.cast("bigint") for index, key in enumerate(keys)
    }
    key_cols = (key.alias(name) for name, key in keys_by_name.items())
    # The initial positions have gaps, which do not affect the sort.
    position = monotonically_increasing_id().alias("place")
    indexed = materialize(df.select(struct("*").alias("row"), *key_cols, position))

    stats_exprs = (
        struct(F.min(name), F.max(name), bool_or(isnull(name))) for name in keys_by_name
    )
    n_rows, *key_stats = indexed.agg(count("*"), *stats_exprs).first()
    digits_per_key = [
        _extract_digits(col(name), *stats, digit_bits)
        for name, stats in zip(keys_by_name, key_stats)
    ]
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for digit in [digit for digits in reversed(digits_per_key) for digit in digits] or [
        lit(0)
    ]:
        indexed = materialize(
            _counting_sort_pass(
                indexed, digit, min(rows_per_block, n_rows // n_partitions + 1)
            )
        )
    return NumberedRows(
        indexed.select(
            col("row").withField(output_col, col("place") + 1).alias("row")
        ).select("row.*"),
        n_rows,
    )
