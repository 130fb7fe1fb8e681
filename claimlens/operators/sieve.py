"""Bitmap prefilters that reduce a join's shuffle when both sides are too large to broadcast.

The keys of one side are encoded in a bounded-size bitmap, which is broadcast to filter the other side without a
shuffle. Keys may collide, so the exact join is still needed: a saturated bitmap filters less but never changes results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    when,
)

from claimlens.operators.frames import union_all, unique_column_name
from claimlens.operators.skew import fits_broadcast

# Maximum number of 64-bit words to broadcast. A prime also distributes evenly spaced keys across the words.
_WORDS = 1_048_573


def _word(key: str) -> Column:
    return shiftright(coalesce(key, lit(0)), 6)


def _bit_mask(key: str) -> Column:
    return expr(f"shiftleft(1L, int(coalesce({key}, 0) & 63))")


def _to_bitmap_entries(df: DataFrame, key: str) -> DataFrame:
    return df.select(_word(key).alias("word"), _bit_mask(key).alias("bits"))


def _join_bitmap(
    df: DataFrame, entries: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    word_col = unique_column_name("_word", df)
    bits_col = unique_column_name("_bits", df)
    bitmap = entries.groupBy(pmod("word", lit(_WORDS)).alias(word_col)).agg(
        bit_or("bits").alias(bits_col)
    )
    is_set = (pmod(_word(key), lit(_WORDS)) == col(word_col)) & (
        col(bits_col).bitwiseAND(_bit_mask(key)) != 0
    )
    return df.join(broadcast(bitmap), is_set, how)


def prefilter_matching(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose integer `key` occurs in `keys_df`, possibly with false positives."""
    return (
        df
        if fits_broadcast(df)
        else _join_bitmap(df, _to_bitmap_entries(keys_df, key), key)
    )


def prefilter_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate integer `key`, possibly with false positives."""
    if fits_broadcast(df):
        return df
    set_bits = bit_or("bits")
    even_count_bits = bit_or("bits").bitwiseXOR(bit_xor("bits"))
    # If no key in a word occurs more than twice, the duplicates are exactly the keys with an even count.
    at_most_twice = count("*") == bit_count(set_bits) + bit_count(even_count_bits)
    words = (
        _to_bitmap_entries(df, key)
        .groupBy("word")
        .agg(when(at_most_twice, even_count_bits).otherwise(set_bits).alias("bits"))
    )
    return _join_bitmap(df, words.filter(words.bits != 0), key)


def transform_matching(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a `transform` that joins `keys_df` on the integer `key` and leaves unmatched rows unchanged.

    Most unmatched rows bypass the join and get nulls in any columns that it adds.
    """
    if fits_broadcast(df) or fits_broadcast(keys_df):
        return transform(df)
    entries = _to_bitmap_entries(keys_df, key)
    return union_all(
        [
            transform(_join_bitmap(df, entries, key)),
            _join_bitmap(df, entries, key, "left_anti"),
        ]
    )
