"""Equi-joins that handle data skew by salting hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from claimlens.operators.frames import (
    ColumnNames,
    select_key_columns,
    to_name_list,
    unique_column_name,
)
from claimlens.operators.skew import (
    broadcast_limit,
    estimated_bytes,
    find_hot_keys,
    fits_broadcast,
)

# Skew detection isn't worth its cost when the join key columns are smaller than this.
_NEGLIGIBLE_KEY_BYTES = 1 << 20


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    *,
    spread_by: ColumnNames,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, which may have hot keys, to `lookup_df`, which has few rows per key.

    Uses a plain join if `df` is very small or Spark will broadcast `lookup_df`. Otherwise the hot
    keys of `df` are detected first and only those are salted: their rows are distributed by a hash of
    the `spread_by` columns, and their `lookup_df` rows are replicated once per salt. The salt is
    deterministic, so a retried task sends every row to the same partition.

    `how` is inner, left, right, left_semi or left_anti. If `df` is expensive to compute, pass a cheaper
    DataFrame with some or all of the join keys as `probe` to use for skew detection instead.
    """
    join_keys = to_name_list(on)
    if how == "right":
        # A key may only be replicated on the preserved side of an outer join if it is guaranteed to match.
        probe = df.dropna(subset=join_keys)
    probe = select_key_columns(df if probe is None else probe, join_keys)
    is_small = estimated_bytes(probe) <= min(
        _NEGLIGIBLE_KEY_BYTES, broadcast_limit(probe)
    )
    # Spark cannot broadcast the preserved side of an outer join.
    if is_small or (how != "right" and fits_broadcast(lookup_df)):
        return df.join(lookup_df, join_keys, how)
    hot_keys = find_hot_keys(probe)
    if not hot_keys:
        return df.join(lookup_df, join_keys, how)

    salt_col = unique_column_name("_salt", df, lookup_df)
    matched_col = unique_column_name("_matched", df, lookup_df)
    salt = pmod(xxhash64(*to_name_list(spread_by)), hot_keys.piece_count()).cast("int")
    salted_df = df.withColumns({salt_col: salt, matched_col: lit(True)})
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), hot_keys.piece_count() - 1))
    )
    joined_df = salted_df.join(replicated_df, [*join_keys, salt_col], how)
    if how == "right":
        # Drop unmatched replicas of hot keys, which only come from salt values that received no rows.
        joined_df = joined_df.filter(col(matched_col).isNotNull() | ~hot_keys.is_hot())
    return joined_df.drop(salt_col, matched_col)


def skew_semi_join(
    df: DataFrame, other_df: DataFrame, on: ColumnNames, *, spread_by: ColumnNames
) -> DataFrame:
    """Return the rows of `df` whose join key occurs in `other_df`. Both sides may be skewed."""
    return skew_join(
        df,
        other_df.select(to_name_list(on)).distinct(),
        on,
        "left_semi",
        spread_by=spread_by,
    )


def add_membership_flag(
    df: DataFrame,
    ids: DataFrame,
    flag_col: str,
    *,
    spread_by: ColumnNames,
    probe: DataFrame,
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose ID is in `ids`, a single join key column of distinct values."""
    flagged_ids = ids.withColumn(flag_col, lit(True))
    joined_df = skew_join(
        df, flagged_ids, ids.columns, "left", spread_by=spread_by, probe=probe
    )
    return joined_df.withColumn(flag_col, col(flag_col).isNotNull())
