"""Key-based data skipping on large tables using predicate pushdown.

Unlike a join, a predicate on literal keys is pushed down to the Parquet scan, which skips files and pages that contain
none of them. If the table is sorted by the key, a batch lookup reads about one page per key, regardless of key
distribution or table size.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright

from claimlens.operators.frames import ColumnNames
from claimlens.operators.joins import skew_semi_join
from claimlens.operators.ordered import max_before, scan_groups
from claimlens.operators.sieve import prefilter_matching
from claimlens.operators.skew import estimated_bytes, fits_broadcast
from claimlens.sources.scratch import materialize

# Spark pushes IN lists up to this length down to Parquet. For longer lists it pushes down only the min and max.
_IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"
# These limit driver memory use and the size of the predicates Spark compiles. They don't affect results.
_MAX_KEYS = 1 << 15
_MAX_IN_LISTS = 512
_MAX_RANGES = 256
# Roughly one Parquet page. Little can be skipped in a table with fewer bytes than this per lookup key.
_BYTES_PER_KEY = 1 << 10
# Key gaps of up to 2 ** _GAP_BITS skip too little data to justify an extra comparison on every row.
_GAP_BITS = 10


class _Predicate(NamedTuple):
    lowest: int
    condition: str


def _range_predicate(key: str, lower: int, upper: int) -> _Predicate:
    return _Predicate(lower, f"({key} >= {lower}L AND {key} <= {upper}L)")


def _in_predicate(key: str, values: list[int]) -> _Predicate:
    if values[-1] - values[0] < len(values):
        return _range_predicate(key, values[0], values[-1])
    return _Predicate(
        values[0], f"{key} IN ({', '.join(f'{value}L' for value in values)})"
    )


def _combine_predicates(key: str, predicates: list[_Predicate]) -> str:
    """Combine sorted predicates into a binary search expression, so each row is tested against only one of them."""
    if len(predicates) < 2:
        return predicates[0].condition if predicates else "false"
    lower = predicates[: len(predicates) // 2]
    upper = predicates[len(predicates) // 2 :]
    pivot = upper[0].lowest
    return f"({key} < {pivot}L AND {_combine_predicates(key, lower)} OR {key} >= {pivot}L AND {_combine_predicates(key, upper)})"


class KeySet:
    """The values of the integer `key` column in `keys_df`, reusable for lookups in multiple tables.

    Up to 32,768 keys are inlined as literals. Larger sets are covered by range predicates that exclude the widest
    gaps between keys, followed by a join.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        self.wanted, self.key = keys_df, key
        self._distinct = keys_df.select(key).dropna().distinct()
        self._list_length = max(
            int(keys_df.sparkSession.conf.get(_IN_FILTER_THRESHOLD_KEY)), 1
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Prune `df` with pushdown predicates, keeping all matching rows and possibly some false positives."""
        if self._is_spelled_out_for(df):
            starts = range(0, len(self._values), self._list_length)
            predicates = [
                _in_predicate(self.key, self._values[start : start + self._list_length])
                for start in starts
            ]
            return df.filter(_combine_predicates(self.key, predicates))
        if estimated_bytes(df) > _MAX_KEYS * _BYTES_PER_KEY:
            return df.filter(_combine_predicates(self.key, self._ranges))
        return df

    def sift(self, df: DataFrame) -> DataFrame:
        """Prune like `near`, adding a bitmap prefilter to reduce false positives when the keys aren't inlined."""
        pruned_df = self.near(df)
        return (
            pruned_df
            if self._is_spelled_out_for(df)
            else prefilter_matching(pruned_df, self.wanted, self.key)
        )

    def fetch(self, df: DataFrame, *, spread_by: ColumnNames) -> DataFrame:
        """Return exactly the rows that match one of the keys. Both sides may be skewed.

        With inlined keys the result is materialized, so downstream plans know its size and don't inherit the predicate.
        """
        if self._is_spelled_out_for(df):
            return materialize(self.near(df))
        return skew_semi_join(self.near(df), self.wanted, self.key, spread_by=spread_by)

    def _is_spelled_out_for(self, df: DataFrame) -> bool:
        num_pages = estimated_bytes(df) // _BYTES_PER_KEY
        return (
            num_pages > 0
            and self._values is not None
            and len(self._values) <= num_pages
        )

    @cached_property
    def _values(self) -> list[int] | None:
        """The sorted keys, or None if there are too many to inline."""
        max_keys = min(_MAX_KEYS, _MAX_IN_LISTS * self._list_length)
        values = [value for (value,) in self._distinct.take(max_keys + 1)]
        return sorted(values) if len(values) <= max_keys else None

    @cached_property
    def _ranges(self) -> list[_Predicate]:
        # Gaps within a block are too small to matter, so only each block's min and max need sorting.
        blocks = materialize(
            self.wanted.select(self.key)
            .dropna()
            .groupBy(shiftright(self.key, _GAP_BITS).alias("block"))
            .agg(
                F.min(self.key).alias("low"),
                F.max(self.key).alias("high"),
                lit(0).alias("_all"),
            )
        )
        low, high = col("low"), col("high")
        gaps_df = (
            scan_groups(blocks, "_all", [low], {"_previous": max_before(high)})
            .select("_previous", low)
            .dropna()
        )
        gap_width = low.cast("decimal(20,0)") - col("_previous")
        *outer_bounds, block_count = blocks.agg(
            F.min(low), F.max(high), count("*")
        ).first()
        # Also ignore gaps smaller than about 0.1% of the key space covered by the blocks.
        is_wide = gap_width > max(1 << _GAP_BITS, block_count)
        widest_gaps = (
            gaps_df.filter(is_wide)
            .orderBy(gap_width.desc(), low)
            .limit(_MAX_RANGES - 1)
            .collect()
        )
        bounds = sorted(
            [*outer_bounds, *(bound for gap in widest_gaps for bound in gap)]
        )
        return [
            _range_predicate(self.key, lower, upper)
            for lower, upper in zip(bounds[::2], bounds[1::2])
        ]


def prune_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Apply `KeySet.sift` to a single table, unless it is small enough to broadcast and so not worth pruning."""
    return df if fits_broadcast(df) else KeySet(keys_df, key).sift(df)
