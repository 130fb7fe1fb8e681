"""Size estimation and hot key detection for choosing a shuffle strategy."""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, xxhash64

# Target sample size in bytes and minimum sampling fraction for hot key detection.
_PROBE_BYTES = 1 << 18
_MIN_PROBE_SHARE = 0.01
# Minimum occurrences of a key in the sample, to rule out sampling noise.
_MIN_SAMPLE_COUNT = 10


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for scans and their aggregates but far too high for joins."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_limit(df: DataFrame) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasting is off."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= broadcast_limit(df)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys too large for a single task, each mapped to its number of splits.

    The listed keys only affect load balancing: operators keep every row and return the same result
    regardless, so detecting hot keys from a sample is sufficient.
    """

    columns: tuple[str, ...]
    pieces: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        return xxhash64(*self.columns).isin(list(self.pieces))

    def piece_count(self) -> Column:
        """Return the number of splits for a row's key, or 1 if the key is not hot.

        Split counts are powers of two, so only a few set lookups are needed.
        """
        result = lit(1)
        for count in sorted(set(self.pieces.values())):
            hashes = [
                key_hash
                for key_hash, num_splits in self.pieces.items()
                if num_splits == count
            ]
            result = when(xxhash64(*self.columns).isin(hashes), count).otherwise(result)
        return result


@dataclass(frozen=True)
class _Probe:
    """Cache key for hot key sampling, equal for the same columns of the same plan.

    Spark assigns new column ids each time a table is opened.
    """

    plan: int
    column_ids: str
    partitions: int
    keys: DataFrame = field(compare=False)


def find_hot_keys(keys_df: DataFrame) -> HotKeys:
    """Find the keys that would fill at least half a shuffle partition (at most two per partition).

    All columns form the key. Results are cached, so query steps that check the same key of the same
    opened table share one result.
    """
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plan = keys_df._jdf.queryExecution().optimizedPlan()
    return _sample_hot_keys(
        _Probe(plan.semanticHash(), plan.output().toString(), num_partitions, keys_df)
    )


@lru_cache(maxsize=64)
def _sample_hot_keys(probe: _Probe) -> HotKeys:
    keys_df = probe.keys
    num_partitions = probe.partitions
    fraction = max(
        _PROBE_BYTES / max(estimated_bytes(keys_df), _PROBE_BYTES), _MIN_PROBE_SHARE
    )
    counts = (
        keys_df.select(xxhash64(*keys_df.columns).alias("hash"))
        .sample(fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    fill_ratio = try_divide(
        col("count") * num_partitions, counts.agg(F.sum("count")).scalar()
    )
    hot_keys = (
        counts.filter(when(col("count") >= _MIN_SAMPLE_COUNT, fill_ratio) >= 0.5)
        .select("hash", fill_ratio)
        .collect()
    )
    # Use at least four splits per partition's worth of rows to balance the load when splits hash to the same task.
    return HotKeys(
        tuple(keys_df.columns),
        {
            key_hash: 2 ** math.ceil(math.log2(4 * ratio))
            for key_hash, ratio in hot_keys
        },
    )
