"""SparkSession factory with the recommended configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect only performance and memory usage, never results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every build-side partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketch aggregations have only a few hundred groups, so avoid the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Key lookups push IN filters down to Parquet. Longer IN lists produce much smaller query plans.
    "spark.sql.parquet.pushdown.inFilterThreshold": "256",
    # Streaming state never expires, so store it on disk in RocksDB instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. SQL settings passed here or to spark-submit override `SQL_SETTINGS`."""
    builder = SparkSession.builder.appName("claimlens").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    current_settings = spark.conf.getAll
    for key in SQL_SETTINGS.keys() - current_settings.keys():
        spark.conf.set(key, SQL_SETTINGS[key])
    return spark
