"""Run an operator with Spark config overrides, without affecting the session's other queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimlens.llm.workers import BATCH_BYTES

# Spark closes a batch only once it is over the limit, so this leaves room for the last row.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES * 7 // 8)
}


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind the DataFrame's logical plan to another session of the same application, without executing it."""
    jvm_dataset = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        jvm_dataset.ofRows(spark._jsparkSession, df._jdf.queryExecution().analyzed()),
        spark,
    )


def with_session_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind `df` to a clone of its session with `settings` applied. DataFrames derived from the result share the clone."""
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return bind_to_session(df, cloned_session)


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Return `df` in a session that limits the Arrow batches sent to Python workers to a few megabytes.

    By default a batch of texts takes tens of megabytes. The JVM holds two off-heap copies of it, and the Python
    worker holds a third.
    """
    return with_session_settings(df, SMALL_BATCH_SETTINGS)
