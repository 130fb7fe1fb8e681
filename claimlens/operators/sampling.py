"""Stratified sampling with exact sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from claimlens.operators.frames import ColumnNames, to_name_list
from claimlens.sources.scratch import materialize


def stratified_sample(
    df: DataFrame, strata: ColumnNames, key: ColumnNames, one_in: int, seed: int
) -> DataFrame:
    """Sample 1 / `one_in` of each stratum, rounding up, and add `stratum_size` and `sample_size`.

    Selects the rows with the lowest hashes of their unique `key`, so the sample is uniform and independent
    of row order. A histogram of the hashes' leading bits identifies the candidate buckets, and only
    those are sorted, each independently. The `strata` columns must not be null.
    """
    strata = to_name_list(strata)
    key = to_name_list(key)
    key_hash = xxhash64(lit(seed), *key)
    population = materialize(df)
    # Use about sqrt(row count) buckets to keep both the histogram and each bucket small.
    bucket_bits = population.count().bit_length() // 2 + 1
    population = population.withColumn(
        "_bucket", shiftright(key_hash, 64 - bucket_bits)
    )
    bucket_keys = [*strata, "_bucket"]

    stratum_window = Window.partitionBy(*strata)
    candidate_buckets = (
        population.groupBy(bucket_keys)
        .agg(count("*").alias("_rows"))
        .withColumn("stratum_size", F.sum("_rows").over(stratum_window))
        .withColumn("sample_size", expr(f"(stratum_size + {one_in - 1}) div {one_in}"))
        .withColumn(
            "_before",
            F.sum("_rows").over(stratum_window.orderBy("_bucket")) - col("_rows"),
        )
        .filter(col("_before") < col("sample_size"))
    )
    stratum_rank = col("_before") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(key_hash, *key)
    )
    return (
        population.join(candidate_buckets, bucket_keys)
        .withColumn("_place", stratum_rank)
        .filter(col("_place") <= col("sample_size"))
        .select(*df.columns, "stratum_size", "sample_size")
    )
