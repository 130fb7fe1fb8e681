"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    max_by,
    struct,
    to_json,
)

from claimlens.operators.frames import ColumnNames, unique_column_name
from claimlens.operators.joins import skew_join

# A broadcast hash table of this many ids takes about 200 MB.
MAX_BROADCAST_IDS = 4_000_000


def read(spark: SparkSession, base_path: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{table_name}.parquet")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once per row. Same-named columns are overwritten."""
    temp_col = unique_column_name("_record", df)
    struct_df = df.withColumn(temp_col, explode(array(struct_col)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str, *, spread_by: ColumnNames
) -> DataFrame:
    """Left join `lookup_df`, which must have one row per join key, using null-safe equality.

    Lookup columns overwrite same-named columns. A small lookup table is broadcast; otherwise hot keys are salted.
    """
    key = unique_column_name("_key", df, lookup_df)
    value_cols = [name for name in lookup_df.columns if name != on]
    keyed_df = df.drop(*value_cols).withColumn(key, struct(on))
    return skew_join(
        keyed_df,
        lookup_df.select(struct(on).alias(key), *value_cols),
        key,
        "left",
        spread_by=spread_by,
    ).drop(key)


def filter_by_ids(
    df: DataFrame,
    ids_df: DataFrame,
    how: str,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Filter a wide DataFrame by a `left_semi` or `left_anti` join with a materialized column of distinct integer ids.

    Counts the ids and broadcasts them if there are at most `max_broadcast_ids`, to avoid shuffling `df`.
    """
    return df.join(
        broadcast(ids_df) if ids_df.count() <= max_broadcast_ids else ids_df,
        ids_df.columns,
        how,
    )


def deduplicate_by_id(df: DataFrame, key: str, prefer: str) -> DataFrame:
    """Drop rows with a null `key` and keep one row per key, choosing the highest `prefer` value.

    Only the key column is shuffled unless there are duplicates.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if (
        non_null_df.select(key).groupBy(key).count().filter(col("count") > 1).count()
        == 0
    ):
        return non_null_df
    preferred_row = max_by(struct("*"), struct(prefer, to_json(struct("*"))))
    return non_null_df.groupBy(key).agg(preferred_row.alias("row")).select("row.*")
