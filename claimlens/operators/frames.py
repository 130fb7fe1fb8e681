"""Small helpers for reshaping DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from claimlens.errors import DataQualityError

ColumnNames = str | Sequence[str]


def to_name_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def select_key_columns(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Select the `key` columns that exist in `rows`."""
    return rows.select([name for name in key if name in rows.columns])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labels(spark: SparkSession, name: str, values: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per value, for reports that list a label even when it has no data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(name)
    )


def explode_labels(
    rows: DataFrame, name: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's label in column `name`."""
    label_array = array(
        *(when(condition, label) for label, condition in conditions.items())
    )
    matched_df = rows.filter(reduce(operator.or_, conditions.values()))
    return matched_df.withColumn(name, explode(label_array)).filter(
        col(name).isNotNull()
    )


def overwrite_columns(
    rows: DataFrame, updates: DataFrame, key: ColumnNames
) -> DataFrame:
    """Update matching rows with the non-key values in `updates`, including nulls. Expects unique update keys."""
    key = to_name_list(key)
    columns = [name for name in updates.columns if name not in key]
    joined_df = rows.join(
        updates.select(*key, struct(*columns).alias("_update")), key, "left"
    )
    is_matched = col("_update").isNotNull()
    new_values = {
        name: when(is_matched, col(f"_update.{name}")).otherwise(col(name))
        for name in columns
    }
    return joined_df.withColumns(new_values).select(rows.columns)


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise DataQualityError with an example row if `invalid_df` is not empty."""
    example = invalid_df.first()
    if example is not None:
        raise DataQualityError(f"{message}, for example {example.asDict()}")


def evaluate_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns like `withColumns`, evaluating expensive expressions such as JSON parsing only once.

    The optimizer inlines a regular column's expression into every filter that references it, but a
    generator acts as an optimization barrier.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(values)))
