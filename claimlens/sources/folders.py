"""Readers for input folders, which contain one Parquet file or directory named `<table>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from claimlens.errors import SchemaMismatchError
from claimlens.schema import Table


def parquet_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    """Return a Parquet reader tuned for looking up thousands of keys at once.

    Dictionary filtering is disabled because it decodes a row group's entire dictionary once per key, which is much
    slower than reading the rows. Row groups and pages are still skipped using min/max statistics.
    """
    return spark.read.schema(schema).option(
        "parquet.filter.dictionary.enabled", "false"
    )


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, skipping schema inference."""
    return parquet_reader(spark, table.ddl).parquet(f"{folder}/{table.name}.parquet")


def verify_schema(spark: SparkSession, folder: str, table: Table) -> None:
    """Raise SchemaMismatchError if a declared column is missing from the table's files or has the wrong type."""
    actual_types = dict(spark.read.parquet(f"{folder}/{table.name}.parquet").dtypes)
    mismatches = [
        f"{field.name} should be {field.type} but is {actual_types.get(field.name, 'missing')}"
        for field in table.fields
        if actual_types.get(field.name) != field.type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")


def read_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream, oldest first, using its declared schema."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a non-glob path to be a directory, so use a glob to support single files too.
    return reader.parquet(f"{folder}/{{{table.name}}}.parquet")
