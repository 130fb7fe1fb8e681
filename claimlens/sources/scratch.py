"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimlens.sources.files import TemporaryFolder
from claimlens.sources.folders import parquet_reader

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimlens-"))
    return sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Get or create a folder in shared storage that is deleted on application exit."""
    parent = shared_folder(spark)
    if parent not in _application_folders:
        _application_folders[parent] = TemporaryFolder(spark, parent).path
    return _application_folders[parent]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage, cleaned up with the active `scratch_scope` or on application exit."""
    return f"{_scope_folder.get() or application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. DataFrames built in the block can't be used afterwards."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint, but also gives downstream plans column pruning
    and accurate size statistics, which determine whether the table can be broadcast.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return parquet_reader(spark, rows.schema).parquet(path)
