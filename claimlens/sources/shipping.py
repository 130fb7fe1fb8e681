"""Distribute the library's code and task file dependencies to executors."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from claimlens.sources.files import Folder
from claimlens.sources.scratch import application_folder

_shipped_application_ids: set[str] = set()


def _write_shared_file(spark: SparkSession, filename: str, content: bytes) -> str:
    """Write a file to the application folder and return its URI.

    Executors that start later fetch every added file, so it must persist until the application exits.
    """
    folder = Folder(spark, application_folder(spark))
    folder.create_bytes(filename, content)
    return f"{folder.uri()}/{filename}"


def ship_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Distribute a file to every executor and return the filename to pass to `SparkFiles.get`."""
    filename = f"{uuid.uuid4().hex}{suffix}"
    spark.sparkContext.addFile(_write_shared_file(spark, filename, content))
    return filename


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in Python tasks, whether or not it is installed on the executors."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the library is running from an archive, spark-submit has already distributed it.
    if sc.applicationId in _shipped_application_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    sc.addPyFile(
        _write_shared_file(
            spark, f"{package_dir.name}-{uuid.uuid4().hex}.zip", buffer.getvalue()
        )
    )
    _shipped_application_ids.add(sc.applicationId)
