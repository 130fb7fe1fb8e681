"""Read and write WARC archives as DataFrames. Each task streams its own files to or from shared storage."""

from __future__ import annotations

import hashlib
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha1,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from claimlens.errors import DataQualityError
from claimlens.llm.columns import empty_if_null
from claimlens.llm.warc.records import (
    Record,
    header,
    format_sha1_digest,
    parse_digest,
    read_records,
    write_member,
)
from claimlens.llm.workers import BATCH_BYTES, limit_batch_bytes
from claimlens.operators.joins import skew_join
from claimlens.sources.files import Folder
from claimlens.sources.scratch import materialize
from claimlens.sources.shipping import ship_library

ARCHIVE_BYTES = 1 << 28
MIN_REVISIT_BYTES = 1000
MANIFEST = "manifest.parquet"

# The WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = re.compile(r"<urn:claimlens:page:(-?[0-9]{1,19}):[0-9a-f]+(?::[0-9]+)?>")
_RECORDS_PER_BATCH = 2000
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def _record_id(page_id: Column) -> Column:
    return format_string("<urn:claimlens:page:%s:%s>", page_id, "digest")


def _with_unique_ids(records: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Make record ids unique by appending a serial number to all but one occurrence of each id in `duplicate_ids`."""
    duplicates = skew_join(
        records, duplicate_ids, "record_id", "left_semi", spread_by="url"
    )
    duplicates = materialize(
        duplicates.withColumn("serial", monotonically_increasing_id())
    )
    min_serials = duplicates.groupBy("record_id").agg(F.min("serial").alias("first"))
    suffix = when(col("serial") == col("first"), ">").otherwise(
        format_string(":%d>", "serial")
    )
    disambiguated = skew_join(
        duplicates, min_serials, "record_id", spread_by="serial"
    ).withColumn("record_id", replace("record_id", lit(">"), suffix))
    unique_records = skew_join(
        records, duplicate_ids, "record_id", "left_anti", spread_by="url"
    )
    return unique_records.unionByName(disambiguated.select(records.columns))


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's `payload`, `digest`, `url` and `record_id`, plus `refers_to` for revisit records."""
    payloads = pages.select(
        "page_id", "url", empty_if_null("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", sha1("payload"))
    digests = materialize(
        payloads.select("page_id", "digest", length("payload").alias("size"))
    )
    responses = materialize(
        digests.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    joined = skew_join(
        payloads,
        responses,
        "digest",
        "left",
        spread_by=["page_id", "url"],
        probe=digests,
    )
    is_revisit = col("response").isNotNull() & ~col("page_id").eqNullSafe(
        col("response")
    )
    refers_to = when(is_revisit, _record_id(col("response")))
    record_id = _record_id(col("page_id")).alias("record_id")
    records = joined.select(
        "payload", "digest", "url", record_id, refers_to.alias("refers_to")
    )
    duplicate_ids = materialize(
        digests.groupBy("page_id", "digest")
        .count()
        .where(col("count") > 1)
        .select(record_id)
    )
    return (
        records if duplicate_ids.isEmpty() else _with_unique_ids(records, duplicate_ids)
    )


def _serialize_record(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": format_sha1_digest(bytes.fromhex(page["digest"])),
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    http_header = header("HTTP/1.1 200 OK", http_fields)
    if not page["refers_to"]:
        return write_member(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Truncated": "length",
    }
    return write_member(fields | revisit_fields, http_header)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop path, which isn't percent-encoded and uses `s3a:` for S3, to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row (`page_id`, `url`, `html`) to a new folder and return each archive's `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the highest page id becomes the response and
    the rest become revisits without a payload. Each task attempt writes its own files, and the manifest, which Spark
    commits last, lists only files from committed attempts. Executor loss and speculation never duplicate a record.

    Null html becomes an empty payload and a null or empty URL becomes `about:blank`. URLs may be any length, and their
    spaces and control characters are percent-encoded. Null ids rank lowest, rows tied for the highest id are all
    responses, and duplicate rows get unique record ids. Extra columns are ignored, and empty input produces no
    archives. Raises FileExistsError if the folder already has a manifest.
    """
    spark = pages.sparkSession
    ship_library(spark)
    output_folder = Folder(spark, folder)
    if MANIFEST in output_folder.names():
        raise FileExistsError(f"{folder} already holds archives")
    uri = output_folder.uri()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _serialize_record(page, date)
            for batch in limit_batch_bytes(batches)
            for page in batch.to_pylist()
        )
        for first_member in members:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            file_system, directory = _resolve_filesystem(uri)
            with file_system.open_output_stream(
                f"{directory}/{file_name}", None, buffer_size=BATCH_BYTES
            ) as archive:
                for member in itertools.chain([first_member], members):
                    archive.write(member)
                    if archive.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"path": [f"{uri}/{file_name}"]})

    _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string"
    ).write.parquet(f"{uri}/{MANIFEST}")
    return list_archives(spark, uri)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each `path` in the folder's manifest, or list `.warc.gz` files recursively if there is no manifest."""
    if Folder(spark, f"{folder}/{MANIFEST}").exists():
        return spark.read.schema("path string").parquet(f"{folder}/{MANIFEST}")
    files = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    return files.select("path")


def _parse_page_id(record_id: str | None) -> int | None:
    match = _RECORD_ID.fullmatch(record_id or "")
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def _row(archive_path: str, record: Record) -> dict:
    fields = record.fields
    payload = record.payload
    size = None
    digest = None
    if fields.get("warc-type") == "revisit":
        content_length = record.http_fields.get("content-length", "")
        algorithm, declared_digest = parse_digest(
            fields.get("warc-payload-digest")
        ) or ("", b"")
        payload = None
        size = (
            int(content_length) if re.fullmatch("[0-9]{1,18}", content_length) else None
        )
        digest = declared_digest.hex() if algorithm == "sha1" else None
    elif payload is not None:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "archive": archive_path,
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "page_id": _parse_page_id(fields.get("warc-record-id")),
        "refers_to": _parse_page_id(fields.get("warc-refers-to")),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "error": record.error,
    }


def read_archives(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read each distinct non-null `path` into one row per record. Each archive is read sequentially by one task.

    `payload_bytes` and `payload_digest` (hex SHA-1) describe the full payload, even for revisits, whose `payload` is
    null. `page_id` and `refers_to` are null for third-party archives. A record that fails gzip checksum, length or
    digest validation raises DataQualityError, or produces a row with `error` set if `strict` is False.
    """
    ship_library(archives.sparkSession)

    def read_rows(path: str) -> Iterator[dict]:
        file_system, file_path = _resolve_filesystem(path)
        with file_system.open_input_file(file_path) as stream:
            for record in read_records(stream):
                if record.error and strict:
                    raise DataQualityError(
                        f"{path} at byte {record.offset}: {record.error}"
                    )
                yield _row(path, record)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in read_rows(path)
        ):
            rows.append(row)
            buffered_bytes += len(row["payload"] or b"")
            if buffered_bytes >= BATCH_BYTES or len(rows) >= _RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    paths = archives.select("path").dropna().distinct()
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `payload` for all responses and revisits. Unmatched revisits get a null payload."""
    responses, revisits = (
        records.where(col("record_type") == kind) for kind in ("response", "revisit")
    )
    referenced_responses = skew_join(
        responses,
        revisits.select("payload_digest").distinct(),
        "payload_digest",
        "left_semi",
        spread_by="record_id",
    )
    payload_lookup = referenced_responses.select(
        "payload_digest", "payload"
    ).dropDuplicates(["payload_digest"])
    resolved = skew_join(
        revisits.drop("payload"),
        payload_lookup,
        "payload_digest",
        "left",
        spread_by="record_id",
    )
    return responses.unionByName(resolved).select("page_id", "url", "payload")
