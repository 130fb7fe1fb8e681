"""WARC record serialization and streaming parsing, with one record in memory at a time."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from claimlens.errors import DataQualityError

BLANK_LINE = b"\r\n\r\n"
CHUNK_BYTES = 1 << 16

_VERSION_START = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 5
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """The record at `offset`: its header fields, keyed by lowercase name, and payload, or an `error` if corrupt."""

    offset: int
    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes | None
    error: str | None = None


def header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def write_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding the block's length and digest to the header fields."""
    framing = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    return gzip.compress(
        header("WARC/1.1", {**fields, **framing}) + block + BLANK_LINE,
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def parse_digest(labelled_digest: str | None) -> tuple[str, bytes] | None:
    """Parse a base32 or hex digest into (algorithm, bytes). Return None for a missing digest or unknown algorithm."""
    algorithm, _, value = (labelled_digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as exc:
        raise DataQualityError(f"unreadable digest {labelled_digest}") from exc


class _GzipMemberReader:
    """Decompresses a stream's gzip members sequentially and on demand."""

    def __init__(self, stream: BinaryIO, chunk_bytes: int):
        self._stream = stream
        self._chunk_bytes = chunk_bytes
        self._unread = b""

    def begin(self) -> int | None:
        """Start reading the next member and return its offset, or None at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._unread = self._unread or self._stream.read(self._chunk_bytes)
        return self._stream.tell() - len(self._unread) if self._unread else None

    def inflate(self) -> bytes:
        """Return the next decompressed chunk, or empty bytes once the member has ended and passed its checksum."""
        while not self._inflater.eof:
            compressed = self._unread or self._stream.read(self._chunk_bytes)
            chunk = self._inflater.decompress(compressed, self._chunk_bytes)
            self._unread = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if chunk:
                return chunk
            if not compressed:
                raise DataQualityError("the archive ends inside a record")
        return b""

    def skip_damage(self, offset: int) -> None:
        """Advance to the first gzip magic bytes after `offset`, which may mark the start of a member."""
        self._stream.seek(offset + 1)
        window = b""
        while _GZIP_MAGIC not in window and (
            chunk := self._stream.read(self._chunk_bytes)
        ):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
        self._unread = (
            window[window.index(_GZIP_MAGIC) :] if _GZIP_MAGIC in window else b""
        )


def _parse_fields(raw_header: bytes) -> dict[str, str]:
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def _read_through_header(reader: _GzipMemberReader) -> bytearray:
    """Read until the full header is buffered, regardless of length. Stop early if the WARC version prefix is missing."""
    content = bytearray()
    while _VERSION_START.startswith(content[: len(_VERSION_START)]) and (
        chunk := reader.inflate()
    ):
        content += chunk
        if BLANK_LINE in content[-len(chunk) - len(BLANK_LINE) :]:
            break
    return content


def _read_header_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """A member's header fields and block. Nothing is inflated far beyond the declared length."""
    raw_header, separator, content = _read_through_header(reader).partition(BLANK_LINE)
    fields = _parse_fields(raw_header)
    raw_length = fields.get("content-length", "")
    if not (
        raw_header.startswith(_VERSION_START)
        and separator
        and raw_length.isdecimal()
        and len(raw_length) < 20
    ):
        raise DataQualityError("no WARC header with a content length")
    length = int(raw_length)
    while len(content) <= length + len(BLANK_LINE) and (chunk := reader.inflate()):
        content += chunk
    if content[length:] != BLANK_LINE:
        raise DataQualityError("the record doesn't have its declared length")
    return fields, bytes(content[:length])


def _verify_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    expected = parse_digest(fields.get(field_name))
    if expected and hashlib.new(expected[0], content).digest() != expected[1]:
        raise DataQualityError(f"{field_name} doesn't match")


def _read_record(reader: _GzipMemberReader, offset: int) -> Record:
    fields, block = _read_header_and_block(reader)
    _verify_digest(fields, "warc-block-digest", block)
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    if fields.get("warc-type") == "revisit" or "warc-truncated" in fields:
        # The full payload isn't in this record, so only the digest's format can be validated.
        parse_digest(fields.get("warc-payload-digest"))
    else:
        _verify_digest(fields, "warc-payload-digest", payload)
    return Record(offset, fields, _parse_fields(http_header), payload)


def read_records(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Record]:
    """Validate and yield the stream's records in order. Corrupt records have `error` set and don't stop the read."""
    reader = _GzipMemberReader(stream, chunk_bytes)
    while (offset := reader.begin()) is not None:
        try:
            yield _read_record(reader, offset)
        except (zlib.error, DataQualityError) as exc:
            yield Record(offset, {}, {}, None, str(exc))
            reader.skip_damage(offset)
