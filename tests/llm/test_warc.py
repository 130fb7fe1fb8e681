"""Tests for WARC reading and writing. Pages are synthetic, and some archives are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
from email.parser import BytesHeaderParser

import pytest

from claimlens.llm import queries
from claimlens.llm.warc import (
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from claimlens.llm.warc.records import read_records, write_member
from tests.compare import sorted_values, values
from tests.llm.samples import assert_matches_statement, prose, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
VALID_MEMBER = write_member({"WARC-Type": "resource"}, b"payload")


def make_modified_member(old, new):
    return gzip.compress(gzip.decompress(VALID_MEMBER).replace(old, new))


def test_records_match_sql(sharded, folder_of):
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    bodies = [
        None,
        "",
        "x" * 999,
        "x" * 1000,
        "\xe9" * 500,
        framing * 40,
        prose(1, 200_000),
    ] * 2 + ["hot" * 400] * 300
    input_dir = folder_of(
        pages=sharded.createDataFrame(
            [(i, None, html) for i, html in enumerate(bodies, -3)], PAGES_SCHEMA
        )
    )
    assert_matches_statement(
        queries.archived_pages(sharded, input_dir), "archived_pages", input_dir, "pages"
    )


def test_pages_round_trip_through_multiple_archives(spark, tmp_path):
    long_html = prose(1, 400)
    archive_dir = tmp_path / "with space %41"
    rows = [
        (i, f"http://a.example/{i}", long_html if i % 2 else prose(i, 300))
        for i in range(20)
    ]
    rows += [
        rows[19],
        (None, "http://a.example/\xe9", long_html),
        (30, "http://a.example/x y\r\nWARC-Type: no", ""),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1), "digest", "payload"
    )
    archives_df = write_archives(pages_df, str(archive_dir), archive_bytes=4000)
    assert archives_df.count() > 3
    # Simulate an orphaned file left by a lost executor.
    (archive_dir / "stray.warc.gz").write_bytes(
        next(archive_dir.glob("*.warc.gz")).read_bytes()
    )

    records_df = read_archives(list_archives(spark, str(archive_dir)))
    assert sorted_values(records_df.groupBy("refers_to").count()) == [
        (None, 13),
        (19, 10),
    ]
    rows[-1] = (30, "http://a.example/x%20y%0D%0AWARC-Type:%20no", "")
    restored_df = resolve_revisits(records_df).selectExpr(
        "page_id", "url", "CAST(payload AS STRING)"
    )
    assert sorted_values(restored_df) == sorted_values(
        spark.createDataFrame(rows, PAGES_SCHEMA)
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(archive_dir))


def read_archive_with_stdlib(archive_path):
    """Yield each record's headers and payload using only the standard library. Decompresses the whole file."""
    remaining = gzip.decompress(archive_path.read_bytes())
    while remaining:
        raw_header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, header_lines = raw_header.split(b"\r\n", 1)
        headers = BytesHeaderParser().parsebytes(header_lines)
        length = int(headers["Content-Length"])
        block = remaining[:length]
        trailer = remaining[length : length + 4]
        remaining = remaining[length + 4 :]
        assert (version, trailer, headers["WARC-Block-Digest"]) == (
            b"WARC/1.1",
            b"\r\n\r\n",
            format_sha1_digest(block),
        )
        yield headers, block.split(b"\r\n\r\n", 1)[1]


def format_sha1_digest(content):
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def test_stdlib_reader_recovers_every_page_with_unique_record_id(sharded, tmp_path):
    long_html = prose(1, 400)
    pages = [
        (1, long_html),
        (2, long_html),
        (2, long_html),
        (None, long_html),
        (None, long_html),
        (3, "\xe9"),
        (3, "\xe9"),
        (4, None),
    ]
    rows = [(page_id, f"http://a.example/{page_id}", html) for page_id, html in pages]
    archives_df = write_archives(
        sharded.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path)
    )
    records = {
        rec[0]["WARC-Record-ID"]: rec
        for path in tmp_path.glob("*.warc.gz")
        for rec in read_archive_with_stdlib(path)
    }

    restored_pages = []
    for headers, payload in records.values():
        if headers["WARC-Type"] == "revisit":
            original, payload = records[headers["WARC-Refers-To"]]
            assert (original["WARC-Type"], original["WARC-Target-URI"]) == (
                "response",
                "http://a.example/2",
            )
        assert headers["WARC-Payload-Digest"] == format_sha1_digest(payload)
        restored_pages.append((headers["WARC-Target-URI"], payload.decode()))
    assert sorted(restored_pages) == sorted((url, html or "") for _, url, html in rows)
    revisit_refs = sorted_values(read_archives(archives_df), "page_id", "refers_to")
    assert revisit_refs == [
        (None, 2),
        (None, 2),
        (1, 2),
        *((page_id, None) for page_id in (2, 2, 3, 3, 4)),
    ]


def test_very_long_header_round_trips():
    url = "http://a.example/" + "x" * (20 << 20)
    first, second = read_records(
        io.BytesIO(write_member({"WARC-Target-URI": url}, b"body") + VALID_MEMBER)
    )
    assert (first.fields["warc-target-uri"], first.payload, second.payload) == (
        url,
        b"body",
        b"payload",
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_archives(
            write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
        ).count()
        == 0
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, len(VALID_MEMBER), 1 << 16])
@pytest.mark.parametrize(
    "damaged, error",
    [
        (make_modified_member(b"payload", b"pAyload"), "block-digest"),
        (make_modified_member(b"Length: 7", b"Length: 6"), "declared length"),
        (make_modified_member(b"Length: 7", b"Length: 9"), "declared length"),
        (make_modified_member(b"Length: 7", b"Length: -"), "no WARC header"),
        (make_modified_member(b"sha1:", b"sha1:!"), "unreadable digest"),
        (
            write_member({"WARC-Payload-Digest": f"sha256:{'0' * 64}"}, b"payload"),
            "payload-digest",
        ),
        (gzip.compress(gzip.decompress(VALID_MEMBER) * 2), "declared length"),
        (VALID_MEMBER[:-8] + bytes(8), "data check"),
        (b"junk", "header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_record_and_continues(damaged, error, chunk_bytes):
    first, middle, last = read_records(
        io.BytesIO(VALID_MEMBER + damaged + VALID_MEMBER), chunk_bytes
    )
    assert (first.offset, middle.offset, last.offset) == (
        0,
        len(VALID_MEMBER),
        len(VALID_MEMBER + damaged),
    )
    assert first.payload == last.payload == b"payload" and error in middle.error


def test_detects_truncation_at_any_byte():
    for end in range(1, len(VALID_MEMBER)):
        assert [
            bool(record.error)
            for record in read_records(io.BytesIO(VALID_MEMBER + VALID_MEMBER[:end]))
        ] == [False, True]


def test_reads_third_party_archives_and_strict_mode_raises_on_corruption(
    spark, tmp_path
):
    header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: SHA-256:{hashlib.sha256(b'hi').hexdigest()}\r\n"
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(f"{header}content-length: 2\r\n\r\nhi\r\n\r\n".encode())
        + VALID_MEMBER[:30]
    )
    archives_df = list_archives(spark, str(tmp_path))
    assert values(
        read_archives(archives_df, strict=False),
        "record_type",
        "page_id",
        "payload",
        "error",
    ) == [
        ("resource", None, b"hi", None),
        (None, None, None, "the archive ends inside a record"),
    ]
    with pytest.raises(Exception, match="ends inside a record"):
        read_archives(archives_df).collect()
