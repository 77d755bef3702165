"""Tests for WARC reads and writes, using synthetic pages and deliberately corrupted archives."""

from __future__ import annotations

import gzip
import hashlib
import io
import shutil
from pathlib import Path
from random import Random

import duckdb
import pytest
from pyspark.errors import PythonException

from tests.llm.support import prose, with_conflicting_columns
from tillhouse.definitions import read_query_sql
from tillhouse.llm import queries
from tillhouse.llm.warc import list_archives, read_archives, write_archives
from tillhouse.llm.warc_format import read_records

SCHEMA = "page_id long, url string, html string"


def make_legacy_warc_record(
    block: bytes, length: int | None = None, digest_of: bytes | None = None
) -> bytes:
    """Build a WARC/1.0 record with a folded header and a hex digest, as other tools may write."""
    digest = hashlib.sha256(block if digest_of is None else digest_of).hexdigest()
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nNote: two\r\n lines\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\nContent-Length: {length or len(block)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n")


def test_pages_round_trip_byte_for_byte(scattered, tmp_path):
    long_html = prose(Random(1), 300_000)
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    warc_framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    html = [
        None,
        "",
        warc_framing,
        long_html,
        at_threshold,
        at_threshold,
        at_threshold,
        below_threshold,
        below_threshold,
        long_html + ".",
    ]
    rows = [
        (page_id, f"https://example.org/{page_id}", text)
        for page_id, text in enumerate(html)
    ]
    pages_df = with_conflicting_columns(scattered.createDataFrame(rows, SCHEMA))
    archives_df = write_archives(
        pages_df, str(tmp_path / "50% of a crawl"), archive_bytes=1000
    )
    records = read_archives(archives_df).where("record_type != 'warcinfo'").collect()
    records_by_id = {int(row.headers["page-id"]): row for row in records}

    assert (
        len(records) == len(rows) == sum(row.records for row in archives_df.collect())
    )
    for page_id, url, text in rows:
        record = records_by_id[page_id]
        payload = (text or "").encode()
        expected = ("revisit", b"") if page_id in (4, 5) else ("response", payload)
        assert (record.record_type, record.payload) == expected
        assert (record.url, record.payload_digest) == (
            url,
            hashlib.sha1(payload).hexdigest(),
        )
        archive_content = Path(record.path.removeprefix("file:")).read_bytes()
        assert (
            f"Page-ID: {page_id}\r\n".encode()
            in gzip.decompress(archive_content[record.offset :])[:500]
        )
    assert (
        records_by_id[4].headers["warc-refers-to"]
        == records_by_id[6].headers["warc-record-id"]
    )


def test_handles_null_ids_duplicates_and_unsafe_urls(spark, tmp_path):
    html = "x" * 1000
    rows = [(1, "a b\r\nPage-ID: 9", html), (1, None, html), (None, "", html)]
    records_df = read_archives(
        write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    )
    actual_df = records_df.selectExpr("record_type", "url", "headers['page-id']").where(
        "url IS NOT NULL"
    )
    assert sorted(actual_df.collect()) == [
        ("response", "a%20b%0D%0APage-ID:%209", "1"),
        ("response", "about:blank", "1"),
        ("revisit", "about:blank", None),
    ]


def test_export_excludes_orphan_files_from_failed_attempts(spark, tmp_path):
    (tmp_path / "left-behind.warc.gz").write_bytes(
        make_legacy_warc_record(b"half")[:-9]
    )
    orphan_files_df = list_archives(spark, str(tmp_path))
    with pytest.raises(PythonException, match="left-behind.warc.gz at byte 0"):
        read_archives(orphan_files_df).collect()
    assert (
        "ends within a member"
        in read_archives(orphan_files_df, strict=False).first().error
    )

    pages_df = spark.createDataFrame([(1, "u", "page")], SCHEMA)
    assert read_archives(write_archives(pages_df, str(tmp_path))).count() == 2
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


def test_copied_export_reads_from_new_location(spark, tmp_path):
    write_archives(
        spark.createDataFrame([(1, "u", "page")], SCHEMA), str(tmp_path / "first")
    )
    copy_dir = shutil.copytree(tmp_path / "first", tmp_path / "second")
    records_df = read_archives(list_archives(spark, str(copy_dir)))
    (record,) = records_df.where("record_type = 'response'").collect()
    assert (Path(record.path.removeprefix("file:")).parent, record.payload) == (
        copy_dir,
        b"page",
    )


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (make_legacy_warc_record(b"changed", digest_of=b"original"), "doesn't match"),
        (
            make_legacy_warc_record(b"longer than it says" * 9000, length=4),
            "Content-Length",
        ),
        (make_legacy_warc_record(b"shorter", length=400), "Content-Length"),
        (make_legacy_warc_record(b"negative", length=-1), "not a number"),
        (gzip.compress(b"plain text\r\n\r\n"), "not a WARC record"),
        (gzip.compress(b"WARC/1.1\r\nno end"), "no end"),
        (make_legacy_warc_record(b"wrong checksum")[:-8] + bytes(8), "decompressed"),
        (make_legacy_warc_record(Random(1).randbytes(50_000))[:20_000], "decompressed"),
        (bytes(16 * 1024), "decompressed"),
    ],
    ids=[
        "digest",
        "long",
        "short",
        "negative",
        "foreign",
        "endless",
        "checksum",
        "cut",
        "zeros",
    ],
)
def test_reader_recovers_after_corrupt_record(damaged, error):
    first, middle, last = read_records(
        io.BytesIO(
            make_legacy_warc_record(b"one") + damaged + make_legacy_warc_record(b"two")
        )
    )
    assert (first.payload, middle.payload, last.payload) == (b"one", None, b"two")
    assert error in middle.error and last.offset - middle.offset == len(damaged)
    assert first.headers["note"] == "two lines"


def test_bit_flip_corrupts_at_most_one_record():
    members = [
        make_legacy_warc_record(b"one"),
        make_legacy_warc_record(prose(Random(2), 40).encode()),
        make_legacy_warc_record(b"two"),
    ]
    for offset in range(len(members[0]), len(members[0]) + len(members[1])):
        archive = bytearray(b"".join(members))
        archive[offset] ^= 1 << offset % 8
        first, *_, last = read_records(io.BytesIO(archive))
        assert (first.payload, last.payload) == (b"one", b"two")


def test_non_strict_read_recovers_after_truncated_gzip_member(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_legacy_warc_record(b"one")
        + make_legacy_warc_record(b"half")[:40]
        + make_legacy_warc_record(b"two")
    )
    records = read_archives(list_archives(spark, str(tmp_path)), strict=False).collect()
    assert [row.payload for row in records] == [b"one", None, b"two"]


def test_stream_is_read_lazily():
    stream = io.BytesIO(
        b"".join(
            make_legacy_warc_record(Random(seed).randbytes(50_000))
            for seed in range(40)
        )
    )
    assert len(next(read_records(stream)).payload) == 50_000
    assert stream.tell() < 100_000


def test_archived_pages_query_matches_sql_definition(spark, large_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{large_data}/pages.parquet").create_view("pages")
    expected = connection.sql(read_query_sql(queries.archived_pages)).fetchall()
    assert sorted(queries.archived_pages(spark, large_data).collect()) == sorted(
        expected
    )
