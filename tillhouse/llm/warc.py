"""Write pages to WARC archives and read them back, using one stream per file and task.

Each task attempt writes uniquely named files. Spark commits the export's manifest, so it lists only
files from successful attempts, and a lost executor can't add partial or duplicate records. A
success marker then finalizes the manifest, so a failed job can't be mistaken for a complete export.
Manifest paths are relative to the export folder, so the folder can be moved.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, MapType

from tillhouse.llm.batches import Batches, map_batches
from tillhouse.llm.columns import to_utf8_bytes, column, to_valid_text
from tillhouse.llm.warc_format import (
    CorruptRecordError,
    Record,
    parse_digest,
    build_gzip_member,
    build_header_block,
    format_digest,
    read_records,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import LONG, STRING, columns
from tillhouse.sources.folders import Folder, UniqueFolder
from tillhouse.sources.scratch import materialize

ARCHIVES = columns(path=STRING, records=LONG, length=LONG)
RECORDS = columns(
    path=STRING,
    offset=LONG,
    record_type=STRING,
    url=STRING,
    headers=MapType(STRING, STRING),
    http_headers=MapType(STRING, STRING),
    payload=BinaryType(),
    payload_digest=STRING,
    error=STRING,
)

# WARC extension fields that link records to their source rows.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST_NAME = "export-manifest"
_SUCCESS_MARKER = "export-finished"
_BUFFER_BYTES = 1024 * 1024
_BATCH_BYTES = 8 * 1024 * 1024
_BATCH_RECORDS = 4096
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1_000_000_000,
    compression_level: int = 6,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row to ``folder`` and return the manifest of files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: every row with the
    largest integer id becomes a response record, and the rest, including null ids, become revisit
    records that refer to it. Null HTML is written as empty, and a blank URL as ``about:blank``.
    Spaces and control characters in URLs are percent-encoded. Files roll over once they reach
    ``archive_bytes``.

    ``folder`` must be on shared storage and must not contain a completed export. An incomplete
    export can be rerun into the same folder; files from the earlier run are not listed.
    """
    spark = pages.sparkSession
    root = Folder(pages.sparkSession, folder)
    if root.has(_SUCCESS_MARKER):
        raise FileExistsError(f"{root.path} already holds an export")
    df = pages.select(
        column(id_column).cast(LONG),
        to_valid_text(url_column),
        to_utf8_bytes(html_column),
    )
    df = df.toDF("id", "url", "payload")
    # Records use SHA-1 payload digests, but SHA-1 is too weak to use as a deduplication key.
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    eligible_df = df.where(F.octet_length("payload") >= min_revisit_bytes)
    groups_df = eligible_df.groupBy("content").agg(
        F.max("id").alias("original"), F.count("*").alias("rows")
    )
    originals_df = materialize(groups_df.where("rows > 1").drop("rows"))
    captures_df = lookup_join(df, originals_df, ["content"]).select(
        "id",
        "url",
        "payload",
        F.unhex(F.sha1("payload")).alias("sha1"),
        "content",
        F.nullif("original", "id").alias("original"),
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_files,
        folder=root.path,
        date=date,
        limit=archive_bytes,
        level=compression_level,
    )
    manifest = UniqueFolder(spark, root.path, _MANIFEST_NAME)
    manifest.create()
    map_batches(captures_df, write, ARCHIVES).write.mode("append").parquet(
        manifest.path
    )
    root.add_note(_SUCCESS_MARKER, manifest.path.rpartition("/")[2])
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each archive in an export's manifest.

    If ``folder`` has no export, lists all ``*.warc.gz`` files recursively. Raises
    ``FileNotFoundError`` for an incomplete export, since it is missing pages.
    """
    root = Folder(spark, folder)
    if root.has(_SUCCESS_MARKER):
        manifest_df = spark.read.schema(ARCHIVES).parquet(
            root.child(root.read_note(_SUCCESS_MARKER))
        )
        return manifest_df.withColumn("path", F.concat(F.lit(root.child("")), "path"))
    if root.names(f"{_MANIFEST_NAME}-*"):
        raise FileNotFoundError(f"the export to {root.path} didn't finish")
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    return spark.read.load(root.path, "binaryFile", **options).select("path", "length")


def read_archives(archives: DataFrame, *, strict: bool = True) -> DataFrame:
    """Read the files in the ``path`` column into one ``RECORDS`` row per record, verifying digests.

    Header names are lowercased, and ``payload_digest`` is the declared digest in hex. If
    ``strict``, a corrupt record fails the job. Otherwise it produces a row with an ``error`` and a
    null payload, and subsequent valid records are still read.
    """
    paths_df = archives.select("path")
    repartitioned_df = paths_df.repartition(max(paths_df.count(), 1))
    return map_batches(repartitioned_df, partial(_read_files, strict=strict), RECORDS)


def _write_files(
    batches: Batches, folder: str, date: str, limit: int, level: int
) -> Batches:
    captures = (row for batch in batches for row in batch.to_pylist())
    members = (
        build_gzip_member(*_build_page_record(date=date, **capture), level)
        for capture in captures
    )
    for first_member in members:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        fs, path = _resolve_filesystem(f"{folder}/{filename}")
        with fs.open_output_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as out:
            n_records, n_bytes = 0, out.write(
                build_gzip_member(*_build_warcinfo_record(filename, date), level)
            )
            for member in chain([first_member], members):
                n_records, n_bytes = n_records + 1, n_bytes + out.write(member)
                if n_bytes >= limit:
                    break
        yield pa.record_batch(
            [[filename], [n_records], [n_bytes]], names=ARCHIVES.names
        )


def _build_warcinfo_record(name: str, date: str) -> tuple[dict, bytes]:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return fields, b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n"


def _build_page_record(
    id: int | None,
    url: str,
    payload: bytes,
    sha1: bytes,
    content: bytes,
    original: int | None,
    date: str,
) -> tuple[dict, bytes]:
    """Return the WARC header fields and content block for a page.

    Record ids are deterministic, so a revisit record can derive the id of its original.
    """
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(f"{id}/{content.hex()}"),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)
        or "about:blank",
        "WARC-Payload-Digest": format_digest(sha1),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: id,
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = build_header_block("HTTP/1.1 200 OK", http_fields)
    if original is None:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(f"{original}/{content.hex()}"),
        REFERS_TO_PAGE_ID: original,
    }
    return fields | revisit_fields, http_header


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _read_files(batches: Batches, strict: bool) -> Batches:
    schema = to_arrow_schema(RECORDS)
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        fs, path = _resolve_filesystem(uri)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as stream:
            for records in _batch_records(read_records(stream)):
                rows = [_record_to_row(uri, record, strict) for record in records]
                yield pa.RecordBatch.from_pylist(rows, schema)


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record.payload or b"")
        if size >= _BATCH_BYTES or len(batch) >= _BATCH_RECORDS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _record_to_row(uri: str, record: Record, strict: bool) -> dict:
    if record.error and strict:
        raise CorruptRecordError(f"{uri} at byte {record.offset}: {record.error}")
    digest = None if record.error else record.headers.get("warc-payload-digest")
    return vars(record) | {
        "path": uri,
        "record_type": record.headers.get("warc-type"),
        "url": record.headers.get("warc-target-uri"),
        "payload_digest": parse_digest(digest).hex() if digest else None,
    }


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (scheme-qualified, unescaped) to an Arrow filesystem and path."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
