"""Read pipe-delimited files with line numbers and parse the lines into typed rows.

Spark's CSV reader is unsuitable for these feeds: it reads empty fields as null while the warehouse
stores ``''``, only detects malformed fields that the query selects, and doesn't report line
numbers. Files are therefore read as text and split here.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.values import any_of, is_double, is_int
from tillhouse.operators.frames import (
    create_literal_df,
    create_empty_df,
    with_columns_once,
)
from tillhouse.operators.joins import lookup_join, materialize_lookup
from tillhouse.schemas import (
    DELIVERY_ORDER,
    DOUBLE,
    FILE_LINES,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    Feed,
    columns,
)
from tillhouse.session import run_concurrently, with_defaults
from tillhouse.sources.folders import FileEntry, Folder
from tillhouse.tasks import TASK_INPUT_BYTES_KEY

DELIMITER = "|"

# Line validation results. The last three are rejection reasons.
SKIPPED = "skipped"
VALID = "good"
BAD_FIELD_COUNT = "width"
BAD_TYPE = "type"
MISSING_KEY = "keyless"

# An unreadable entry gets one placeholder row with this line number and the reason as its text.
UNREAD_FILE_LINE_NO = 0
EMPTY = "EMPTY"
IGNORED = "IGNORED"

BYTE_ORDER_MARK = "\ufeff"

_SPARK_PREFIX = "file_name="
_SPARK_MARKERS = re.compile(r"_SUCCESS|\..*\.crc")
_FIELD_VALIDATORS = {INT: is_int, DOUBLE: is_double}


def read_files(
    spark: SparkSession, folder: str, paths: list[str] | None = None
) -> DataFrame:
    """Return one row per line of the files in ``folder``, optionally limited to ``paths``.

    A subfolder is treated as one multipart file, with parts ordered by name. A file's arrival time
    is its modification time. Large files are read in parallel blocks: the first pass counts the
    lines in each block so that the second can assign line numbers without shuffling the lines.
    """
    # Both passes must use the same file splits, even if the executor count changes between them.
    parallelism = str(spark.sparkContext.defaultParallelism)
    session = with_defaults(spark, {"spark.sql.files.minPartitionNum": parallelism})
    session.conf.set(TASK_INPUT_BYTES_KEY, "0")
    patterns = [_escape_glob(path) for path in paths or [folder]]
    input_folder = Folder(spark, folder)
    # Stripping the common path prefix lets about 700,000 blocks fit in one broadcast.
    path_suffix = F.substr("_metadata.file_path", F.lit(len(input_folder.path_on_host)))
    text_df = session.read.text(patterns, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("uri"),
        path_suffix.alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    blocks_df = text_df.groupBy("uri", "path", "block").agg(
        F.count("*").alias("lines"),
        F.min("position").alias("first_position"),
        F.max("modified").alias("modified"),
    )
    file_window = Window.partitionBy("file_name")
    lines_before = F.sum("lines").over(file_window.orderBy("path", "block")) - F.col(
        "lines"
    )
    offsets_df = blocks_df.withColumn(
        "file_name", _entry_name(input_folder, "uri")
    ).select(
        "path",
        "block",
        "file_name",
        F.max("modified").over(file_window).cast(TIMESTAMP).alias("arrived_at"),
        (lines_before - F.col("first_position") + 1).alias("shift"),
    )
    return (
        lookup_join(text_df, materialize_lookup(offsets_df), ["path", "block"])
        .withColumn("line_no", F.col("position") + F.col("shift"))
        .select(*FILE_LINES.names)
    )


def read_new_files(
    spark: SparkSession,
    folder: str,
    known_files_df: DataFrame,
    files_per_batch: int = 1000,
) -> Iterator[DataFrame]:
    """Yield lines for each batch of entries whose ``file_name`` is not in ``known_files_df``.

    Known files are never opened. Unreadable files get placeholders as in :func:`with_unread_files`.
    """
    input_folder = Folder(spark, folder)
    entries = _list_deliveries(input_folder)
    for start in range(0, len(entries), files_per_batch):
        batch = {
            _file_name(entry): entry
            for entry in entries[start : start + files_per_batch]
        }
        seen_df = (
            known_files_df.where(F.col("file_name").isin(*batch))
            .select("file_name")
            .distinct()
        )
        for (name,) in seen_df.collect():
            del batch[name]
        if paths := [
            input_folder.child(entry.name)
            for entry in batch.values()
            if _is_readable(entry)
        ]:
            yield _append_unread_entries(
                read_files(spark, folder, paths), list(batch.values())
            )
        elif batch:
            yield _append_unread_entries(
                create_empty_df(spark, FILE_LINES), list(batch.values())
            )


def with_unread_files(lines_df: DataFrame, folder: str) -> DataFrame:
    """Add an ``UNREAD_FILE_LINE_NO`` row for each entry Spark skips, so that it gets reported.

    Spark skips zero-byte files and names such as ``_late`` that indicate an incomplete upload.
    """
    return _append_unread_entries(
        lines_df, _list_deliveries(Folder(lines_df.sparkSession, folder))
    )


def with_byte_order_marks(lines_df: DataFrame, folder: str) -> DataFrame:
    """Restore the BOMs that the text reader strips from first lines. This opens every file."""
    spark = lines_df.sparkSession
    bom = BYTE_ORDER_MARK.encode()

    def has_bom(parent: Folder, entry: FileEntry) -> bool:
        child = Folder(spark, parent.child(entry.name))
        if entry.size is not None:
            return child.first_bytes(len(bom)) == bom
        return any(
            has_bom(child, part)
            for part in [*filter(_is_readable, child.entries())][:1]
        )

    input_folder = Folder(spark, folder)
    entries = list(filter(_is_readable, input_folder.entries()))
    bom_flags = run_concurrently(
        spark, [partial(has_bom, input_folder, entry) for entry in entries]
    )
    bom_rows = [
        (_file_name(e), 1, BYTE_ORDER_MARK)
        for e, found in zip(entries, bom_flags)
        if found
    ]
    bom_df = create_literal_df(
        spark, columns(file_name=STRING, line_no=LONG, mark=STRING), bom_rows
    )
    joined_df = lookup_join(lines_df, bom_df, ["file_name", "line_no"])
    return joined_df.withColumn("line_text", F.concat_ws("", "mark", "line_text")).drop(
        "mark"
    )


def _list_deliveries(folder: Folder) -> list[FileEntry]:
    return [
        entry for entry in folder.entries() if not _SPARK_MARKERS.fullmatch(entry.name)
    ]


def _is_readable(entry: FileEntry) -> bool:
    return entry.size != 0 and not entry.is_hidden


def _file_name(entry: FileEntry) -> str:
    return entry.name.removeprefix(_SPARK_PREFIX)


def _append_unread_entries(lines_df: DataFrame, entries: list[FileEntry]) -> DataFrame:
    unread_rows = [
        (
            _file_name(entry),
            UNREAD_FILE_LINE_NO,
            entry.modified,
            IGNORED if entry.is_hidden else EMPTY,
        )
        for entry in entries
        if not _is_readable(entry)
    ]
    if not unread_rows:
        return lines_df
    schema = columns(file_name=STRING, line_no=LONG, arrived_at=LONG, line_text=STRING)
    unread_df = create_literal_df(lines_df.sparkSession, schema, unread_rows)
    arrived_at = F.timestamp_millis("arrived_at").cast(TIMESTAMP)
    return lines_df.unionByName(unread_df.withColumn("arrived_at", arrived_at))


def exclude_files(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    return lookup_join(
        lines_df, files_df.select("file_name"), ["file_name"], "left_anti"
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every path as a glob pattern."""
    return re.sub(r"[][\\*?{}]", r"\\\g<0>", path)


def _entry_name(folder: Folder, uri_col: str) -> Column:
    """Extract the name of the top-level entry in ``folder`` from the file URI in ``uri_col``.

    Strips the prefix from subfolders that Spark wrote with ``partitionBy("file_name")``.
    """
    depth = folder.path_on_host.rstrip("/").count("/")
    entry = F.regexp_extract(
        uri_col, rf"\A[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}/([^/]+)", 1
    )
    decoded = F.url_decode(F.replace(entry, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, rf"\A{_SPARK_PREFIX}", "")


def is_data_line() -> Column:
    """Return whether a line is a data line, i.e. neither empty nor the header."""
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def split_fields(text: Column) -> Column:
    """Split a line into fields, keeping trailing empty fields. Quoting is not supported."""
    return F.split(text, f"\\{DELIMITER}", -1)


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Add the ``fields`` array column used by :func:`field_text`."""
    return with_columns_once(lines_df, fields=split_fields(F.col("line_text")))


def field_text(feed: Feed, name: str) -> Column:
    """Return a column's raw text by schema position. Header names never affect column order."""
    return F.get("fields", feed.names.index(name))


def parse_lines(
    lines_df: DataFrame, feed: Feed, *, need_key: bool = False
) -> DataFrame:
    """Validate each line and add its ``verdict``, ``field_count`` and the feed's typed columns.

    Typed columns are only meaningful for valid lines. Strings are unchanged, and empty int and
    double fields become null. With ``need_key``, lines with an empty key field are rejected.
    """
    has_type_error = any_of(
        (field_text(feed, f.name) != "")
        & ~_FIELD_VALIDATORS[f.dataType](field_text(feed, f.name))
        for f in feed.schema
        if f.dataType in _FIELD_VALIDATORS
    )
    verdict = (
        F.when(~is_data_line(), SKIPPED)
        .when(F.size("fields") != len(feed.schema), BAD_FIELD_COUNT)
        .when(has_type_error, BAD_TYPE)
        .when(
            any_of(field_text(feed, name) == "" for name in feed.key if need_key),
            MISSING_KEY,
        )
        .otherwise(VALID)
    )
    return with_fields(lines_df).select(
        *FILE_LINES.names,
        verdict.alias("verdict"),
        F.size("fields").alias("field_count"),
        *(
            field_text(feed, f.name).try_cast(f.dataType).alias(f.name)
            for f in feed.schema
        ),
    )


def is_valid_line() -> Column:
    return F.col("verdict") == VALID


def is_skipped() -> Column:
    return F.col("verdict") == SKIPPED


def is_rejected() -> Column:
    return F.col("verdict").isin(BAD_FIELD_COUNT, BAD_TYPE, MISSING_KEY)


def parse_keyed_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the lineage and typed feed columns of valid lines that have a complete key."""
    parsed_df = parse_lines(lines_df, feed, need_key=True)
    return parsed_df.where(is_valid_line()).select(*DELIVERY_ORDER, *feed.names)
