"""Idempotent, append-only loading of delivered lines into raw tables."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.loading.load_log import (
    LoadCounts,
    BadLinePolicy,
    get_last_load_no,
    record_load,
    filter_unloaded_lines,
)
from tillhouse.schemas import INT, LINEAGE, STRING, Feed, columns
from tillhouse.sources.delimited import is_valid_line, parse_lines, exclude_files
from tillhouse.sources.partitions import span_of
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tasks import repartition_if_needed

log = logging.getLogger(__name__)

# The partition for rejected and skipped lines, and the parse metadata written for every line.
_EXCLUDED_PARTITION = "aside"
_PARSE_RESULT_COLUMNS = columns(verdict=STRING, field_count=INT, line_text=STRING)


class LoadError(RuntimeError):
    """Raised when a ``FAIL_LOAD`` load encounters a bad line. No rows are loaded."""


def load_if_empty(
    warehouse: Warehouse,
    feed: Feed,
    lines: DataFrame,
    on_bad_line: BadLinePolicy = BadLinePolicy.SKIP_LINE,
) -> LoadCounts | None:
    """Run the initial load of a raw table. If it already has rows, do nothing and return None."""
    if warehouse.table(feed.table).has_rows():
        log.info("%s already has rows, so nothing is loaded", feed.name)
        return None
    return load_lines(warehouse, feed, lines, on_bad_line)


def load_new_files(
    warehouse: Warehouse,
    feed: Feed,
    lines: DataFrame,
    on_bad_line: BadLinePolicy = BadLinePolicy.SKIP_LINE,
) -> LoadCounts:
    """Append files that have not been loaded yet, matching by name. Failed files are retried."""
    return load_lines(
        warehouse, feed, filter_unloaded_lines(warehouse, feed, lines), on_bad_line
    )


def load_lines(
    warehouse: Warehouse,
    feed: Feed,
    lines: DataFrame,
    on_bad_line: BadLinePolicy = BadLinePolicy.SKIP_LINE,
    **marks: Any,
) -> LoadCounts:
    """Append lines to the raw table as one load, committing the ``marks`` metadata with the rows.

    Lines are parsed and written once: valid lines to date partitions, the rest to a separate
    partition. The load log and quarantine are derived from a few columns of that output.
    """
    on_bad_line = BadLinePolicy(on_bad_line)
    raw_table = warehouse.table(feed.table)
    load_no = get_last_load_no(raw_table) + 1
    partition_expr = F.when(is_valid_line(), raw_table.span()).otherwise(
        _EXCLUDED_PARTITION
    )
    lines = repartition_if_needed(lines, by=["file_name", "line_no"])
    written_folders = raw_table.write_spans(
        parse_load(lines, feed, load_no), partition_expr
    )
    parsed = raw_table.scan(
        written_folders.values(), also=[*LINEAGE, *_PARSE_RESULT_COLUMNS]
    )
    counts, failed_files = record_load(warehouse, feed, parsed, load_no, on_bad_line)

    if counts.rejected and on_bad_line is BadLinePolicy.FAIL_LOAD:
        raw_table.commit(raw_table.folders, load_no=load_no)
        raw_table.discard(written_folders.values())
        raise LoadError(f"{feed.name}: {counts.rejected} bad lines; nothing is loaded")
    new_folders = {
        name: folder
        for name, folder in written_folders.items()
        if span_of(name) != _EXCLUDED_PARTITION
    }
    if counts.withheld:
        new_folders = raw_table.write_spans(
            exclude_files(raw_table.scan(new_folders.values(), LINEAGE), failed_files)
        )
    raw_table.commit(raw_table.folders | new_folders, load_no=load_no, **marks)
    raw_table.discard(written_folders.values())
    log.info("%s, load %d: %s", feed.name, load_no, counts)
    return counts


def parse_load(
    lines: DataFrame, feed: Feed, load_no: int, *, need_key: bool = False
) -> DataFrame:
    """Parse lines for storage, adding ``load_no`` and nulling ``line_text`` for valid lines."""
    return parse_lines(lines, feed, need_key=need_key).withColumns(
        {
            "load_no": F.lit(str(load_no)),
            "line_text": F.when(~is_valid_line(), F.col("line_text")),
        }
    )


def read_with_lineage(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a raw table with each row's source file and line number, where known."""
    raw_df = warehouse.table(feed.table).read(also=LINEAGE)
    return raw_df.select("file_name", "line_no", *feed.names)
