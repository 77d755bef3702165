"""Audit log of the load status of each delivered file.

Loads and merges are numbered sequentially. Each quarantines its bad lines and logs a status per
file, then commits its rows and load number to the raw table atomically. A run that stops before
the commit is ignored: the next run reuses its number and overwrites its log entries.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.loading.quarantine import quarantine
from tillhouse.schemas import AUDIT, LONG, STRING, Feed, TableSpec, columns
from tillhouse.session import run_concurrently
from tillhouse.sources.delimited import (
    UNREAD_FILE_LINE_NO,
    is_valid_line,
    is_rejected,
    is_skipped,
    exclude_files,
)
from tillhouse.sources.scratch import materialize_with_metrics
from tillhouse.sources.warehouse import Table, Warehouse

FINISHED = "FINISHED"
FAILED = "FAILED"

_COLUMNS = columns(
    file_name=STRING,
    status=STRING,
    data_lines=LONG,
    bad_lines=LONG,
    first_bad_line=LONG,
    loaded_rows=LONG,
)


class BadLinePolicy(StrEnum):
    """How a load handles a bad line. The line is quarantined under every policy."""

    SKIP_LINE = "skip_line"
    FAIL_FILE = "fail_file"
    FAIL_LOAD = "fail_load"


@dataclass(frozen=True)
class LoadCounts:
    """Line counts by outcome. The four counts sum to the total number of lines in the load."""

    loaded: int
    rejected: int
    withheld: int  # Valid lines in failed files
    skipped: int  # Headers, empty lines, and one per unreadable entry


def load_log_table(feed: Feed) -> TableSpec:
    return TableSpec(AUDIT, f"{feed.name}_loads", _COLUMNS, appendable=True)


def get_last_load_no(raw_table: Table) -> int:
    return raw_table.marks.get("load_no", 0)


def get_finished_loads(warehouse: Warehouse, feed: Feed) -> set[str]:
    """Return the names of the log partitions that belong to committed loads."""
    last_load_no = get_last_load_no(warehouse.table(feed.table))
    return {
        name
        for name in warehouse.table(load_log_table(feed)).folders
        if int(name) <= last_load_no
    }


def read_load_log(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the status of each file in each committed load.

    The status is FINISHED or FAILED, or EMPTY or IGNORED if the file could not be read. The next
    load retries every file that is not FINISHED.
    """
    return warehouse.table(load_log_table(feed)).read(
        get_finished_loads(warehouse, feed)
    )


def count_rejected_since(warehouse: Warehouse, feed: Feed, load_no: int) -> int:
    """Count the lines rejected by committed loads after ``load_no``."""
    recent_loads = {
        name for name in get_finished_loads(warehouse, feed) if int(name) > load_no
    }
    file_statuses = warehouse.table(load_log_table(feed)).read(recent_loads)
    return file_statuses.agg(F.sum("bad_lines")).first()[0] or 0


def get_finished_files(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the ``file_name`` of each successfully loaded or merged file."""
    return (
        read_load_log(warehouse, feed)
        .where(F.col("status") == FINISHED)
        .select("file_name")
    )


def filter_unloaded_lines(
    warehouse: Warehouse, feed: Feed, lines: DataFrame
) -> DataFrame:
    """Return the lines of files not listed by :func:`get_finished_files`."""
    if not get_last_load_no(warehouse.table(feed.table)):
        return lines
    return exclude_files(lines, get_finished_files(warehouse, feed))


def record_load(
    warehouse: Warehouse,
    feed: Feed,
    parsed: DataFrame,
    load_no: int,
    on_bad_line: BadLinePolicy = BadLinePolicy.SKIP_LINE,
) -> tuple[LoadCounts, DataFrame]:
    """Quarantine bad ``parsed`` lines, log file statuses, and return counts and failed files."""
    parse_summary, (valid_count, rejected_count, skipped_count) = (
        materialize_with_metrics(
            _summarize_parse_results(parsed),
            _count_lines_where(is_valid_line()),
            _count_lines_where(is_rejected()),
            _count_lines_where(is_skipped()),
        )
    )
    is_failed = {
        BadLinePolicy.SKIP_LINE: F.lit(False),
        BadLinePolicy.FAIL_FILE: F.col("bad_lines") > 0,
        BadLinePolicy.FAIL_LOAD: F.lit(rejected_count > 0),
    }[on_bad_line]
    log_table = warehouse.table(load_log_table(feed))
    write_steps = [
        partial(
            log_table.append,
            _compute_file_statuses(parse_summary, is_failed),
            str(load_no),
        )
    ]
    if rejected_count:
        rejects = parse_summary.where(is_rejected()).withColumnRenamed(
            "verdict", "reason"
        )
        write_steps.append(partial(quarantine, warehouse, feed, rejects))
    file_statuses = run_concurrently(warehouse.spark, write_steps)[0]

    loaded_count = valid_count
    if rejected_count and on_bad_line is not BadLinePolicy.SKIP_LINE:
        loaded_count = file_statuses.agg(F.sum("loaded_rows")).first()[0]
    counts = LoadCounts(
        loaded_count, rejected_count, valid_count - loaded_count, skipped_count
    )
    return counts, file_statuses.where(F.col("status") == FAILED)


def _summarize_parse_results(parsed: DataFrame) -> DataFrame:
    """Keep one row per rejected line and count the rest by file and verdict, in a single pass."""
    detail_cols = ("line_no", "field_count", "line_text")
    reject_details = [
        F.when(is_rejected(), F.col(name)).alias(name) for name in detail_cols
    ]
    unread_status = F.when(
        F.col("line_no") == UNREAD_FILE_LINE_NO, F.col("line_text")
    ).alias("unread")
    grouped = parsed.groupBy("file_name", "verdict", unread_status, *reject_details)
    return grouped.agg(F.count("*").alias("lines"))


def _compute_file_statuses(parse_summary: DataFrame, is_failed: Column) -> DataFrame:
    file_stats = parse_summary.groupBy("file_name").agg(
        _count_lines_where(~is_skipped()).alias("data_lines"),
        _count_lines_where(is_rejected()).alias("bad_lines"),
        F.min("line_no").alias("first_bad_line"),
        F.max("unread").alias("unread"),
    )
    status_cols = {
        "status": F.coalesce("unread", F.when(is_failed, FAILED).otherwise(FINISHED)),
        "loaded_rows": F.when(is_failed, 0).otherwise(
            F.col("data_lines") - F.col("bad_lines")
        ),
    }
    return file_stats.withColumns(status_cols).select(*_COLUMNS.names)


def _count_lines_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0))
