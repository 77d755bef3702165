"""File-level checks that exclude files that would load without error but corrupt the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.loading.deliveries import check_headers, find_resent_files
from tillhouse.schemas import AUDIT, STRING, Feed, TableSpec, columns
from tillhouse.sources.delimited import exclude_files
from tillhouse.sources.scratch import materialize, materialize_with_metrics
from tillhouse.sources.warehouse import Warehouse


def held_files_table(feed: Feed) -> TableSpec:
    return TableSpec(
        AUDIT, f"{feed.name}_held_files", columns(file_name=STRING, reason=STRING)
    )


def screen_files(warehouse: Warehouse, feed: Feed, lines: DataFrame) -> DataFrame:
    """Return the lines of files that have a valid header and don't duplicate an earlier valid file.

    Excluded files are recorded in the feed's :func:`held_files_table`. ``lines`` should include
    previously loaded files so that resends of them are detected.
    """
    header_mismatches = materialize(_validate_file_headers(lines, feed).dropna())

    resend_reason = F.format_string("resend of %s", "first_file").alias("reason")
    resent_files = find_resent_files(exclude_files(lines, header_mismatches)).where(
        "is_resend"
    )

    held_files = header_mismatches.unionByName(
        resent_files.select("file_name", resend_reason)
    )
    return exclude_files(
        lines, warehouse.table(held_files_table(feed)).replace(held_files)
    )


def quarantine_header_mismatches(
    warehouse: Warehouse, feed: Feed, lines: DataFrame
) -> DataFrame | None:
    """Return the lines of files with a valid header, or None if there are no such files.

    Other files are added to the feed's :func:`held_files_table`, and removed from it once fixed.
    """
    header_results, (valid_count,) = materialize_with_metrics(
        _validate_file_headers(lines, feed), F.count_if(F.isnull("reason"))
    )
    table = warehouse.table(held_files_table(feed))
    held_files = table.replace(
        table.read()
        .join(header_results, "file_name", "left_anti")
        .union(header_results.dropna())
    )
    return exclude_files(lines, held_files) if valid_count else None


def _validate_file_headers(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file, with a ``reason`` if a positional load would misread it."""
    is_mismatch = F.col("verdict").isin("reordered", "unknown")
    reason = F.when(is_mismatch, F.format_string("%s header", "verdict"))
    return check_headers(lines, feed).select("file_name", reason.alias("reason"))
