"""Quarantine for rejected lines, with their location and reason so that senders can fix them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.schemas import AUDIT, INT, LONG, STRING, Feed, TableSpec, columns
from tillhouse.sources.delimited import is_rejected, parse_lines
from tillhouse.sources.warehouse import Warehouse

_COLUMNS = columns(
    file_name=STRING, line_no=LONG, reason=STRING, field_count=INT, line_text=STRING
)


def quarantine_table(feed: Feed) -> TableSpec:
    return TableSpec(AUDIT, f"{feed.name}_quarantine", _COLUMNS, appendable=True)


def rejected_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the lines that cannot be loaded, with the rejection reason."""
    rejects = parse_lines(lines, feed).where(is_rejected())
    return rejects.withColumnRenamed("verdict", "reason").select(*_COLUMNS.names)


def quarantine(warehouse: Warehouse, feed: Feed, rejects: DataFrame) -> DataFrame:
    """Append rejects not already in the feed's quarantine table, and return the full table."""
    table = warehouse.table(quarantine_table(feed))
    new_rejects = rejects.join(
        table.read(), ["file_name", "line_no", "line_text"], "left_anti"
    )
    table.append(new_rejects.select(*_COLUMNS.names), str(table.version + 1))
    return table.read()
