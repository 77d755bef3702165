"""Small-file compaction for a warehouse fragmented by many small loads."""

from __future__ import annotations

from functools import partial

from tillhouse.loading.load_log import get_finished_loads, load_log_table
from tillhouse.schemas import FEEDS
from tillhouse.session import run_concurrently
from tillhouse.sources.compaction import compact_table
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.tables import get_existing_tables, get_referenced_folders, unused_folders


def compact_warehouse(warehouse: Warehouse) -> list[str]:
    """Compact the small files of every table that grows by appending, without changing any rows.

    Each table is swapped atomically, so an interrupted compaction is safe to rerun. Replaced
    folders written by this ``warehouse`` instance are deleted. Those from earlier runs are
    returned, for the operator to delete once no job is reading them.
    """
    tables = get_existing_tables(warehouse)
    feeds_by_log_table = {load_log_table(feed).name: feed for feed in FEEDS}

    def compact(table: Table) -> None:
        # Leave the log entries of unfinished loads uncompacted so that a retry can overwrite them.
        feed = feeds_by_log_table.get(table.spec.name)
        compact_table(table, get_finished_loads(warehouse, feed) if feed else None)

    tables_to_compact = [
        table for table in tables if table.spec.appendable or table.spec.dated_by
    ]
    run_concurrently(
        warehouse.spark, [partial(compact, table) for table in tables_to_compact]
    )
    referenced_folders = get_referenced_folders(tables)
    for table in tables:
        table.free_replaced(referenced_folders)
    return unused_folders(warehouse)
