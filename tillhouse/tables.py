"""Registry of all tables that jobs may write, and helpers for opening an existing warehouse."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.analytics.estimates import ORDER_SKETCHES
from tillhouse.loading.load_log import load_log_table
from tillhouse.loading.quarantine import quarantine_table
from tillhouse.loading.screening import held_files_table
from tillhouse.marts.sales import MART, PUBLIC_MART, WEEK_MART
from tillhouse.quality.repair import DISCARDED_TRANS, UNIQUE_TRANS
from tillhouse.quality.report import REPORT, violations_table
from tillhouse.schemas import FEEDS
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.staging.facts import (
    COST_REJECTS,
    STAGED_COSTS,
    STAGED_TRANS,
    TRANS_REJECTS,
)
from tillhouse.staging.hierarchy import ALL_LEVELS
from tillhouse.staging.products import PRODUCT_HISTORY
from tillhouse.streaming.ingest import DISTINCT_TRANS, SCORECARD
from tillhouse.streaming.totals import (
    CURRENT_COSTS,
    HOURLY_SALES,
    LINE_MOVEMENTS,
    OVER_RETURNS,
)

_FEED_TABLE_FACTORIES = (
    load_log_table,
    held_files_table,
    quarantine_table,
    violations_table,
)

ALL_TABLES = (
    *(feed.table for feed in FEEDS),
    *(level.table for level in ALL_LEVELS),
    *(
        STAGED_TRANS,
        STAGED_COSTS,
        UNIQUE_TRANS,
        DISTINCT_TRANS,
        PRODUCT_HISTORY,
        CURRENT_COSTS,
    ),
    *(MART, PUBLIC_MART, WEEK_MART, HOURLY_SALES, ORDER_SKETCHES, LINE_MOVEMENTS),
    *(factory(feed) for factory in _FEED_TABLE_FACTORIES for feed in FEEDS),
    *(REPORT, SCORECARD, TRANS_REJECTS, COST_REJECTS, DISCARDED_TRANS, OVER_RETURNS),
)


def open_warehouse(
    spark: SparkSession, path: str, schema_prefix: str = ""
) -> Warehouse:
    """Open the warehouse at ``path`` and register its existing tables for use in ``spark.sql``."""
    warehouse = Warehouse(spark, path, schema_prefix)
    get_existing_tables(warehouse)
    return warehouse


def get_existing_tables(warehouse: Warehouse) -> list[Table]:
    return [warehouse.table(spec) for spec in filter(warehouse.has, ALL_TABLES)]


def get_referenced_folders(tables: list[Table]) -> set[str]:
    """Return the folders referenced by any of ``tables``.

    Two tables may share one write's output, so a folder is unused only if no table references it.
    """
    return {folder for table in tables for folder in table.folders.values()}


def unused_folders(warehouse: Warehouse) -> list[str]:
    """Return folders from replaced or incomplete writes. Delete them only when no job is running."""
    tables = get_existing_tables(warehouse)
    return [
        folder
        for table in tables
        for folder in table.unused_folders(get_referenced_folders(tables))
    ]
