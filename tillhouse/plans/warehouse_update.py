"""Upsert new data into a live warehouse: each new line replaces the stored rows with the same key.

Files may arrive out of order, since an older line never overwrites a newer one. Each table is
updated atomically, so an interrupted or completed update is safe to rerun.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.retail import landed_cost
from tillhouse.functions.values import sum_or_zero
from tillhouse.loading.load_log import (
    get_finished_files,
    get_last_load_no,
    count_rejected_since,
)
from tillhouse.loading.merge import merge_lines
from tillhouse.loading.screening import quarantine_header_mismatches
from tillhouse.marts.sales import KEPT, MART
from tillhouse.marts.upkeep import catch_up, restate
from tillhouse.operators.frames import union_all
from tillhouse.plans.warehouse_run import (
    SKIPPED,
    TableOutcome,
    RunOptions,
    RunReport,
    validate_and_build_tables,
)
from tillhouse.schemas import COSTS, FEEDS, PRODUCTS, TRANS, Feed, TableSpec
from tillhouse.session import run_concurrently
from tillhouse.sources.extract import Extract
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.dimensions import get_product_levels

log = logging.getLogger(__name__)

MERGED = "merged"
RESTATED = "restated"


def update_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    options: RunOptions = RunOptions(),
) -> RunReport:
    """Merge unprocessed files, restate the affected days in the mart, validate and restage.

    Files with a mismatched header are quarantined, as are malformed lines and lines with no key.
    The validation and staging ``options`` apply; the load and mart options are ignored.
    """
    source = Extract(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir, options.schema_prefix)
    merge_outcomes = run_concurrently(
        spark, [partial(_merge_feed, source, warehouse, feed) for feed in FEEDS]
    )

    def update_mart() -> str:
        action = catch_up(warehouse)
        return (
            RESTATED
            if (action, merge_outcomes[FEEDS.index(TRANS)].action) == (KEPT, MERGED)
            else action
        )

    return validate_and_build_tables(warehouse, merge_outcomes, update_mart, options)


def _merge_feed(source: Extract, warehouse: Warehouse, feed: Feed) -> TableOutcome:
    raw_table = warehouse.table(feed.table)
    prev_load_no = get_last_load_no(raw_table)
    merge = (
        partial(restate, warehouse)
        if feed is TRANS
        else partial(merge_lines, warehouse, feed)
    )
    if source.has_deliveries(feed):
        for lines_df in source.lines_except(feed, get_finished_files(warehouse, feed)):
            if (
                accepted_df := quarantine_header_mismatches(warehouse, feed, lines_df)
            ) is not None:
                merge(accepted_df)
    if get_last_load_no(raw_table) == prev_load_no:
        return TableOutcome(feed.name, feed.table, SKIPPED, rejected_lines=0)
    log.info("%s: merged", feed.name)
    return TableOutcome(
        feed.name,
        feed.table,
        MERGED,
        count_rejected_since(warehouse, feed, prev_load_no),
    )


def compute_category_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals for the raw tables and the mart by each product's current category.

    Rows with a blank, unknown or uncategorized product are grouped under a null ``cat_id``.
    """

    def aggregate_by_sku(spec: TableSpec, count_col: str, **measures) -> DataFrame:
        sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
        return (
            warehouse.table(spec)
            .read()
            .groupBy("sku_id")
            .agg(F.count("*").alias(count_col), *sums)
        )

    sku_totals_dfs = [
        aggregate_by_sku(PRODUCTS.table, "product_rows"),
        aggregate_by_sku(COSTS.table, "cost_rows", landed_total=landed_cost()),
        aggregate_by_sku(TRANS.table, "trans_rows"),
        aggregate_by_sku(MART, "mart_rows", mart_dollars="total_sales_dollars"),
    ]
    categories_df = get_product_levels(warehouse.table(PRODUCTS.table).read(), "cat_id")
    count_cols = ("product_rows", "cost_rows", "trans_rows", "mart_rows")
    return (
        union_all(sku_totals_dfs)
        .join(categories_df, "sku_id", "left")
        .groupBy("cat_id")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols),
            *(
                sum_or_zero(name).alias(name)
                for name in ("landed_total", "mart_dollars")
            ),
        )
    )
