"""Mart jobs that run against an input folder, each in a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.loading.deliveries import select_earliest_files
from tillhouse.loading.loader import load_new_files
from tillhouse.marts import sales, upkeep
from tillhouse.marts.reconciliation import reconcile
from tillhouse.marts.sales import (
    MART,
    WEEK_MART,
    BuildMode,
    MartExistsError,
    build_mart,
)
from tillhouse.operators.frames import decimals_as_doubles, union_all
from tillhouse.schemas import PRODUCTS, TRANS
from tillhouse.session import run_concurrently
from tillhouse.sources.extract import Extract
from tillhouse.sources.partitions import PartitionGrain
from tillhouse.staging.facts import stage_transactions


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales mart, and return the written table."""
    warehouse = Extract(spark, data_dir).as_warehouse(TRANS)
    build_mart(warehouse)
    return decimals_as_doubles(warehouse.table(MART).read())


def weekly_sales_build_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, load the deliveries, then run each build mode. Return totals per call."""
    extract = Extract(spark, data_dir)
    warehouse = extract.as_warehouse(TRANS)

    def build_and_summarize(call_no: int, mode: BuildMode) -> DataFrame:
        try:
            outcome = build_mart(warehouse, mode)
        except MartExistsError:
            outcome = "refused"
        mart_df = warehouse.table(MART).read()
        totals = mart_df.agg(F.count("*").alias("mart_rows"), *sales.total_aggregates())
        labels = {"call_no": call_no, "mode": mode.value, "outcome": outcome}
        return totals.select(
            *(F.lit(value).alias(name) for name, value in labels.items()), "*"
        )

    initial_summary = build_and_summarize(1, BuildMode.IF_ABSENT)
    load_new_files(warehouse, TRANS, extract.lines(TRANS))
    post_load_summaries = [
        build_and_summarize(2, BuildMode.IF_ABSENT),
        build_and_summarize(3, BuildMode.CREATE),
        build_and_summarize(4, BuildMode.REFRESH),
    ]
    return decimals_as_doubles(union_all([initial_summary, *post_load_summaries]))


def weekly_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, add the earlier half of the deliveries and then the rest, and return it.

    Like a scheduled job, the second batch receives every file and loads only the new ones.
    """
    extract = Extract(spark, data_dir)
    warehouse = extract.as_warehouse(TRANS)
    lines = extract.lines(TRANS)
    build_mart(warehouse)
    for batch in (select_earliest_files(lines, share=0.5), lines):
        upkeep.add_deliveries(warehouse, batch)
    return decimals_as_doubles(warehouse.table(MART).read())


def weekly_sales_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, apply the deliveries as corrections, and return rows for the affected days.

    The mart is restated at daily partition grain, so rows for other days are not rewritten.
    """
    extract = Extract(spark, data_dir)
    warehouse = extract.as_warehouse(TRANS)
    build_mart(warehouse)
    warehouse.table(MART).grain = PartitionGrain.DAY
    return decimals_as_doubles(upkeep.restate(warehouse, extract.lines(TRANS)))


def fiscal_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by fiscal week, and return the written table."""
    extract = Extract(spark, data_dir)
    weekly_totals = sales.aggregate_by_week(
        sales.to_line_amounts(extract.trans), extract.calendar
    )
    return decimals_as_doubles(
        extract.as_warehouse().table(WEEK_MART).replace(weekly_totals)
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the transactions and build the mart, then reconcile both with the raw table by day."""
    warehouse = Extract(spark, data_dir).as_warehouse(TRANS, PRODUCTS)
    run_concurrently(
        spark, [lambda: stage_transactions(warehouse), lambda: build_mart(warehouse)]
    )
    return decimals_as_doubles(reconcile(warehouse))
