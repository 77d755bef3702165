"""Run the streaming jobs on all available data in an input folder, using a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.loading.loader import read_with_lineage
from tillhouse.marts.sales import MART
from tillhouse.operators.frames import decimals_as_doubles
from tillhouse.schemas import COSTS, TRANS
from tillhouse.sources.extract import Extract
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import ingest, totals
from tillhouse.streaming.sinks import run_available_now, with_rocksdb_state_store


def stream_load_trans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of transaction lines and return the raw table with lineage columns."""
    data = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    writer = ingest.load_line_stream(warehouse, TRANS, data.line_stream(TRANS))
    run_available_now(writer, size_like=data.archive(TRANS))
    return read_with_lineage(warehouse, TRANS)


def stream_dedupe_trans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of transactions and return the distinct rows."""
    data = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        ingest.deduplicate_transactions(warehouse, data.row_stream(TRANS)),
        size_like=data.trans,
    )
    return warehouse.table(ingest.DISTINCT_TRANS).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on incoming transaction files and return the scorecard."""
    data = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        ingest.monitor_quality(warehouse, data.line_stream(TRANS), data.products)
    )
    return warehouse.table(ingest.SCORECARD).read()


def stream_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the sales mart from a stream of transactions and return it."""
    data = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        totals.maintain_mart(warehouse, data.row_stream(TRANS)), size_like=data.trans
    )
    return decimals_as_doubles(warehouse.table(MART).read())


def stream_hourly_site_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by site and hour of the POS timestamp and return the hourly table."""
    data = Extract(with_rocksdb_state_store(spark), data_dir)
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        totals.maintain_hourly_sales(warehouse, data.row_stream(TRANS)),
        size_like=data.trans,
    )
    return decimals_as_doubles(warehouse.table(totals.HOURLY_SALES).read())


def stream_over_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming returns to sales and find order lines with more units returned than sold."""
    data = Extract(with_rocksdb_state_store(spark), data_dir)
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        totals.watch_over_returns(warehouse, data.row_stream(TRANS)),
        size_like=data.trans,
    )
    return decimals_as_doubles(warehouse.table(totals.OVER_RETURNS).read())


def stream_latest_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's latest cost from a stream of cost rows and return the current costs."""
    data = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    writer = totals.maintain_current_costs(
        warehouse, data.row_stream(COSTS), data.calendar
    )
    run_available_now(writer, size_like=data.costs)
    return decimals_as_doubles(warehouse.table(totals.CURRENT_COSTS).read())
