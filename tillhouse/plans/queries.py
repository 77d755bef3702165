"""Queries that run the full pipeline on an input folder, using a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.retail import dollars
from tillhouse.functions.values import sum_or_zero
from tillhouse.loading.deliveries import split_by_arrival_date
from tillhouse.loading.loader import load_lines, load_new_files
from tillhouse.loading.quarantine import quarantine_table
from tillhouse.marts.sales import MART
from tillhouse.operators.frames import union_with_label, union_all
from tillhouse.plans.housekeeping import compact_warehouse
from tillhouse.plans.warehouse_run import RunOptions, RunReport, run_warehouse
from tillhouse.schemas import COSTS, DOUBLE, FEEDS, LONG, PRODUCTS, STAGES, TRANS
from tillhouse.sources.compaction import count_data_files
from tillhouse.sources.extract import Extract
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.staging.hierarchy import PRODUCT, STYLE

# Labels of the quality checks included in a run summary, keyed by (table, check).
_SUMMARY_CHECKS = {
    (COSTS.name, "not_null"): "blank_costs",
    (PRODUCTS.name, "not_null"): "blank_products",
    (COSTS.name, "unique_sku"): "duplicate_costs",
    (PRODUCTS.name, "unique_sku"): "duplicate_products",
    (COSTS.name, "foreign_key"): "orphan_costs",
}


def warehouse_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on an empty warehouse and return row counts and main violation counts."""
    return _summarize_report(_run_job(data_dir, Warehouse.temporary(spark)))


def warehouse_run_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on loaded raw tables with no new files; return row and violation counts."""
    warehouse = Extract(spark, data_dir).as_warehouse(*FEEDS)
    return _summarize_report(
        _run_job(create_scratch_folder(spark, "no-deliveries"), warehouse)
    )


def warehouse_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline twice, starting with only transactions missing; return each run's actions."""
    warehouse = Extract(spark, data_dir).as_warehouse(COSTS, PRODUCTS)
    report_cols = ("table_name", "action", "row_count")
    run_dfs = [
        _run_job(data_dir, warehouse).tables.select(
            F.lit(n).alias("run_no"), *report_cols
        )
        for n in (1, 2)
    ]
    main_tables = [*(feed.name for feed in FEEDS), PRODUCT.name, MART.name]
    return union_all(run_dfs).where(F.col("table_name").isin(main_tables))


def warehouse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with a simulated write failure on the style table and return its report."""
    warehouse = Warehouse.temporary(spark)
    staging_folder = Folder(spark, f"{warehouse.path}/{STAGES}")
    staging_folder.add_note(
        STYLE.name, "This file stands where the table's folder belongs."
    )
    return _run_job(data_dir, warehouse).tables.withColumnRenamed("action", "status")


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction files in daily batches, compact, then resubmit the same files.

    Return the row and file counts before and after.
    """
    source = Extract(spark, data_dir)
    warehouse = source.as_warehouse(TRANS)
    for lines_df in split_by_arrival_date(source.lines(TRANS)):
        load_lines(warehouse, TRANS, lines_df)

    raw_table = warehouse.table(TRANS.table)
    quarantine = warehouse.table(quarantine_table(TRANS))
    counts_before = {
        table: (table.read().count(), count_data_files(table))
        for table in (raw_table, quarantine)
    }
    compact_warehouse(warehouse)
    load_new_files(warehouse, TRANS, source.lines(TRANS))

    def compute_metrics(table: Table, total_dollars: Column) -> DataFrame:
        rows_before, files_before = counts_before[table]
        return table.read().agg(
            F.lit(rows_before).cast(LONG).alias("rows_before"),
            F.count("*").alias("rows_after"),
            total_dollars.cast(DOUBLE).alias("dollars"),
            F.lit(files_before).cast(LONG).alias("files_before"),
            F.lit(count_data_files(table)).cast(LONG).alias("files_after"),
        )

    metrics_dfs = compute_metrics(raw_table, sum_or_zero(dollars())), compute_metrics(
        quarantine, F.lit(None)
    )
    return union_with_label(
        "table_name", dict(zip((TRANS.name, "quarantine"), metrics_dfs))
    )


def _run_job(source_dir: str, warehouse: Warehouse) -> RunReport:
    options = RunOptions(schema_prefix=warehouse.schema_prefix)
    return run_warehouse(warehouse.spark, source_dir, warehouse.path, options)


def _summarize_report(report: RunReport) -> DataFrame:
    check_label = F.coalesce(
        *(
            F.when(
                (F.col("table_name") == table) & (F.col("check_name") == check), label
            )
            for (table, check), label in _SUMMARY_CHECKS.items()
        )
    )
    row_counts_df = report.tables.select(F.col("table_name").alias("item"), "row_count")
    violations_df = report.checks.select(
        check_label.alias("item"), F.col("violations").alias("row_count")
    )
    return row_counts_df.unionByName(violations_df.where(F.col("item").isNotNull()))
