"""Loading jobs that run against an input folder. Jobs that write use a temporary warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.loading.deliveries import (
    check_headers,
    find_resent_files,
    find_type_violations,
)
from tillhouse.loading.load_log import BadLinePolicy, read_load_log
from tillhouse.loading.loader import load_if_empty, load_new_files
from tillhouse.loading.merge import merge_lines, preview_merge
from tillhouse.loading.quarantine import quarantine, rejected_lines
from tillhouse.schemas import COSTS, PRODUCTS, TRANS, Feed
from tillhouse.sources.extract import Extract, for_each_feed
from tillhouse.sources.warehouse import Warehouse


def load_fact_trans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered transaction files into their empty raw table, and return it."""
    return _run_load(spark, data_dir, TRANS)


def load_fact_avgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered cost files into their empty raw table, and return it."""
    return _run_load(spark, data_dir, COSTS)


def load_hier_prod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered hierarchy files into their empty raw table, and return it."""
    return _run_load(spark, data_dir, PRODUCTS)


def load_strict_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the files without bad lines, and return every file's status."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def load_feed(feed: Feed) -> DataFrame:
        load_new_files(warehouse, feed, extract.lines(feed), BadLinePolicy.FAIL_FILE)
        return read_load_log(warehouse, feed)

    return for_each_feed(spark, load_feed)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected lines of every feed, and return the quarantined rows."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return for_each_feed(
        spark,
        lambda feed: quarantine(
            warehouse, feed, rejected_lines(extract.lines(feed), feed)
        ),
    )


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every delivered file's header with its table schema."""
    extract = Extract(spark, data_dir)
    return for_each_feed(
        spark, lambda feed: check_headers(extract.lines(feed, exact_headers=True), feed)
    )


def type_violations_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every delivered int or amount field that fails to parse, by file, line and column."""
    extract = Extract(spark, data_dir)
    return for_each_feed(
        spark, lambda feed: find_type_violations(extract.lines(feed), feed)
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate files that were resent under a new name."""
    extract = Extract(spark, data_dir)
    return for_each_feed(spark, lambda feed: find_resent_files(extract.lines(feed)))


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge: count each file's new lines, duplicates and corrections of loaded rows."""
    extract = Extract(spark, data_dir)
    return for_each_feed(
        spark, lambda feed: preview_merge(extract.rows(feed), extract.lines(feed), feed)
    )


def merge_fact_trans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered transactions by order line, labeling each row kept, inserted or updated."""
    return _run_merge(spark, data_dir, TRANS).select(*TRANS.names, "action")


def merge_fact_avgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered costs by day and product, recording each row's source file."""
    return _run_merge(spark, data_dir, COSTS).select(
        *COSTS.names, "source_file", "replaced_rows"
    )


def merge_hier_prod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered products, distinguishing inserted, updated and unchanged rows."""
    merged = _run_merge(spark, data_dir, PRODUCTS, note=PRODUCTS.names)
    return merged.select(*PRODUCTS.names, "action")


def _run_load(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    load_if_empty(warehouse, feed, Extract(spark, data_dir).lines(feed))
    return warehouse.table(feed.table).read()


def _run_merge(
    spark: SparkSession, data_dir: str, feed: Feed, note: Sequence[str] = ()
) -> DataFrame:
    extract = Extract(spark, data_dir)
    return merge_lines(
        extract.as_warehouse(feed), feed, extract.lines(feed), note
    ).rows()
