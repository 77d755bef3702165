"""Streaming ingestion of transactions: loading, data quality checks and deduplication.

Each job returns a writer. Start it with any trigger, or pass it to ``run_available_now``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.retail import has_key, has_unreadable_amount
from tillhouse.functions.values import all_of
from tillhouse.loading.load_log import load_log_table, filter_unloaded_lines
from tillhouse.loading.loader import load_lines
from tillhouse.loading.quarantine import quarantine_table
from tillhouse.marts.sales import MART
from tillhouse.marts.upkeep import catch_up
from tillhouse.operators.frames import create_empty_df
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.keys import semi_join_keys
from tillhouse.schemas import (
    AUDIT,
    BOOLEAN,
    FILE_LINES,
    LONG,
    STAGES,
    STRING,
    TRANS,
    Feed,
    TableSpec,
    columns,
)
from tillhouse.sources.delimited import (
    is_data_line,
    is_valid_line,
    is_rejected,
    parse_lines,
    read_files,
    with_unread_files,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.dimensions import with_product_flag
from tillhouse.streaming.sinks import MAX_FOLDERS_PER_RANGE, create_idempotent_writer

_ERROR_COUNT_COLUMNS = ("rejected", "keyless", "bad_amounts", "orphans")
_COUNT_COLUMNS = ("data_lines", *_ERROR_COUNT_COLUMNS)

SCORECARD = TableSpec(
    AUDIT,
    "fact_trans_scorecard",
    columns(file_name=STRING, **dict.fromkeys(_COUNT_COLUMNS, LONG), passed=BOOLEAN),
)

DISTINCT_TRANS = TableSpec(
    STAGES, "distinct_trans_tbl", TRANS.schema, dated_by="fscldt_id"
)


def load_line_stream(
    warehouse: Warehouse, feed: Feed, lines_df: DataFrame, *, update_mart: bool = False
) -> DataStreamWriter:
    """Append a stream of file lines to the raw table and quarantine the rejected lines.

    With ``update_mart``, the mart is updated after each micro-batch. The mart tracks which loads
    it has aggregated, so this stream can alternate with batch jobs.
    """
    return _load_batches(
        warehouse, feed, lines_df, lambda batch_df: batch_df, update_mart
    )


def load_landing_folder(
    warehouse: Warehouse,
    feed: Feed,
    folder: str,
    files_per_batch: int = 1000,
    *,
    update_mart: bool = False,
) -> DataStreamWriter:
    """Load each delimited file that is moved into ``folder``, skipping files already loaded.

    The stream contains only the paths of new files. Their content is read as in any other load,
    so large files are split across tasks and rejects have line numbers. See
    :func:`load_line_stream` for ``update_mart``.
    """
    paths_df = (
        warehouse.spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .load(folder)
        .select("path")
    )

    def read_batch_lines(batch_df: DataFrame) -> DataFrame:
        spark = warehouse.spark
        paths = [row.path for row in batch_df.take(files_per_batch)]
        lines_df = (
            read_files(spark, folder, paths)
            if paths
            else create_empty_df(spark, FILE_LINES)
        )
        return filter_unloaded_lines(
            warehouse, feed, with_unread_files(lines_df, folder)
        )

    return _load_batches(warehouse, feed, paths_df, read_batch_lines, update_mart)


def _load_batches(
    warehouse: Warehouse,
    feed: Feed,
    stream_df: DataFrame,
    read_batch_lines: Callable[[DataFrame], DataFrame],
    update_mart: bool,
) -> DataStreamWriter:
    def load_batch(batch_df: DataFrame, **commit_metadata: Any) -> None:
        load_lines(warehouse, feed, read_batch_lines(batch_df), **commit_metadata)
        if update_mart:
            catch_up(warehouse)

    secondary_tables = [
        warehouse.table(factory(feed)) for factory in (load_log_table, quarantine_table)
    ]
    if update_mart:
        # The previous run may have stopped after a load but before updating the mart.
        catch_up(warehouse)
        secondary_tables.append(warehouse.table(MART))
    return create_idempotent_writer(
        stream_df,
        warehouse.table(feed.table),
        load_batch,
        also_written=secondary_tables,
    )


def deduplicate_transactions(
    warehouse: Warehouse,
    trans_df: DataFrame,
    folders_per_span: int = MAX_FOLDERS_PER_RANGE,
) -> DataStreamWriter:
    """Store the first occurrence of each transaction and drop duplicates, however late they arrive.

    Spark's streaming ``dropDuplicates`` would store the full history again as state and send all
    duplicates of a row to one task. Instead, duplicates within a batch are combined before the
    shuffle, and the batch is anti-joined against the target table. Duplicates share a date and a
    key, so only partitions for the batch's dates are read and only rows with its keys are compared.
    """
    table = warehouse.table(DISTINCT_TRANS)

    def append_new_rows(batch_df: DataFrame, **commit_metadata: Any) -> None:
        new_df = batch_df.distinct()
        if table.folders:
            days = (
                batch_df.select("fscldt_id")
                .distinct()
                .agg(F.collect_set(table.day()))
                .first()[0]
            )
            existing_df = semi_join_keys(
                table.read(table.partitions_for(days)), batch_df.select(*TRANS.key)
            )
            new_df = join_null_safe(new_df, existing_df, TRANS.names, "left_anti")
        table.commit(table.folders | table.write_spans(new_df), **commit_metadata)

    return create_idempotent_writer(
        trans_df, table, append_new_rows, folders_per_span=folders_per_span
    )


def monitor_quality(
    warehouse: Warehouse, lines_df: DataFrame, products_df: DataFrame
) -> DataStreamWriter:
    """Maintain a data quality scorecard per transaction file. A file may span several batches."""
    table = warehouse.table(SCORECARD)

    def update_scorecard(batch_df: DataFrame, **commit_metadata: Any) -> None:
        combined_df = _compute_line_metrics(batch_df, products_df).unionByName(
            table.read().drop("passed")
        )
        totals_df = combined_df.groupBy("file_name").agg(
            *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
        )
        table.replace(
            totals_df.withColumn(
                "passed", all_of(F.col(c) == 0 for c in _ERROR_COUNT_COLUMNS)
            ),
            **commit_metadata,
        )

    return create_idempotent_writer(lines_df, table, update_scorecard)


def _compute_line_metrics(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return one row per line with a 0/1 indicator for each scorecard metric."""
    checks_df = parse_lines(lines_df, TRANS).select(
        "file_name",
        "sku_id",
        "verdict",
        is_data_line().alias("data_lines"),
        is_rejected().alias("rejected"),
        (is_valid_line() & ~has_key(TRANS)).alias("keyless"),
        (is_valid_line() & has_unreadable_amount(TRANS)).alias("bad_amounts"),
    )
    flagged_df = with_product_flag(checks_df, products_df)
    metrics_df = flagged_df.withColumn(
        "orphans", is_valid_line() & ~F.col("has_product")
    )
    return metrics_df.select(
        "file_name", *(F.col(c).cast(LONG) for c in _COUNT_COLUMNS)
    )
