"""Test that streaming jobs match a single batch run across micro-batches and injected failures."""

from __future__ import annotations

import re
import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from tests.support import (
    SCHEMAS,
    SimulatedJobFailure,
    cost,
    day,
    populate_feed_table,
    write_feed_file,
    create_file_lines_df,
    get_query_plan,
    recording_writes,
    make_return,
    reopen_warehouse,
    get_rewritten_partitions,
    collect_sorted_rows,
    sale,
    write_parquet,
)
from tillhouse.loading.loader import load_new_files, read_with_lineage
from tillhouse.loading.quarantine import quarantine_table
from tillhouse.marts.sales import MART, build_mart
from tillhouse.marts.upkeep import MartWriterError, add_deliveries, catch_up
from tillhouse.schemas import COSTS, TRANS, TableSpec
from tillhouse.sources.extract import Extract
from tillhouse.sources.warehouse import Table
from tillhouse.streaming import ingest, queries, totals
from tillhouse.streaming.sinks import run_available_now, forget_stream

# Maps each query name to its source table, its target table and a function that builds the stream
# writer from a warehouse, the streaming extract and the static extract.
JOBS = {
    "stream_load_trans": (
        "trans_file_lines",
        TRANS.table,
        lambda warehouse, incoming, _: ingest.load_line_stream(
            warehouse, TRANS, incoming.line_stream(TRANS)
        ),
    ),
    "stream_dedupe_trans": (
        "fact_trans",
        ingest.DISTINCT_TRANS,
        lambda warehouse, incoming, _: ingest.deduplicate_transactions(
            warehouse, incoming.row_stream(TRANS)
        ),
    ),
    "stream_quality_monitor": (
        "trans_file_lines",
        ingest.SCORECARD,
        lambda warehouse, incoming, static: ingest.monitor_quality(
            warehouse, incoming.line_stream(TRANS), static.products
        ),
    ),
    "stream_weekly_sales": (
        "fact_trans",
        MART,
        lambda warehouse, incoming, _: totals.maintain_mart(
            warehouse, incoming.row_stream(TRANS)
        ),
    ),
    "stream_hourly_site_sales": (
        "fact_trans",
        totals.HOURLY_SALES,
        lambda warehouse, incoming, _: totals.maintain_hourly_sales(
            warehouse, incoming.row_stream(TRANS)
        ),
    ),
    "stream_over_returns": (
        "fact_trans",
        totals.OVER_RETURNS,
        lambda warehouse, incoming, _: totals.watch_over_returns(
            warehouse, incoming.row_stream(TRANS)
        ),
    ),
    "stream_latest_cost": (
        "fact_avgs",
        totals.CURRENT_COSTS,
        lambda warehouse, incoming, static: totals.maintain_current_costs(
            warehouse, incoming.row_stream(COSTS), static.calendar
        ),
    ),
}


@contextmanager
def stopping_after_commit(spec: TableSpec) -> Iterator[None]:
    """Fail a stream after this table commits a batch but before Spark checkpoints it as done."""
    original_commit = Table.commit

    def commit_then_fail(table: Table, *args, **kwargs) -> None:
        original_commit(table, *args, **kwargs)
        if table.spec == spec:
            raise SimulatedJobFailure

    with mock.patch.object(Table, "commit", commit_then_fail):
        yield


def test_late_arriving_sale_clears_over_return_alert(spark, warehouse, tmp_path):
    incoming = Extract(spark, str(tmp_path))
    steps = [
        (
            [make_return("r1", "o1", "001"), make_return("r2", "o1", sales_units="1")],
            [],
        ),
        ([sale("o1")], [("o1", 1, 1, 2, 2)]),
        ([sale("o2")], [("o1", 1, 1, 2, 2)]),
        ([sale("o1")], []),
    ]
    for n, (rows, expected_alerts) in enumerate(steps):
        write_parquet(
            tmp_path / "fact_trans.parquet" / f"{n}.parquet", TRANS.schema, rows
        )
        run_available_now(
            totals.watch_over_returns(warehouse, incoming.row_stream(TRANS))
        )
        assert (
            collect_sorted_rows(warehouse.table(totals.OVER_RETURNS).read())
            == expected_alerts
        )


def test_fragmented_month_partition_is_compacted_without_data_loss(
    spark, warehouse, tmp_path
):
    for n in range(3):
        rows = [sale("copy"), sale(f"o{n}")]
        write_parquet(
            tmp_path / "fact_trans.parquet" / f"{n}.parquet", TRANS.schema, rows
        )
    stream_df = Extract(spark, str(tmp_path)).row_stream(TRANS, maxFilesPerTrigger="1")
    run_available_now(
        ingest.deduplicate_transactions(warehouse, stream_df, folders_per_span=2)
    )
    table = warehouse.table(ingest.DISTINCT_TRANS)
    assert collect_sorted_rows(table.read(), "order_id") == [
        ("copy",),
        ("o0",),
        ("o1",),
        ("o2",),
    ]
    assert len(table.folders) == 1


def test_landing_files_are_loaded_exactly_once(warehouse, tmp_path):
    def run_ingestion() -> None:
        folder = str(tmp_path / TRANS.stem)
        run_available_now(
            ingest.load_landing_folder(
                reopen_warehouse(warehouse), TRANS, folder, files_per_batch=1
            )
        )

    write_feed_file(tmp_path, TRANS, "week 1.dlm", [sale("o1"), "cut|short"])
    write_feed_file(tmp_path, TRANS, "week[2].dlm", [sale("o2")])
    run_ingestion()
    write_feed_file(tmp_path, TRANS, "again.dlm", [sale("o1")])
    run_ingestion()

    assert collect_sorted_rows(
        read_with_lineage(warehouse, TRANS), "file_name", "line_no", "order_id"
    ) == [
        ("again.dlm", 2, "o1"),
        ("week 1.dlm", 2, "o1"),
        ("week[2].dlm", 2, "o2"),
    ]
    rejects_df = warehouse.table(quarantine_table(TRANS)).read()
    assert collect_sorted_rows(rejects_df, "file_name", "line_no") == [
        ("week 1.dlm", 3)
    ]


def stream_sales(warehouse, folder, file_stem: str, rows: list[dict]) -> None:
    write_parquet(
        folder / "fact_trans.parquet" / f"{file_stem}.parquet", TRANS.schema, rows
    )
    run_available_now(
        totals.maintain_mart(
            warehouse, Extract(warehouse.spark, str(folder)).row_stream(TRANS)
        )
    )


def get_mart_total(warehouse) -> int:
    return (
        warehouse.table(MART).read().selectExpr("sum(total_sales_dollars)").first()[0]
    )


def test_new_checkpoint_raises_instead_of_dropping_rows(warehouse, tmp_path):
    stream_sales(warehouse, tmp_path / "first", "a", [sale("o1"), sale("o2")])
    shutil.rmtree(warehouse.table(MART).home.child("stream").removeprefix("file:"))
    with pytest.raises(StreamingQueryException, match="StreamChangedError"):
        stream_sales(warehouse, tmp_path / "second", "b", [sale("o3")])
    forget_stream(warehouse.table(MART))
    stream_sales(warehouse, tmp_path / "second", "c", [])
    assert get_mart_total(warehouse) == 30


def test_mart_rejects_mixing_stream_and_raw_table_updates(spark, warehouse, tmp_path):
    populate_feed_table(warehouse, TRANS, [sale("o1")])
    build_mart(warehouse)
    load_new_files(
        warehouse,
        TRANS,
        create_file_lines_df(spark, TRANS, f1=[sale("o2"), sale("o3")]),
    )
    stream_sales(warehouse, tmp_path, "a", [sale("o2"), sale("o3")])
    with pytest.raises(MartWriterError):
        catch_up(warehouse)
    with pytest.raises(MartWriterError):
        add_deliveries(warehouse, create_file_lines_df(spark, TRANS, f2=[sale("o4")]))
    assert (
        get_mart_total(warehouse) == 30
        and warehouse.table(TRANS.table).read().count() == 3
    )

    build_mart(warehouse)
    with pytest.raises(StreamingQueryException, match="MartWriterError"):
        stream_sales(warehouse, tmp_path, "b", [sale("o4")])
    assert catch_up(warehouse) == "kept" and get_mart_total(warehouse) == 30


def test_ingestion_stream_and_batch_jobs_can_alternate_mart_updates(
    spark, warehouse, tmp_path
):
    def run_ingestion(target_warehouse) -> None:
        run_available_now(
            ingest.load_landing_folder(
                target_warehouse, TRANS, str(tmp_path / "trans"), update_mart=True
            )
        )

    write_feed_file(tmp_path, TRANS, "f1", [sale("o1"), sale("o2")])
    with stopping_after_commit(TRANS.table), pytest.raises(StreamingQueryException):
        run_ingestion(warehouse)
    reopened = reopen_warehouse(warehouse)
    add_deliveries(reopened, create_file_lines_df(spark, TRANS, f2=[sale("o3")]))
    write_feed_file(tmp_path, TRANS, "f2", [sale("o3")])
    run_ingestion(reopened)
    assert get_mart_total(reopened) == 30


@pytest.mark.parametrize("name", ["stream_weekly_sales", "stream_latest_cost"])
def test_micro_batch_avoids_shuffling_unchanged_rows_and_removes_stale_files(
    spark, warehouse, awkward_data, tmp_path, name
):
    source, target, build_writer = JOBS[name]
    table = warehouse.table(target)
    static = Extract(spark, awkward_data)

    def run_batch(batch_id: int, **day_offsets: int) -> None:
        rows = [
            sale(sku_id=sku) | cost(sku, day(offset))
            for sku, offset in day_offsets.items()
        ]
        write_parquet(
            tmp_path / f"{source}.parquet" / f"{batch_id}.parquet",
            SCHEMAS[source],
            rows,
        )
        run_available_now(
            build_writer(warehouse, Extract(spark, str(tmp_path)), static)
        )

    run_batch(0, a=10, b=10, c=40)
    folders_before = table.folders
    with recording_writes(target) as writes:
        run_batch(1, a=10)
    (unchanged_df,) = [
        df for df in writes if any(target.name in f for f in df.inputFiles())
    ]
    assert not re.search(r"\) Exchange", get_query_plan(unchanged_df))
    assert get_rewritten_partitions(folders_before, table) == {"202302"}
    stale_folders = table.unused_folders()
    run_batch(2, c=40)
    assert stale_folders and not set(stale_folders) & set(table.unused_folders())


def test_over_returns_monitor_keeps_no_state_for_sales(spark, warehouse, tmp_path):
    sales = [sale(f"o{n}") for n in range(50)]
    write_parquet(tmp_path / "fact_trans.parquet" / "a.parquet", TRANS.schema, sales)
    writer = totals.watch_over_returns(
        warehouse, Extract(spark, str(tmp_path)).row_stream(TRANS)
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert (
        query.lastProgress.numInputRows == 50 and not query.lastProgress.stateOperators
    )
