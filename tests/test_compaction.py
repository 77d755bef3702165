"""Tests for small-file compaction in the warehouse. The malformed lines are synthetic."""

from __future__ import annotations

import pytest

from tests.support import (
    SimulatedJobFailure,
    make_file_lines,
    populate_feed_table,
    header,
    create_file_lines_df,
    reopen_warehouse,
    get_rewritten_partitions,
    collect_sorted_rows,
    sale,
    stopping_before_commit,
    write_extract,
)
from tillhouse.loading.load_log import read_load_log, load_log_table
from tillhouse.loading.loader import load_new_files, read_with_lineage
from tillhouse.marts.sales import MART, build_mart, aggregate_sales
from tillhouse.marts.upkeep import catch_up
from tillhouse.plans.housekeeping import compact_warehouse
from tillhouse.plans.queries import warehouse_compaction
from tillhouse.schemas import LONG, TRANS, TableSpec, columns
from tillhouse.sources.compaction import compact_table


def test_interrupted_or_repeated_compaction_preserves_rows_and_load_log(
    spark, warehouse
):
    populate_feed_table(
        warehouse, TRANS, [sale("o0"), sale("march", fscldt_id="20230301")]
    )
    build_mart(warehouse)
    files = {f"f{n}": [sale(f"o{n}"), "cut|short"] for n in (1, 2, 3)}
    for name in ("f1", "f2"):
        load_new_files(
            warehouse, TRANS, create_file_lines_df(spark, TRANS, **{name: files[name]})
        )
    lineage_before = collect_sorted_rows(read_with_lineage(warehouse, TRANS))
    folders_before = warehouse.table(TRANS.table).folders
    all_lines_df = create_file_lines_df(spark, TRANS, **files)
    for job in (lambda wh: load_new_files(wh, TRANS, all_lines_df), compact_warehouse):
        with stopping_before_commit(TRANS.table), pytest.raises(SimulatedJobFailure):
            job(reopen_warehouse(warehouse))

    reopened = reopen_warehouse(warehouse)
    raw_table = reopened.table(TRANS.table)
    unreferenced_paths = compact_warehouse(reopened)
    version = raw_table.version
    assert (
        unreferenced_paths
        and compact_warehouse(reopened) == unreferenced_paths
        and raw_table.version == version
    )
    assert (
        get_rewritten_partitions(folders_before, raw_table) == {"202301"}
        and len(raw_table.folders) == 2
    )
    assert collect_sorted_rows(read_with_lineage(reopened, TRANS)) == lineage_before
    assert sorted(reopened.table(load_log_table(TRANS)).folders) == ["2", "3"]

    assert load_new_files(reopened, TRANS, all_lines_df).loaded == 1
    assert collect_sorted_rows(read_load_log(reopened, TRANS), "file_name") == [
        ("f1",),
        ("f2",),
        ("f3",),
    ]
    assert catch_up(reopened) == "extended"
    assert collect_sorted_rows(reopened.table(MART).read()) == collect_sorted_rows(
        aggregate_sales(raw_table.read())
    )


def test_compaction_skips_folders_with_large_files(spark, warehouse):
    table = warehouse.table(
        TableSpec("stages", "numbers", columns(id=LONG), appendable=True)
    )
    for batch_id, row_count in enumerate([50_000, 3, 4], start=1):
        table.append(spark.range(row_count, numPartitions=2), str(batch_id))
    large_folder = table.folders["1"]
    compact_table(table, file_bytes=100_000)
    assert table.folders.keys() == {"1", "3"} and table.folders["1"] == large_folder
    assert table.read().count() == 50_007


def test_compacted_file_count_depends_on_data_not_load_count(spark, tmp_path):
    content = [header(TRANS), sale(), "cut|short"]
    lines = [
        line
        for n in (1, 2, 3)
        for line in make_file_lines(f"f{n}", content, arrived_day=n)
    ]
    data_dir = write_extract(tmp_path, fact_trans=[sale()], trans_file_lines=lines)
    assert collect_sorted_rows(warehouse_compaction(spark, data_dir)) == [
        ("fact_trans", 4, 4, 40.0, 4, 2),
        ("quarantine", 3, 3, None, 3, 1),
    ]
