"""End-to-end tests of the warehouse job on real files, through the Python API and the CLI."""

from __future__ import annotations

import pytest

from tests.support import (
    SimulatedJobFailure,
    as_text,
    cost,
    populate_feed_table,
    write_feed_file,
    product,
    reopen_warehouse,
    collect_sorted_rows,
    sale,
    stopping_before_commit,
    write_extract,
)
from tillhouse.cli import main
from tillhouse.loading.screening import held_files_table
from tillhouse.marts.sales import MART
from tillhouse.plans import queries
from tillhouse.plans.warehouse_run import RunOptions, run_warehouse
from tillhouse.plans.warehouse_update import compute_category_totals, update_warehouse
from tillhouse.quality.report import REPORT
from tillhouse.registry import discover_queries
from tillhouse.schemas import COSTS, PRODUCTS, TRANS
from tillhouse.staging.facts import STAGED_TRANS, TRANS_REJECTS, stage_transactions
from tillhouse.staging.hierarchy import STYLE


@pytest.fixture
def source(tmp_path):
    write_feed_file(tmp_path, TRANS, "t1.dlm", [sale("o1"), sale("o2"), "cut|short"])
    write_feed_file(tmp_path, COSTS, "c1.dlm", [cost("a"), cost("b")])
    write_feed_file(tmp_path, PRODUCTS, "p1.dlm", [product("a")])
    return tmp_path


def run(source, warehouse) -> dict[str, tuple]:
    options = RunOptions(schema_prefix=warehouse.schema_prefix)
    report = run_warehouse(warehouse.spark, str(source), warehouse.path, options)
    return {
        name: (action, count) for name, action, count, *_ in report.tables.collect()
    }


def command(name, source, warehouse, *flags) -> int:
    return main([name, str(source), *warehouse_cli_args(warehouse), *flags])


def warehouse_cli_args(warehouse) -> list[str]:
    return [warehouse.path, "--schema-prefix", warehouse.schema_prefix]


def mart_dollars(warehouse) -> list[tuple]:
    mart = warehouse.spark.table(f"{warehouse.schema_prefix}stages.mview_weekly_sales")
    return collect_sorted_rows(mart, "total_sales_dollars")


def test_restart_resumes_failed_run_and_rerun_is_idempotent(source, warehouse):
    with stopping_before_commit(TRANS.table), pytest.raises(SimulatedJobFailure):
        run(source, warehouse)
    assert not reopen_warehouse(warehouse).table(MART).is_written

    restart = run(source, warehouse)
    rerun = run(source, warehouse)

    assert restart["fact_trans"] == ("loaded", 2)
    assert restart["fact_avgs"] == ("skipped", 2)
    assert restart["mview_weekly_sales"] == ("built", 1)
    assert rerun == restart | {
        "fact_trans": ("skipped", 2),
        "mview_weekly_sales": ("kept", 1),
    }
    assert mart_dollars(warehouse) == [(20,)]


def test_loads_new_files_incrementally_and_merges_corrections(
    source, warehouse, tmp_path, caplog
):
    assert command("run", source, warehouse, "--incremental") == 0
    assert "20230129|a|4|5" in caplog.text

    write_feed_file(source, TRANS, "t2.dlm", [sale("o3", sales_dollars="5")])
    assert command("run", source, warehouse, "--incremental", "--stage-facts") == 0
    assert mart_dollars(warehouse) == [(25,)]
    assert reopen_warehouse(warehouse).table(STAGED_TRANS).read().count() == 3

    write_feed_file(
        tmp_path / "corrections", TRANS, "t3.dlm", [sale("o1", sales_dollars="1")]
    )
    assert command("merge", tmp_path / "corrections", warehouse) == 0
    assert mart_dollars(warehouse) == [(16,)]


def test_runs_without_new_files_do_not_rewrite_data(source, warehouse):
    def get_table_folders() -> list[dict]:
        return [
            reopen_warehouse(warehouse).table(spec).folders
            for spec in (TRANS.table, COSTS.table, MART)
        ]

    run(source, warehouse)
    initial_folders = get_table_folders()
    assert command("run", source, warehouse, "--incremental") == 0
    assert command("merge", source, warehouse) == 0
    assert get_table_folders() == initial_folders and mart_dollars(warehouse) == [(20,)]


def test_screening_quarantines_duplicate_files_and_unknown_headers(source, warehouse):
    write_feed_file(source, COSTS, "c2_again.dlm", [cost("a"), cost("b")])
    (source / COSTS.stem / "c3.dlm").write_text(f"costs\n{as_text(cost('c'))}")
    write_feed_file(source, COSTS, "c4_header_mended.dlm", [cost("c")])
    assert command("run", source, warehouse, "--screen-files") == 0
    assert collect_sorted_rows(warehouse.table(COSTS.table).read(), "sku_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert collect_sorted_rows(warehouse.table(held_files_table(COSTS)).read()) == [
        ("c2_again.dlm", "resend of c1.dlm"),
        ("c3.dlm", "unknown header"),
    ]


def test_staging_failure_is_reported_without_blocking_other_tables(
    spark, source, warehouse
):
    report = queries.warehouse_failure_report(spark, str(source)).collect()
    assert [tuple(row[:4]) for row in report] == [
        ("fact_trans", "loaded", 2, 1),
        ("fact_avgs", "loaded", 2, 0),
        ("hier_prod", "loaded", 1, 0),
        ("product_tbl", "replaced", 1, None),
        ("style_tbl", "failed", None, None),
        ("styleclr_tbl", "replaced", 1, None),
        ("subcategory_tbl", "replaced", 1, None),
        ("category_tbl", "replaced", 1, None),
        ("dept_tbl", "replaced", 1, None),
        ("mview_weekly_sales", "built", 1, None),
    ]
    assert [row.table_name for row in report if row.error] == ["style_tbl"]

    with stopping_before_commit(STYLE.table):
        assert command("run", source, warehouse) == 1
    assert mart_dollars(warehouse) == [(20,)]


def test_update_validates_merges_and_restages_and_rerun_skips_merge(source, warehouse):
    def run_update() -> dict[str, tuple]:
        options = RunOptions(schema_prefix=warehouse.schema_prefix)
        report = update_warehouse(warehouse.spark, str(source), warehouse.path, options)
        return {row.table_name: tuple(row[1:4]) for row in report.tables.collect()}

    populate_feed_table(
        warehouse, TRANS, [sale("o1", sales_dollars="99"), sale("o3", sku_id="unknown")]
    )
    (source / COSTS.stem / "c2.dlm").write_text(
        f"no header\n{as_text(cost('a', landed='9'))}"
    )
    first_run, rerun = run_update(), run_update()

    assert [first_run["fact_trans"], first_run[MART.name]] == [
        ("merged", 3, 1),
        ("restated", 2, None),
    ]
    assert [rerun["fact_avgs"], rerun[MART.name]] == [
        ("skipped", 2, 0),
        ("kept", 2, None),
    ]
    assert rerun["style_tbl"] == ("replaced", 1, None)
    reopened = reopen_warehouse(warehouse)
    assert collect_sorted_rows(reopened.table(held_files_table(COSTS)).read()) == [
        ("c2.dlm", "unknown header")
    ]
    assert collect_sorted_rows(compute_category_totals(reopened)) == [
        (None, 0, 1, 1, 1, 5, 10),
        ("c1", 1, 1, 2, 1, 5, 20),
    ]


def test_strict_load_fails_run_on_malformed_line(source, warehouse):
    assert command("run", source, warehouse, "--on-bad-line", "fail_load") == 1
    assert (
        not warehouse.table(TRANS.table).has_rows()
        and warehouse.table(COSTS.table).has_rows()
    )
    assert not warehouse.table(MART).is_written


def test_strict_quality_checks_fail_run_before_building_mart(source, warehouse):
    assert command("run", source, warehouse, "--fail-on-violations") == 1
    assert warehouse.table(REPORT).has_rows() and not warehouse.table(MART).is_written


def test_missing_source_folder_fails_run_before_building_mart(source, warehouse):
    assert command("run", source / "nowhere", warehouse) == 1
    assert not warehouse.has(MART)


def test_existing_tables_are_adopted_once_and_can_be_queried_in_sql(
    spark, warehouse, tmp_path
):
    for name, dollars in (("first", "7"), ("second", "9")):
        extract_dir = write_extract(
            tmp_path / name, fact_trans=[sale(sales_dollars=dollars)]
        )
        assert command("adopt", extract_dir, warehouse) == 0
    create_args = [
        "mart",
        *warehouse_cli_args(warehouse),
        "--public",
        "--mode",
        "create",
    ]
    assert [main(create_args), main(create_args)] == [0, 1]

    reopened = reopen_warehouse(warehouse, new_catalog=True)
    query = f"SELECT total_sales_dollars FROM {reopened.schema_prefix}public.mview_weekly_sales"
    assert (
        main(
            [
                "sql",
                *warehouse_cli_args(reopened),
                query,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [(7,)]


def test_folder_with_only_rejects_is_not_reported_as_unused(warehouse, capsys):
    populate_feed_table(warehouse, TRANS, [sale(sku_id="unknown")])
    stage_transactions(warehouse)
    (previous_folder,) = warehouse.table(TRANS_REJECTS).folders.values()
    stage_transactions(warehouse)
    assert main(["unused", *warehouse_cli_args(warehouse)]) == 0
    assert capsys.readouterr().out.split() == [previous_folder.rpartition("/")[0]]


def test_named_query_writes_parquet_output(spark, source, tmp_path):
    assert (
        main(["query", "load_rejects", str(source), "--output", str(tmp_path / "out")])
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("fact_trans", "t1.dlm", 4, "width", 2, "cut|short")
    ]


def test_all_queries_are_listed(capsys):
    main(["list"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(discover_queries())
