"""Loads and merges into the raw tables. The malformed lines are synthetic test data."""

from __future__ import annotations

import pytest

from tests.support import (
    SimulatedJobFailure,
    as_text,
    cost,
    populate_feed_table,
    create_file_lines_df,
    product,
    reopen_warehouse,
    get_rewritten_partitions,
    collect_sorted_rows,
    sale,
    stopping_before_commit,
    write_parquet,
)
from tillhouse.loading.deliveries import select_earliest_files, find_resent_files
from tillhouse.loading.load_log import (
    LoadCounts,
    BadLinePolicy,
    read_load_log,
    load_log_table,
)
from tillhouse.loading.loader import (
    LoadError,
    load_if_empty,
    load_new_files,
    read_with_lineage,
)
from tillhouse.loading.merge import merge_lines
from tillhouse.loading.quarantine import quarantine, quarantine_table, rejected_lines
from tillhouse.schemas import COSTS, PRODUCTS, TRANS

INVALID_TYPE_LINE = as_text(sale("o9", "one"))


@pytest.fixture
def lines(spark):
    return create_file_lines_df(
        spark,
        TRANS,
        clean=[sale("o1"), "", sale("o1")],
        dirty=[sale("o2"), "short|", INVALID_TYPE_LINE],
    )


def orders(warehouse) -> list[str]:
    return [
        order_id
        for (order_id,) in collect_sorted_rows(
            warehouse.table(TRANS.table).read(), "order_id"
        )
    ]


def get_quarantined_rows(warehouse) -> list[tuple]:
    quarantined_df = warehouse.table(quarantine_table(TRANS)).read()
    return collect_sorted_rows(quarantined_df, "file_name", "line_no", "reason")


def test_load_accounts_for_every_line(warehouse, lines):
    counts = load_if_empty(warehouse, TRANS, lines)
    assert counts == LoadCounts(loaded=3, rejected=2, withheld=0, skipped=3)
    assert get_quarantined_rows(warehouse) == [
        ("dirty", 3, "width"),
        ("dirty", 4, "type"),
    ]
    assert collect_sorted_rows(
        read_with_lineage(warehouse, TRANS), "file_name", "line_no", "order_id"
    ) == [
        ("clean", 2, "o1"),
        ("clean", 4, "o1"),
        ("dirty", 2, "o2"),
    ]


def test_load_if_empty_skips_populated_table(warehouse, lines):
    load_if_empty(warehouse, TRANS, lines)
    reopened = reopen_warehouse(warehouse)
    assert load_if_empty(reopened, TRANS, lines) is None
    assert orders(reopened) == ["o1", "o1", "o2"]


def test_fail_load_policy_aborts_on_any_bad_line(warehouse, lines):
    with pytest.raises(LoadError):
        load_if_empty(warehouse, TRANS, lines, BadLinePolicy.FAIL_LOAD)
    assert orders(warehouse) == []
    assert len(get_quarantined_rows(warehouse)) == 2
    assert collect_sorted_rows(
        read_load_log(warehouse, TRANS), "status", "loaded_rows"
    ) == 2 * [("FAILED", 0)]


def test_failed_file_loads_no_rows_and_can_be_resent(spark, warehouse, lines):
    counts = load_new_files(warehouse, TRANS, lines, BadLinePolicy.FAIL_FILE)
    assert counts == LoadCounts(loaded=2, rejected=2, withheld=1, skipped=3)
    assert orders(warehouse) == ["o1", "o1"]

    repaired_df = create_file_lines_df(
        spark, TRANS, clean=[sale("o1")], dirty=[sale("o2"), sale("o9")]
    )
    load_new_files(warehouse, TRANS, repaired_df, BadLinePolicy.FAIL_FILE)
    assert orders(warehouse) == ["o1", "o1", "o2", "o9"]
    assert collect_sorted_rows(
        read_load_log(warehouse, TRANS), "file_name", "status", "first_bad_line"
    ) == [
        ("clean", "FINISHED", None),
        ("dirty", "FAILED", 3),
        ("dirty", "FINISHED", None),
    ]


@pytest.mark.parametrize(
    "table",
    [quarantine_table(TRANS), load_log_table(TRANS), TRANS.table],
    ids=lambda t: t.name,
)
def test_load_is_idempotent_after_failure(warehouse, lines, table):
    with stopping_before_commit(table), pytest.raises(SimulatedJobFailure):
        load_new_files(warehouse, TRANS, lines)
    reopened = reopen_warehouse(warehouse)
    assert orders(reopened) == [] and read_load_log(reopened, TRANS).isEmpty()

    load_new_files(reopened, TRANS, lines)
    load_new_files(reopened, TRANS, lines)
    assert orders(reopened) == ["o1", "o1", "o2"]
    assert (
        len(get_quarantined_rows(reopened))
        == read_load_log(reopened, TRANS).count()
        == 2
    )


def test_quarantine_is_idempotent(warehouse, lines):
    for _ in range(2):
        quarantined_df = quarantine(warehouse, TRANS, rejected_lines(lines, TRANS))
    assert collect_sorted_rows(quarantined_df, "field_count", "line_text") == [
        (2, "short|"),
        (13, INVALID_TYPE_LINE),
    ]


def test_merge_is_idempotent_after_failure_or_rerun(spark, warehouse):
    populate_feed_table(
        warehouse, TRANS, [sale("o1"), sale("o1"), sale("o2"), sale("o2"), sale(None)]
    )
    changes_df = create_file_lines_df(
        spark,
        TRANS,
        z_early=[sale("o1", sales_units="2"), sale("o3"), sale(""), "short|"],
        a_late=[sale("o1", sales_units="4"), sale("o1", sales_units="3")],
    )
    with stopping_before_commit(TRANS.table), pytest.raises(SimulatedJobFailure):
        merge_lines(warehouse, TRANS, changes_df)

    for _ in range(2):
        warehouse = reopen_warehouse(warehouse)
        merge_lines(warehouse, TRANS, changes_df)
        stored_df = warehouse.table(TRANS.table).read()
        assert stored_df.columns == TRANS.names
        assert collect_sorted_rows(stored_df, "order_id", "sales_units") == [
            (None, "1"),
            ("o1", "3"),
            ("o2", "1"),
            ("o2", "1"),
            ("o3", "1"),
        ]
        assert get_quarantined_rows(warehouse) == [
            ("z_early", 4, "keyless"),
            ("z_early", 5, "width"),
        ]


def make_monthly_sales() -> list[dict]:
    return [
        sale(f"o{month}", line_id, fscldt_id=f"20230{month}15")
        for month in (1, 2, 3)
        for line_id in (1, 2)
    ]


def test_merge_rewrites_only_affected_month_partitions(spark, warehouse):
    populate_feed_table(warehouse, TRANS, make_monthly_sales())
    raw_table = warehouse.table(TRANS.table)
    steps = [("o4", set()), ("o2", {"202302"}), ("o3", {"202303"}), ("o4", {"202304"})]
    for n, (order_id, expected_months) in enumerate(steps):
        folders_before = raw_table.folders
        files = {f"f{n}": [sale(order_id, fscldt_id="20230401")]}
        merge_lines(warehouse, TRANS, create_file_lines_df(spark, TRANS, **files))
        assert get_rewritten_partitions(folders_before, raw_table) == expected_months
    lineage_rows = collect_sorted_rows(
        read_with_lineage(warehouse, TRANS), "order_id", "line_id", "file_name"
    )
    assert [row[-1] for row in lineage_rows] == [
        None,
        None,
        "f1",
        None,
        "f2",
        None,
        "f3",
    ]


def test_merge_copies_only_affected_months_from_attached_history(
    spark, warehouse, tmp_path
):
    write_parquet(tmp_path / "history.parquet", TRANS.schema, make_monthly_sales())
    warehouse.table(TRANS.table).attach(str(tmp_path))
    for n, (order_id, copied_rows) in enumerate([("o1", 2), ("o2", 4), ("o1", 4)]):
        files = {f"f{n}": [sale(order_id, sales_units=f"1{n}")]}
        merge_lines(warehouse, TRANS, create_file_lines_df(spark, TRANS, **files))
        raw_table = reopen_warehouse(warehouse).table(TRANS.table)
        managed_folders = [
            folder
            for folder in raw_table.folders.values()
            if folder.startswith(warehouse.path)
        ]
        assert raw_table.scan(managed_folders).count() == copied_rows
    catalog_df = spark.table(f"{warehouse.schema_prefix}public.fact_trans_tbl")
    assert collect_sorted_rows(catalog_df) == collect_sorted_rows(raw_table.read())
    units = [
        row[-1]
        for row in collect_sorted_rows(
            raw_table.read(), "order_id", "line_id", "sales_units"
        )
    ]
    assert units == ["12", "1", "11", "1", "1", "1"]


def test_older_file_does_not_overwrite_newer_row(spark, warehouse):
    files = {
        "older": [cost("a", landed="1"), cost("b")],
        "newer": [cost("a", landed="2")],
    }
    lines_df = create_file_lines_df(spark, COSTS, **files)
    merge_lines(warehouse, COSTS, lines_df.where("file_name = 'newer'"))
    merged_df = merge_lines(
        reopen_warehouse(warehouse), COSTS, lines_df.where("file_name = 'older'")
    ).rows()
    assert collect_sorted_rows(
        merged_df, "sku_id", "average_unit_landedcost", "action"
    ) == [
        ("a", "2", "kept"),
        ("b", "5", "inserted"),
    ]


def test_load_skips_already_merged_file(spark, warehouse):
    merge_lines(warehouse, TRANS, create_file_lines_df(spark, TRANS, f1=[sale("o1")]))
    load_new_files(
        warehouse,
        TRANS,
        create_file_lines_df(spark, TRANS, f1=[sale("o1")], f2=[sale("o2")]),
    )
    assert collect_sorted_rows(warehouse.table(TRANS.table).read(), "order_id") == [
        ("o1",),
        ("o2",),
    ]


def test_product_is_unchanged_only_if_all_existing_rows_match_incoming_line(
    spark, warehouse
):
    existing_rows = [
        product("a"),
        product("a"),
        product("b"),
        product("b", isnfs=None),
        product("d"),
    ]
    populate_feed_table(
        warehouse, PRODUCTS, [*existing_rows, product("e", cat_id=None)]
    )
    incoming_df = create_file_lines_df(
        spark, PRODUCTS, f=[*map(product, "abc"), product("e", cat_id="")]
    )
    merged_df = merge_lines(
        warehouse, PRODUCTS, incoming_df, note=PRODUCTS.names
    ).rows()
    assert collect_sorted_rows(merged_df, "sku_id", "action", "replaced_rows") == [
        ("a", "unchanged", 2),
        ("b", "updated", 2),
        ("c", "inserted", 0),
        ("d", "kept", 0),
        ("e", "updated", 1),
    ]


def test_checksum_collision_is_not_treated_as_resend(spark):
    files = dict(
        a=["x", "x"], b=["y", "y"], c=["x", "y"], d=["y", "x"], e=["y", "", "x"]
    )
    result_df = find_resent_files(create_file_lines_df(spark, TRANS, **files))
    assert [
        first_file
        for _, first_file in collect_sorted_rows(result_df, "file_name", "first_file")
    ] == list("abcdd")


def test_backlog_is_split_into_whole_files_by_arrival_time(spark):
    backlog_df = create_file_lines_df(spark, TRANS, d=["x"], c=["x"], b=["x"], a=["x"])
    assert collect_sorted_rows(select_earliest_files(backlog_df, 0.5), "file_name") == [
        ("c",),
        ("c",),
        ("d",),
        ("d",),
    ]
