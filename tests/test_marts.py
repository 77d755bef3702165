"""Full builds and incremental updates of the sales mart."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedJobFailure,
    populate_feed_table,
    create_file_lines_df,
    get_query_plan,
    product,
    recording_writes,
    reopen_warehouse,
    get_rewritten_partitions,
    collect_sorted_rows,
    sale,
    stopping_before_commit,
)
from tillhouse.marts.reconciliation import reconcile
from tillhouse.marts.sales import (
    MART,
    BuildMode,
    MartExistsError,
    build_mart,
    aggregate_sales,
)
from tillhouse.marts.upkeep import add_deliveries, catch_up, restate
from tillhouse.schemas import PRODUCTS, TRANS
from tillhouse.sources.partitions import PartitionGrain, span_of
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.facts import stage_transactions
from tillhouse.tasks import TASK_INPUT_BYTES_KEY

JAN = "20230130"
FEB = "20230201"
LATE_FEB = "20230227"
MAR = "20230301"


@pytest.fixture
def built(warehouse):
    days = (JAN, FEB, LATE_FEB, MAR, None, "")
    populate_feed_table(
        warehouse,
        TRANS,
        [sale(f"o{n}", fscldt_id=day) for n, day in enumerate(days, 1)],
    )
    build_mart(warehouse)
    return warehouse


def assert_matches_full_rebuild(warehouse):
    assert collect_sorted_rows(warehouse.table(MART).read()) == collect_sorted_rows(
        aggregate_sales(warehouse.table(TRANS.table).read())
    )


def test_totals_are_exact_and_null_without_values(warehouse):
    amounts = [("0.1", 0.1), ("0.2", 0.2), ("", None), ("abc", None)]
    rows = [
        sale(sales_units=units, sales_dollars="", discount_dollars=discount)
        for units, discount in amounts
    ]
    populate_feed_table(warehouse, TRANS, rows)
    build_mart(warehouse)
    assert collect_sorted_rows(warehouse.table(MART).read())[0][5:] == (
        Decimal("0.3"),
        None,
        Decimal("0.3"),
    )


def test_totals_can_exceed_input_precision_without_overflow(warehouse):
    populate_feed_table(
        warehouse, TRANS, 20 * [sale(sales_dollars="99999999999999.9999")]
    )
    build_mart(warehouse)
    total = collect_sorted_rows(warehouse.table(MART).read(), "total_sales_dollars")
    assert total == [(20 * Decimal("99999999999999.9999"),)]


def shuffles(rows) -> int:
    return len(re.findall(r"^\(\d+\) Exchange\b", get_query_plan(rows), re.MULTILINE))


@pytest.fixture
def large(spark):
    """Return a warehouse that simulates large inputs by targeting only 192 rows per task."""
    session = spark.newSession()
    session.conf.set(TASK_INPUT_BYTES_KEY, "3k")
    return Warehouse.temporary(session)


def capture_mart_writes(warehouse, rows) -> list:
    """Build the mart from the given transactions and return the DataFrames that were written."""
    populate_feed_table(warehouse, TRANS, rows)
    with recording_writes(MART) as writes:
        build_mart(warehouse)
    assert_matches_full_rebuild(warehouse)
    return writes


def test_large_build_shuffles_once_and_keeps_blank_and_malformed_keys_distinct(large):
    days = (JAN, "2023-01-30", FEB, "soon", "", None)
    skus = ("a", "A", "a ", "", None)
    rows = [
        sale(fscldt_id=d, sku_id=s, type=t)
        for d in days
        for s in skus
        for t in ("", None)
    ]
    writes = capture_mart_writes(
        large, [*rows, rows[0], rows[-1], sale(sales_dollars=None)]
    )
    assert list(map(shuffles, writes)) == [1]
    mart = large.table(MART)
    row_counts = {
        span_of(partition): mart.read([partition]).count() for partition in mart.folders
    }
    assert row_counts == {"000000": 30, "202301": 21, "202302": 10}


def test_skewed_day_and_product_are_split_across_tasks_into_few_files(large):
    days = [*8 * [FEB], JAN, MAR]
    rows = [sale(pos_site_id=f"ST{n}", fscldt_id=days[n % 10]) for n in range(320)]
    assert list(map(shuffles, capture_mart_writes(large, rows))) == [1]
    rows_per_file = collect_sorted_rows(
        large.table(MART).read().groupBy(F.input_file_name()).count(), "count"
    )
    assert 10 <= len(rows_per_file) <= 12 and max(rows_per_file) < (64,)


def test_only_month_with_hot_key_is_aggregated_before_shuffle(large):
    rows = [
        sale(sku_id=f"s{n}", fscldt_id=day) for n in range(50) for day in (JAN, FEB)
    ]
    repartitioned_df, preaggregated_df = capture_mart_writes(
        large, [*rows, *300 * [sale(sku_id=None, fscldt_id=FEB)]]
    )
    assert (
        set(collect_sorted_rows(repartitioned_df, "fscldt_id")) == {(JAN,)}
        and shuffles(repartitioned_df) == 1
    )
    assert (
        set(collect_sorted_rows(preaggregated_df, "fscldt_id")) == {(FEB,)}
        and shuffles(preaggregated_df) == 2
    )


def test_low_cardinality_keys_are_aggregated_before_shuffle(large):
    writes = capture_mart_writes(large, 5 * [sale(sku_id=f"s{n}") for n in range(40)])
    assert list(map(shuffles, writes)) == [2]


def test_build_modes_treat_empty_mart_as_existing(warehouse):
    assert build_mart(warehouse, BuildMode.CREATE) == "built"
    populate_feed_table(warehouse, TRANS, [sale()])
    assert build_mart(warehouse, BuildMode.IF_ABSENT) == "kept"
    with pytest.raises(MartExistsError):
        build_mart(warehouse, BuildMode.CREATE)
    assert not warehouse.table(MART).has_rows()
    assert build_mart(warehouse, BuildMode.REFRESH) == "built"
    assert warehouse.table(MART).has_rows()


def test_delivery_rewrites_only_affected_month_partitions(spark, built):
    folders_before = built.table(MART).folders
    add_deliveries(
        built, create_file_lines_df(spark, TRANS, f1=[sale("o9", fscldt_id=FEB)])
    )
    assert get_rewritten_partitions(folders_before, built.table(MART)) == {"202302"}
    assert_matches_full_rebuild(built)
    assert catch_up(built) == "kept"


@pytest.mark.parametrize("table", [TRANS.table, MART], ids=lambda t: t.name)
def test_retry_after_failure_does_not_double_count_files(spark, built, table):
    files = {"f1": [sale("o9", fscldt_id=FEB), sale("o9", fscldt_id="")]}
    with stopping_before_commit(table), pytest.raises(SimulatedJobFailure):
        add_deliveries(built, create_file_lines_df(spark, TRANS, **files))

    reopened = reopen_warehouse(built)
    add_deliveries(
        reopened,
        create_file_lines_df(spark, TRANS, **files, f2=[sale("o9", fscldt_id=FEB)]),
    )
    assert reopened.table(TRANS.table).read().count() == 9
    assert_matches_full_rebuild(reopened)


def test_date_correction_drops_emptied_partition(spark, built):
    folders_before = built.table(MART).folders
    changed_df = restate(
        built, create_file_lines_df(spark, TRANS, f1=[sale("o1", fscldt_id=FEB)])
    )
    assert collect_sorted_rows(changed_df, "fscldt_id", "total_sales_units") == [
        (FEB, 2)
    ]
    assert "202301" not in map(span_of, built.table(MART).folders)
    assert get_rewritten_partitions(folders_before, built.table(MART)) == {
        "202301",
        "202302",
    }
    assert_matches_full_rebuild(built)
    assert catch_up(built) == "kept"


def test_restatement_reads_and_rewrites_only_affected_partitions(spark, built):
    mart = built.table(MART)
    mart.grain = PartitionGrain.DAY
    build_mart(built)
    folders_before = mart.folders
    with recording_writes(MART) as writes:
        restate(
            built,
            create_file_lines_df(
                spark, TRANS, f1=[sale("o2", fscldt_id=FEB, sales_units="7")]
            ),
        )
    input_paths = [
        path for df in writes for path in df.inputFiles() if TRANS.table.name in path
    ]
    assert input_paths and all("part=202302" in path for path in input_paths)
    assert get_rewritten_partitions(folders_before, mart) == {FEB}
    assert_matches_full_rebuild(built)


@pytest.mark.parametrize("table", [TRANS.table, MART], ids=lambda t: t.name)
def test_restatement_is_idempotent_after_failure(spark, built, table):
    corrections_df = create_file_lines_df(
        spark, TRANS, f1=[sale("o1", fscldt_id=MAR), sale("o5", fscldt_id=MAR)]
    )
    with stopping_before_commit(table), pytest.raises(SimulatedJobFailure):
        restate(built, corrections_df)
    reopened = reopen_warehouse(built)
    restate(reopened, corrections_df)
    assert reopened.table(MART).read().count() == 4
    assert_matches_full_rebuild(reopened)


def test_reconciliation_detects_missing_partition(built):
    populate_feed_table(built, PRODUCTS, [product()])
    stage_transactions(built)
    mart = built.table(MART)
    mart.commit(mart.folders_except(mart.partitions_for([MAR])))
    assert collect_sorted_rows(
        reconcile(built).where("NOT balanced"), "fscldt_id", "mart_rows"
    ) == [(MAR, 0)]


def test_large_warehouse_reconciles_after_single_shuffle_build(large):
    days = (JAN, "", None)
    skus = ("a", "unknown", None)
    rows = [sale(fscldt_id=day, sku_id=sku_id) for day in days for sku_id in skus]
    (totals_df,) = capture_mart_writes(
        large, [*rows, sale(fscldt_id=None, sales_dollars="")]
    )
    populate_feed_table(large, PRODUCTS, [product("a"), product("a"), product(None)])
    stage_transactions(large)
    columns = (
        "fscldt_id",
        "staged_rows",
        "orphan_rows",
        "mart_rows",
        "mart_dollars",
        "balanced",
    )
    assert set(collect_sorted_rows(reconcile(large), *columns)) == {
        (JAN, 2, 1, 3, 30, True),
        ("", 2, 1, 3, 30, True),
        (None, 3, 1, 3, 30, True),
    }
    assert shuffles(totals_df) == 1
