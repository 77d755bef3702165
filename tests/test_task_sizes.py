"""Test that task count, not task size, grows with the input and needless shuffles are avoided."""

from __future__ import annotations

import hashlib
import re
import time
from collections.abc import Callable
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import (
    SimulatedJobFailure,
    cost,
    day,
    make_file_lines,
    populate_feed_table,
    create_df,
    header,
    write_feed_file,
    create_file_lines_df,
    get_query_plan,
    product,
    recording_writes,
    collect_sorted_rows,
    sale,
    write_extract,
)
from tillhouse.loading import merge
from tillhouse.loading.deliveries import split_by_arrival_date
from tillhouse.loading.loader import load_new_files
from tillhouse.marts import sales
from tillhouse.registry import discover_queries
from tillhouse.schemas import COSTS, PRODUCTS, TRANS
from tillhouse.session import with_defaults
from tillhouse.sources.extract import Extract
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging import facts, hierarchy, integrity, products
from tillhouse.tasks import (
    TASK_INPUT_BYTES_KEY,
    repartition_if_needed,
    get_num_shuffle_partitions,
    small_tasks,
)

MIN_TASKS = 16


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write 2,000 single-line orders, half of which use unknown product "b" and lack line 1."""
    rows = [
        sale(f"o{n}", 1 + n % 2, sku_id="ab"[n % 2], fscldt_id=day(n % 3))
        for n in range(2000)
    ]
    return write_extract(
        tmp_path_factory.mktemp("sizes"), fact_trans=rows, hier_prod=[product()]
    )


@pytest.fixture(scope="module")
def session(spark, data_dir) -> SparkSession:
    """Return a session that limits task input to ``1 / MIN_TASKS`` of the transactions file."""
    session = spark.newSession()
    session.conf.set(
        TASK_INPUT_BYTES_KEY,
        Path(data_dir, "fact_trans.parquet").stat().st_size // MIN_TASKS,
    )
    return session


def test_find_missing_products_avoids_sort_merge_join_on_facts(shuffling, data_dir):
    extract = Extract(shuffling, data_dir)
    with mock.patch.object(
        products, "materialize", wraps=products.materialize
    ) as materialize_spy:
        missing_df = products.find_missing_products(
            extract.trans, extract.costs, extract.products, extract.calendar
        )
    assert "SortMergeJoin" not in get_query_plan(materialize_spy.call_args.args[0])
    assert collect_sorted_rows(missing_df, "sku_id", "trans_rows", "cost_rows") == [
        ("b", 1000, 0)
    ]


def test_small_tasks_keeps_stricter_settings_and_restores_session_config(
    spark, data_dir
):
    isolated_session = spark.newSession()
    isolated_session.conf.set(TASK_INPUT_BYTES_KEY, "1k")
    isolated_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    isolated_session.conf.set("spark.sql.files.openCostInBytes", "1")
    trans_df = Extract(isolated_session, data_dir).trans
    original_conf = isolated_session.conf.getAll
    with pytest.raises(SimulatedJobFailure), small_tasks(trans_df):
        with small_tasks(trans_df):
            assert get_num_shuffle_partitions(
                isolated_session
            ) > get_num_shuffle_partitions(spark)
        assert isolated_session.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
        assert isolated_session.conf.get("spark.sql.files.openCostInBytes") == "1"
        assert (
            with_defaults(isolated_session, {}).conf.get(
                "spark.sql.files.maxPartitionBytes"
            )
            == "1g"
        )
        raise SimulatedJobFailure
    assert isolated_session.conf.getAll == original_conf


def count_shuffled_rows(rows: DataFrame, column: str) -> int:
    """Execute ``rows`` and count the records written by shuffles that include ``column``."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        children = node.children()
        count = sum(count_in_subtree(children.apply(n)) for n in range(children.size()))
        if node.nodeName() == "Exchange" and re.search(
            rf"\b{column}#", node.output().toString()
        ):
            count += node.metrics().apply("shuffleRecordsWritten").value()
        return count

    rows.collect()
    return count_in_subtree(rows._jdf.queryExecution().executedPlan().executedPlan())


def test_large_merge_shuffles_only_update_candidates(shuffling):
    warehouse = Warehouse.temporary(shuffling)
    populate_feed_table(
        warehouse, TRANS, [sale(None), *(sale(f"o{n // 2}") for n in range(200))]
    )
    corrections_df = create_file_lines_df(
        shuffling, TRANS, f1=[sale("o1", sales_units="7")]
    )
    with recording_writes(TRANS.table) as writes:
        merge_result = merge.merge_lines(warehouse, TRANS, corrections_df)
    assert count_shuffled_rows(writes[-1], "sales_dollars") == 2
    assert collect_sorted_rows(merge_result.rows().groupBy("action").count()) == [
        ("kept", 199),
        ("updated", 1),
    ]


def run_with_task_counts(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[object, list[int]]:
    """Run ``job`` and return its result and the number of completed tasks in each stage."""
    context = spark.sparkContext
    tracker = context.statusTracker()

    def run_marker_stage() -> int:
        context.setLocalProperty(
            "spark.jobGroup.id", group_id := f"marker-{time.time_ns()}"
        )
        spark.range(1, numPartitions=1).collect()
        context.setLocalProperty("spark.jobGroup.id", None)
        while not (job_ids := tracker.getJobIdsForGroup(group_id)):
            time.sleep(0.05)
        return tracker.getJobInfo(job_ids[0]).stageIds[0]

    start_stage_id = run_marker_stage()
    result = job()
    end_stage_id = run_marker_stage()
    stages = filter(
        None, map(tracker.getStageInfo, range(start_stage_id + 1, end_stage_id))
    )
    return result, [stage.numCompletedTasks for stage in stages]


def assert_runs_in_parallel(
    session: SparkSession, query_name: str, data_dir: str, rows: int
) -> None:
    query = discover_queries()[query_name]
    result, task_counts = run_with_task_counts(
        session, lambda: query(session, data_dir).collect()
    )
    assert len(result) == rows and max(task_counts) >= MIN_TASKS


def test_baskets_are_aggregated_in_small_tasks(session, data_dir):
    assert_runs_in_parallel(session, "site_basket_metrics", data_dir, rows=1)


def test_mart_is_built_in_small_tasks(session, data_dir):
    assert_runs_in_parallel(session, "weekly_sales", data_dir, rows=6)


def test_small_tasks_preserves_line_numbers(session, tmp_path):
    write_feed_file(tmp_path, TRANS, "f1", [sale(f"o{n}") for n in range(2, 101)])
    lines_df = Extract(session, str(tmp_path)).lines(TRANS)
    with small_tasks(lines_df):
        assert collect_sorted_rows(lines_df, "line_no") == [(n,) for n in range(1, 101)]


def test_lines_from_one_arrival_date_span_multiple_partitions(spark, tmp_path):
    # Use hashes as synthetic lines so that the data compresses poorly.
    content = [hashlib.sha512(str(n).encode()).hexdigest() for n in range(25_000)]
    extract = Extract(
        spark, write_extract(tmp_path, trans_file_lines=make_file_lines("f1", content))
    )
    (lines_df,) = split_by_arrival_date(extract.lines(TRANS))
    with small_tasks(lines_df):
        for df in (lines_df, lines_df.hint("rebalance", "file_name")):
            partition_ids = [
                row[0]
                for row in df.select(F.spark_partition_id(), "line_text").collect()
            ]
            assert len(partition_ids) == len(content) and len(set(partition_ids)) > 1


def test_stream_adds_backlog_to_mart_in_small_tasks(session, data_dir):
    assert_runs_in_parallel(session, "stream_weekly_sales", data_dir, rows=6)


def test_merge_preview_shuffles_full_rows_only_for_incoming_keys(shuffling):
    existing_df = create_df(
        shuffling, TRANS.schema, [sale(f"o{n}") for n in range(200)]
    )
    incoming = [sale("o1"), sale("o1"), sale("o2", sales_units="7"), sale("new")]
    df_class = type(existing_df)
    with mock.patch.object(
        df_class, "fillna", autospec=True, side_effect=df_class.fillna
    ) as fillna_spy:
        counts_df = merge.preview_merge(
            existing_df, create_file_lines_df(shuffling, TRANS, f1=incoming), TRANS
        )
    assert count_shuffled_rows(fillna_spy.call_args.args[0], "sales_dollars") == 2
    assert collect_sorted_rows(counts_df) == [("f1", 1, 2, 1)]


def test_stream_deduplicates_backlog_in_small_tasks(session, data_dir):
    assert_runs_in_parallel(session, "stream_dedupe_trans", data_dir, rows=2000)


def test_mart_is_refreshed_in_small_tasks(session, data_dir):
    query = discover_queries()["weekly_sales_build_modes"]
    builds_df, task_counts = run_with_task_counts(
        session, lambda: query(session, data_dir)
    )
    assert collect_sorted_rows(builds_df, "mart_rows") == [(6,)] * 4
    assert sum(count >= MIN_TASKS for count in task_counts) >= 2


def test_incomplete_orders_are_detected_in_small_tasks(session, data_dir):
    assert_runs_in_parallel(session, "incomplete_orders", data_dir, rows=1000)


def test_transactions_are_staged_in_small_tasks(session, data_dir):
    assert_runs_in_parallel(session, "stage_fact_trans", data_dir, rows=1000)


def test_transactions_are_rejected_in_small_tasks(session, data_dir):
    assert_runs_in_parallel(session, "stage_fact_trans_rejects", data_dir, rows=1000)


def test_foreign_keys_are_checked_in_small_tasks(session, data_dir):
    warehouse = Extract(session, data_dir).as_warehouse(TRANS, PRODUCTS)
    facts.stage_transactions(warehouse)
    result, task_counts = run_with_task_counts(
        session,
        lambda: collect_sorted_rows(
            integrity.check_foreign_keys(warehouse), "row_count", "dangling"
        ),
    )
    assert result == [(1000, 1000)] * len(hierarchy.ALL_LEVELS) and max(task_counts) > 4


def assert_balanced_partitions(
    rows: DataFrame, partition_col: Column, total: int
) -> None:
    sizes = [
        size
        for (size,) in collect_sorted_rows(rows.groupBy(partition_col).count(), "count")
    ]
    assert sum(sizes) == total and max(sizes) <= total // 4


def test_large_row_group_is_aggregated_by_multiple_tasks(session, data_dir):
    warehouse = Extract(session, data_dir).as_warehouse(TRANS)
    with mock.patch.object(
        sales, "sum_amounts", wraps=sales.sum_amounts
    ) as sum_amounts_spy:
        sales.build_mart(warehouse)
    assert_balanced_partitions(
        sum_amounts_spy.call_args.args[0], F.spark_partition_id(), total=2000
    )
    mart_df = warehouse.table(sales.MART).read()
    assert collect_sorted_rows(
        mart_df.agg(F.count("*"), *sales.total_aggregates())
    ) == [(6, 2000, 20000, 0)]


def test_large_single_month_row_group_is_loaded_by_multiple_tasks(session, tmp_path):
    lines = make_file_lines(
        "f1", [header(TRANS), *(sale(f"o{n}") for n in range(2000))]
    )
    extract = Extract(session, write_extract(tmp_path, trans_file_lines=lines))
    warehouse = extract.as_warehouse()
    load_new_files(warehouse, TRANS, extract.lines(TRANS))
    assert_balanced_partitions(
        warehouse.table(TRANS.table).read(), F.input_file_name(), total=2000
    )


def test_repartition_is_skipped_for_well_partitioned_input(session):
    df = session.range(2000, numPartitions=40)
    assert repartition_if_needed(df) is df


def test_large_row_group_of_duplicates_is_staged_by_multiple_tasks(spark, tmp_path):
    skus = ["a", "a", "b", None] * 500
    trans = [sale(sku_id=sku_id) for sku_id in skus]
    costs = [cost(sku_id) for sku_id in skus]
    extract_dir = write_extract(
        tmp_path, fact_trans=trans, fact_avgs=costs, hier_prod=[product("a")]
    )
    isolated_session = spark.newSession()
    isolated_session.conf.set(TASK_INPUT_BYTES_KEY, "1k")
    warehouse = Extract(isolated_session, extract_dir).as_warehouse(
        TRANS, COSTS, PRODUCTS
    )
    facts.stage_transactions(warehouse)
    facts.stage_costs(warehouse)
    for spec in (
        facts.STAGED_TRANS,
        facts.TRANS_REJECTS,
        facts.STAGED_COSTS,
        facts.COST_REJECTS,
    ):
        assert_balanced_partitions(
            warehouse.table(spec).read(), F.input_file_name(), total=1000
        )
    reject_counts_df = (
        warehouse.table(facts.TRANS_REJECTS).read().groupBy("sku_id", "reason").count()
    )
    assert set(collect_sorted_rows(reject_counts_df)) == {
        (None, "orphan", 500),
        ("b", "orphan", 500),
    }
