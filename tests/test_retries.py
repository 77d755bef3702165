"""Test that retrying failed Spark tasks does not change output rows or counts."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import write_feed_file, collect_sorted_rows, sale
from tillhouse.loading.load_log import LoadCounts
from tillhouse.loading.loader import load_lines, read_with_lineage
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.schemas import TRANS
from tillhouse.sources.extract import Extract
from tillhouse.sources.scratch import materialize_with_metrics


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_retried_load_ingests_each_line_exactly_once(spark, warehouse, tmp_path):
    write_feed_file(tmp_path, TRANS, "a.dlm", [sale("o1"), "cut|short", sale("o2")])
    write_feed_file(tmp_path, TRANS, "b.dlm", [sale("o3")])
    lines_df = fail_first_task_attempt(Extract(spark, str(tmp_path)).lines(TRANS))
    assert load_lines(warehouse, TRANS, lines_df) == LoadCounts(
        3, rejected=1, withheld=0, skipped=2
    )
    lineage = collect_sorted_rows(
        read_with_lineage(warehouse, TRANS), "file_name", "line_no", "order_id"
    )
    assert lineage == [("a.dlm", 2, "o1"), ("a.dlm", 4, "o2"), ("b.dlm", 2, "o3")]


def test_write_metrics_exclude_failed_attempts(spark):
    materialized_df, metrics = materialize_with_metrics(
        fail_first_task_attempt(spark.range(100)), F.count("*"), F.sum("id")
    )
    assert metrics == [100, 4950] and materialized_df.count() == 100


def test_skewed_join_and_running_sums_are_correct_after_retry(shuffling):
    skewed_df = fail_first_task_attempt(
        shuffling.range(20_000, numPartitions=4).withColumn("key", F.lit("hot"))
    )
    lookup_df = shuffling.sql("SELECT 'hot' AS key, 1 AS step")
    groups = OrderedGroups.of(
        lookup_join(skewed_df, lookup_df, ["key"]), ["key"], ["id"]
    )
    numbered_df = groups.with_running_sums(place=F.col("step")).rows
    assert collect_sorted_rows(numbered_df, "id", "place") == [
        (n, n + 1) for n in range(20_000)
    ]
