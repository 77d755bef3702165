"""Check that the core jobs' query plans prune columns and avoid unnecessary shuffles."""

from __future__ import annotations

import re

import pytest

from tests.support import get_query_plan
from tillhouse.analytics.trends import compute_price_mix
from tillhouse.loading.quarantine import rejected_lines
from tillhouse.marts.sales import (
    MART_KEYS,
    to_line_amounts,
    aggregate_by_week,
    aggregate_sales,
)
from tillhouse.operators.keys import find_duplicate_rows, orphan_rows
from tillhouse.operators.skew import SAMPLE_FRACTION
from tillhouse.quality.profile import count_missing_values
from tillhouse.schemas import TRANS
from tillhouse.sources.extract import Extract


@pytest.fixture
def data(spark, small_data):
    return Extract(spark, small_data)


def count_plan_nodes(df, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", get_query_plan(df), re.MULTILINE))


def get_transaction_scan(df) -> tuple[set[str], str]:
    """Return the columns read by the transactions scan, and that scan node's plan text."""
    (scan,) = [
        node
        for node in get_query_plan(df).split("\n\n")
        if "fact_trans.parquet" in node
    ]
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: struct")[2])), scan


def test_mart_uses_one_pruned_scan_and_one_shuffle_with_partial_aggregation(data):
    for mart_df in (
        aggregate_sales(data.trans),
        aggregate_by_week(to_line_amounts(data.trans), data.calendar),
    ):
        assert get_transaction_scan(mart_df)[0] == {*MART_KEYS, *TRANS.amounts}
        assert count_plan_nodes(
            mart_df, "Exchange"
        ) == 1 and "partial_sum" in get_query_plan(mart_df)


def test_all_columns_are_profiled_in_one_scan(data):
    assert count_plan_nodes(count_missing_values(data.trans), "Scan parquet") == 1


def test_finding_invalid_rows_does_not_shuffle_wide_rows(data):
    assert count_plan_nodes(find_duplicate_rows(data.trans, TRANS.key), "Exchange") == 0
    assert (
        count_plan_nodes(orphan_rows(data.trans, data.products, ["sku_id"]), "Exchange")
        == 0
    )
    assert count_plan_nodes(rejected_lines(data.lines(TRANS), TRANS), "Exchange") == 0


def test_salting_preserves_predicate_pushdown_and_column_pruning(spark, small_data):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SAMPLE_FRACTION, "1")
    extract = Extract(session, small_data)
    report_df = compute_price_mix(extract.trans, extract.products, extract.calendar)
    scanned_cols, scan = get_transaction_scan(report_df)
    assert (
        "SPARK_PARTITION_ID" in get_query_plan(report_df)
        and "EqualTo(type,sale)" in scan
    )
    assert scanned_cols == {*MART_KEYS, *TRANS.amounts} - {"pos_site_id", "sales_units"}
