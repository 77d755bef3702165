"""Tests for the data quality report, transaction deduplication, and anomaly checks."""

from __future__ import annotations

import math
from datetime import date
from unittest import mock

import pytest

from tests.support import (
    cost,
    day,
    populate_feed_table,
    get_query_plan,
    product,
    make_return,
    collect_sorted_rows,
    sale,
    write_extract,
)
from tillhouse.quality import queries
from tillhouse.quality.checks import flag_violations
from tillhouse.quality.repair import DISCARDED_TRANS, deduplicate_order_lines
from tillhouse.quality.report import REPORT, QualityError, run_checks, violations_table
from tillhouse.schemas import COSTS, PRODUCTS, TRANS
from tillhouse.sources import scratch
from tillhouse.sources.extract import Extract


@pytest.fixture
def clean(warehouse):
    populate_feed_table(warehouse, TRANS, [make_return("o2", "o1")])
    populate_feed_table(warehouse, COSTS, [cost("a")])
    populate_feed_table(warehouse, PRODUCTS, [product("a", sku_label=" ")])
    return warehouse


def test_clean_tables_pass_every_check(clean, caplog):
    report_df = run_checks(clean, fail_on_violations=True)
    assert collect_sorted_rows(report_df, "violations", "passed") == 11 * [(0, True)]
    assert "fails" not in caplog.text


def test_violations_are_stored_and_logged_without_raising(clean, caplog):
    populate_feed_table(clean, COSTS, [cost("a", landed="n/a"), cost("b")])
    failed_df = run_checks(clean).where("NOT passed")
    assert collect_sorted_rows(failed_df, "check_name", "violations") == [
        ("data_type", 1),
        ("foreign_key", 1),
    ]
    violations_df = clean.table(violations_table(COSTS)).read()
    assert collect_sorted_rows(violations_df.where("breaks_foreign_key"), "sku_id") == [
        ("b",)
    ]
    assert collect_sorted_rows(violations_df.where("breaks_data_type"), "sku_id") == [
        ("a",)
    ]
    assert "fact_avgs fails foreign_key in 1 rows" in caplog.text


def test_blank_original_line_is_counted_but_only_other_blanks_are_stored(clean):
    populate_feed_table(clean, TRANS, [sale("o1"), sale("o2", pos_site_id="")])
    failed_df = run_checks(clean).where("NOT passed")
    assert collect_sorted_rows(failed_df, "check_name", "violations") == [
        ("not_null", 2)
    ]
    assert collect_sorted_rows(
        clean.table(violations_table(TRANS)).read(), "order_id"
    ) == [("o2",)]


def test_strict_run_writes_report_before_raising(clean):
    populate_feed_table(clean, PRODUCTS, [product("a"), product("a")])
    with pytest.raises(QualityError, match="hier_prod fails unique_sku in 2 rows"):
        run_checks(clean, fail_on_violations=True)
    assert clean.table(REPORT).read().count() == 11


@pytest.mark.parametrize("feed", [TRANS, COSTS], ids=lambda feed: feed.name)
def test_key_checks_share_one_scan_per_table(spark, tmp_path, feed):
    tables = {"fact_trans": [sale()], "fact_avgs": [cost()], "hier_prod": [product()]}
    extract = Extract(spark, write_extract(tmp_path, **tables))
    with mock.patch.object(
        scratch, "materialize", wraps=scratch.materialize
    ) as materialize_spy:
        flag_violations(extract.rows, feed)
    # Expect one scan of the fact table and one of the product dimension.
    assert [
        get_query_plan(call.args[0]).count("ReadSchema")
        for call in materialize_spy.call_args_list
    ] == [2]


@pytest.mark.parametrize("session", ["spark", "shuffling"])
def test_key_checks_are_independent_and_distinguish_null_from_empty(
    request, tmp_path, session
):
    # Each tuple is (sku_id, fscldt_id, duplicate SKU, duplicate SKU and day, orphan).
    expected = [
        *2 * [(None, None, True, True, True)],
        (None, day(0), True, False, True),
        ("", None, False, False, False),
        ("a", None, True, False, False),
        ("a", "", True, False, False),
        ("b", None, False, False, False),
        ("c", None, False, False, True),
    ]
    costs = [cost(*row[:2]) for row in expected]
    products = map(product, ["", "a", "b", "b", "d"])
    data_dir = write_extract(tmp_path, fact_avgs=costs, hier_prod=list(products))
    flagged_df = flag_violations(
        Extract(request.getfixturevalue(session), data_dir).rows, COSTS
    )
    flag_cols = ("breaks_unique_sku", "breaks_unique_grain", "breaks_foreign_key")
    actual = collect_sorted_rows(flagged_df, "sku_id", "fscldt_id", *flag_cols)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_deduplication_accounts_for_every_row(warehouse):
    latest_row = sale("o1", dt="2023-01-30 09:00:00")
    tied_rows = [sale("o2", discount_dollars=value) for value in (None, 5.0, math.nan)]
    populate_feed_table(
        warehouse,
        TRANS,
        [
            sale("o1"),
            latest_row,
            latest_row,
            latest_row,
            *tied_rows,
            sale("o3"),
            *2 * [sale("")],
        ],
    )

    deduplicated = collect_sorted_rows(
        deduplicate_order_lines(warehouse),
        "order_id",
        "copies",
        "dt",
        "discount_dollars",
    )

    assert [row[:2] for row in deduplicated] == [("o1", 4), ("o2", 3), ("o3", 1)]
    assert deduplicated[0][2] == latest_row["dt"] and math.isnan(deduplicated[1][3])
    assert collect_sorted_rows(
        warehouse.table(DISCARDED_TRANS).read(), "order_id", "reason", "copies"
    ) == [
        ("", "keyless", 2),
        ("o1", "discarded", 1),
        ("o1", "discarded", 2),
        ("o2", "discarded", 1),
        ("o2", "discarded", 1),
    ]


def test_trading_gaps_flag_missing_uploads_but_not_dirty_ids_or_low_volume_sites(
    spark, tmp_path
):
    days_by_site = {
        "ST1": 9 * [n for n in range(60) if n not in (2, 3, 30)],
        " st1": 9 * [30],
        "ST2": 5 * list(range(53)),
        "late opener": 9 * list(range(50, 60)),
        "quiet": [0, 4, 5, 13, 20, 31, 33, 45, 52],
        "ST999": [1],
        "": 9 * [0, 1, 2, 59],
        None: 9 * [0, 1, 2, 59],
    }
    sales = [
        sale(pos_site_id=site, fscldt_id=day(n))
        for site in days_by_site
        for n in days_by_site[site]
    ]
    gaps_df = queries.site_trading_gaps(
        spark, write_extract(tmp_path, fact_trans=sales)
    )
    assert collect_sorted_rows(gaps_df) == [
        ("ST1", date(2023, 1, 31), date(2023, 2, 1), 2, 18.0, False),
        ("ST2", date(2023, 3, 23), date(2023, 3, 29), 7, 35.0, True),
    ]


def test_line_with_null_id_is_not_counted_as_missing(spark, tmp_path):
    line_ids = {
        "whole": [1, 2, 2],
        "filled": [1, None, 3],
        "short": [None, 2, 5, -1],
        "": [9],
    }
    sales = [
        sale(order_id, line_id)
        for order_id in line_ids
        for line_id in line_ids[order_id]
    ]
    incomplete_df = queries.incomplete_orders(
        spark, write_extract(tmp_path, fact_trans=sales)
    )
    assert collect_sorted_rows(incomplete_df) == [("short", 5, 1, 2)]


def test_exactly_ten_times_usual_cost_is_not_an_anomaly(spark, tmp_path):
    landed_costs = [*5 * ["5"], "50", "50.01", "3", "0", "n/a"]
    data_dir = write_extract(
        tmp_path, fact_avgs=[cost(landed=text) for text in landed_costs]
    )
    assert collect_sorted_rows(
        queries.cost_anomalies(spark, data_dir), "finding", "landed_cost", "usual_cost"
    ) == [
        ("below_standard", 3, 5),
        ("far_from_usual", 50.01, 5),
        ("not_positive", 0, 5),
    ]
