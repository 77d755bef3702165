"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

import pytest

from tests.support import run_sql
from tillhouse.analytics import queries as analytics
from tillhouse.definitions import with_common_views
from tillhouse.quality.queries import approx_column_cardinality
from tillhouse.schemas import FEEDS


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def exact(data_dir: str, sql: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(data_dir, with_common_views(sql)).to_pylist()
    ]


def test_approx_column_cardinality_is_within_tolerance(spark, data):
    actual = {
        row[:2]: row[2:] for row in approx_column_cardinality(spark, data).collect()
    }
    assert len(actual) == 32
    for feed in FEEDS:
        (counts,) = exact(
            data,
            f"SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {feed.name}",
        )
        for column, (non_null_count, distinct_count) in zip(
            feed.names, counts, strict=True
        ):
            assert actual[feed.name, column] == (
                non_null_count,
                pytest.approx(distinct_count, rel=0.05),
            )


def test_approx_distinct_orders_at_every_rollup_level(spark, data):
    expected = exact(
        data,
        """SELECT 3 - bit_count(grouping(dept_id, fiscal_year, fiscal_week)),
            dept_id, fiscal_year, fiscal_week, count(*), count(DISTINCT order_id)
        FROM trans WHERE order_id <> '' AND cal_date IS NOT NULL
        GROUP BY ROLLUP (dept_id, fiscal_year, fiscal_week)""",
    )
    actual = analytics.approx_distinct_orders(spark, data).collect()
    assert {row[:5]: row[5] for row in actual} == {
        row[:5]: pytest.approx(row[5], rel=0.05, abs=2) for row in expected
    }


def test_approx_quantiles_are_input_values_within_rank_error(spark, data):
    sql = "SELECT cat_id, list(dollars) FROM trans WHERE type = 'sale' AND dollars IS NOT NULL"
    values_by_category = dict(exact(data, sql + " GROUP BY cat_id"))
    actual = analytics.approx_line_value_quantiles(spark, data).collect()
    assert {row.cat_id: row.lines for row in actual} == {
        cat_id: len(v) for cat_id, v in values_by_category.items()
    }
    for row in actual:
        values, n = [
            float(value) for value in values_by_category[row.cat_id]
        ], row.lines
        assert row.p50 <= row.p90 <= row.p99
        for estimate, quantile in zip(row[2:], (0.5, 0.9, 0.99)):
            assert estimate in values
            assert sum(v < estimate for v in values) <= (quantile + 0.005) * n + 1
            assert sum(v <= estimate for v in values) >= (quantile - 0.005) * n - 1


def test_finds_all_heavy_hitters_and_excludes_infrequent_skus(spark, data):
    count_rows = exact(
        data,
        """SELECT pos_site_id, sku_id, count(*), sum(count(*)) OVER (PARTITION BY pos_site_id)::INT
        FROM fact_trans WHERE sku_id <> '' GROUP BY pos_site_id, sku_id""",
    )
    exact_counts = {row[:2]: row[2:] for row in count_rows}
    actual = {
        row[:2]: row for row in analytics.approx_heavy_skus(spark, data).collect()
    }
    assert {
        key
        for key, (line_count, site_total) in exact_counts.items()
        if line_count >= site_total * 0.01
    } <= set(actual)
    for key, row in actual.items():
        line_count, site_total = exact_counts[key]
        assert row.site_lines == site_total and line_count >= site_total * 0.005
        assert abs(row.approx_lines - line_count) <= site_total * 0.005
