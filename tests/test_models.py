"""Model tests: holdout accuracy, recovery of synthetic effects, and absence of target leakage."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    cost,
    day,
    make_file_lines,
    header,
    product,
    make_return,
    collect_sorted_rows,
    run_sql,
    sale,
    write_extract,
)
from tillhouse.definitions import with_common_views
from tillhouse.models import queries, return_risk, seasons
from tillhouse.models.promotions import estimate_promotion_effects
from tillhouse.schemas import PRODUCTS
from tillhouse.sources.extract import Extract
from tillhouse.staging.dimensions import with_calendar, with_product_levels

# Reference SQL for the output columns that don't depend on the fitted model.
DETERMINISTIC_SQL = {
    "category_demand_forecast": """
        WITH sales AS (SELECT * FROM trans WHERE type = 'sale' AND cal_date IS NOT NULL),
        weeks AS (SELECT max(week_start) - 49 AS origin, unnest(range(8))::INT AS n FROM sales)
        SELECT cat_id, origin + 7 * n AS week_start,
            coalesce(sum(units) FILTER (s.week_start = origin + 7 * n), 0)::DOUBLE AS actual_units,
            coalesce(sum(units) FILTER (origin - s.week_start BETWEEN 1 AND 56), 0) / 8
                AS baseline_units
        FROM sales s, weeks WHERE cat_id IS NOT NULL
        GROUP BY cat_id, origin, n HAVING min(s.week_start) < origin""",
    "return_propensity": """
        SELECT order_id, line_id, EXISTS (
            SELECT 1 FROM trans r
            WHERE r.type = 'return' AND r.target_order = s.order_id AND r.target_line = s.line_id
        ) AS returned
        FROM trans s
        WHERE type = 'sale' AND cal_date IS NOT NULL AND order_id <> '' AND line_id IS NOT NULL
        GROUP BY order_id, line_id QUALIFY min(fiscal_year) = max(min(fiscal_year)) OVER ()""",
    "sku_season_clusters": """
        SELECT sku_id, count(*) AS lines FROM trans
        WHERE type = 'sale' AND cal_date IS NOT NULL AND sku_id <> ''
        GROUP BY sku_id HAVING lines >= 20""",
    "subcategory_suggestions": """
        SELECT sku_id, sku_label, subcat_id AS given_subcat_id
        FROM good_products ANTI JOIN hier_prod USING (sku_id) WHERE sku_id <> ''
        QUALIFY rank() OVER (PARTITION BY sku_id ORDER BY arrived_at, file_name, line_no) = 1""",
}


@pytest.mark.parametrize("name", DETERMINISTIC_SQL)
@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_model_output_rows_match_reference_sql(request, spark, name, data):
    data_dir = request.getfixturevalue(data)
    result = getattr(queries, name)(spark, data_dir).toArrow()
    *deterministic_cols, prediction_col = result.column_names
    assert_tables_equal(
        result.select(deterministic_cols),
        run_sql(data_dir, with_common_views(DETERMINISTIC_SQL[name])),
    )
    assert not result[prediction_col].to_pandas().isna().any()


def test_forecast_outperforms_trailing_mean_baseline(spark, large_data):
    forecast_pdf = queries.category_demand_forecast(spark, large_data).toPandas()
    abs_error = (
        forecast_pdf[["forecast_units", "baseline_units"]]
        .sub(forecast_pdf.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert abs_error.forecast_units < 0.7 * abs_error.baseline_units
    assert forecast_pdf.forecast_units.between(0, math.inf, inclusive="left").all()


def test_forecast_captures_seasonality_without_holdout_leakage(spark, tmp_path):
    def run_forecast(holdout_units: int) -> list[float]:
        units = 44 * [100] + 4 * [300] + 4 * [100] + 44 * [200] + 8 * [holdout_units]
        units[40] = units[50] = 5000
        sales = [
            sale(fscldt_id=day(7 * week), sales_units=str(n))
            for week, n in enumerate(units)
        ]
        folder = tmp_path / str(holdout_units)
        data_dir = write_extract(folder, fact_trans=sales, hier_prod=[product()])
        return [
            row[-1]
            for row in collect_sorted_rows(
                queries.category_demand_forecast(spark, data_dir)
            )
        ]

    expected = run_forecast(1)
    assert expected[:4] == pytest.approx(4 * [600]) and max(expected) <= 600
    assert run_forecast(9999) == expected


def test_recovers_known_price_elasticity(spark, tmp_path):
    sales = [
        sale(
            sku_id=sku,
            fscldt_id=day(7 * week),
            sales_units=str(units),
            sales_dollars=str(units * price),
        )
        for sku, base_price in (("a", 1), ("b", 50))
        for week, (price, units) in enumerate(
            [(base_price, 16), (2 * base_price, 4), (4 * base_price, 1)]
        )
    ]
    products = [product("a"), product("b"), product("c", cat_id="c2")]
    data_dir = write_extract(
        tmp_path, fact_trans=[*sales, sale(sku_id="c")], hier_prod=products
    )
    assert collect_sorted_rows(queries.price_elasticity(spark, data_dir)) == [
        ("c1", 6, 2, pytest.approx(-2)),
        ("c2", 1, 1, None),
    ]


def test_return_scores_meet_auc_and_calibration_targets_on_holdout_year(
    spark, large_data
):
    scores_pdf = queries.return_propensity(spark, large_data).toPandas()
    num_positive = scores_pdf.returned.sum()
    num_negative = (~scores_pdf.returned).sum()
    rank_sum = scores_pdf.score.rank()[scores_pdf.returned].sum()
    auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert auc > 0.72
    assert scores_pdf.score.between(0, 1).all()
    assert scores_pdf.score.sum() == pytest.approx(num_positive, rel=0.15)


@pytest.mark.parametrize("earlier_returns", [0, 1, 2])
def test_return_scores_have_no_target_leakage(spark, tmp_path, earlier_returns):
    training_rows = [
        sale("o0"),
        sale("o1"),
        *(make_return(f"r{n}", f"o{n}") for n in range(earlier_returns)),
    ]
    holdout_rows = [
        sale("new", fscldt_id=day(400)),
        sale("odd", fscldt_id=day(400), sku_id=None),
    ]

    def compute_scores(name: str, *extra_rows: dict) -> list[float]:
        rows = [*training_rows, *holdout_rows, *extra_rows]
        data_dir = write_extract(
            tmp_path / name, fact_trans=rows, hier_prod=[product()]
        )
        return [
            row[-1]
            for row in collect_sorted_rows(queries.return_propensity(spark, data_dir))
        ]

    expected = compute_scores("kept")
    assert len(expected) == 2 and all(0 <= score <= 1 for score in expected)
    assert compute_scores("returned", make_return("r9", "new")) == pytest.approx(
        expected
    )


def test_style_corrections_converge(spark):
    stats_by_style = {
        "usual": [(90, 9, 0.1), (10, 5, 0.3)],
        "always back": [(10**6, 10**6, 0.001)],
    }
    rows = [
        (style, *stats) for style in stats_by_style for stats in stats_by_style[style]
    ]
    history_df = spark.createDataFrame(rows, ["styl_id", "sold", "came_back", "chance"])
    for style, logit_offset in return_risk.fit_style_corrections(history_df).collect():
        sold, returned, prior = np.array(stats_by_style[style]).T
        probability = 1 / (1 + (1 / prior - 1) * np.exp(-logit_offset))
        gradient = (
            returned - sold * probability
        ).sum() - return_risk.STYLE_SHRINKAGE * logit_offset
        assert abs(gradient) < 1e-6


def test_scoring_works_in_session_with_observed_metrics(spark, tmp_path):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    sales = [
        sale("o0"),
        sale("o1"),
        make_return("r0", "o0"),
        sale("new", fscldt_id=day(400)),
    ]
    data_dir = write_extract(tmp_path, fact_trans=sales)
    assert len(collect_sorted_rows(queries.return_propensity(session, data_dir))) == 1


@pytest.mark.parametrize("data", ["small_data", "large_data"])
def test_season_clusters_are_compact_and_converged(request, spark, data):
    extract = Extract(spark, request.getfixturevalue(data))
    profiles_df = seasons.build_season_profiles(extract.trans, extract.calendar)
    clusters_df = queries.sku_season_clusters(spark, extract.folder.path)
    skus_pdf = clusters_df.join(profiles_df, "sku_id").toPandas()
    points = np.stack(skus_pdf.profile)
    cluster_ids, assignments = np.unique(skus_pdf.cluster_id, return_inverse=True)
    centroids = np.stack(
        [points[assignments == n].mean(axis=0) for n in range(len(cluster_ids))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert set(cluster_ids) <= set(range(8)) and np.allclose(points.sum(axis=1), 1)
    assert (
        distances.argmin(axis=1) == assignments
    ).all(), "a further pass would move a product"
    assert ((points - centroids[assignments]) ** 2).sum() <= 0.7 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_fewer_products_than_clusters(spark, tmp_path):
    data_dir = write_extract(
        tmp_path, fact_trans=20 * [sale(sku_id="a")] + 19 * [sale(sku_id="b")]
    )
    assert collect_sorted_rows(queries.sku_season_clusters(spark, data_dir)) == [
        ("a", 20, 0)
    ]


def test_most_suggestions_match_given_subcategory(spark, large_data):
    suggestions_pdf = queries.subcategory_suggestions(spark, large_data).toPandas()
    labeled_pdf = suggestions_pdf[suggestions_pdf.given_subcat_id != ""]
    assert (
        labeled_pdf.given_subcat_id == labeled_pdf.suggested_subcat_id
    ).mean() > 0.75
    assert (
        suggestions_pdf.groupby("sku_label").suggested_subcat_id.nunique().eq(1).all()
    )


def test_brand_with_many_sizes_does_not_outweigh_product_type(spark, tmp_path):
    known_products = [
        product(f"a{n}", sku_label=f"Acme Clog, size {n}") for n in range(30, 50)
    ]
    known_products += [
        product(s, sku_label=f"{s} Mug", styl_id=s, subcat_id="mugs")
        for s in ("Bo", "Cy")
    ]
    labels = ["ACME mug", "clog", "?!", ""]
    new_products = [product(f"n{n}", sku_label=text) for n, text in enumerate(labels)]
    lines = make_file_lines("f", [header(PRODUCTS), *new_products])
    data_dir = write_extract(tmp_path, hier_prod=known_products, hier_file_lines=lines)
    suggested = [
        row[-1]
        for row in collect_sorted_rows(queries.subcategory_suggestions(spark, data_dir))
    ]
    assert suggested == ["mugs", "sub1", "mugs", "mugs"]


def test_promotion_lift_controls_for_seasonality(spark, tmp_path):
    def make_weekly_sales(sku: str, week: int) -> list[dict]:
        line_count = 150 if week in (4, 5) else 50
        regular_sale = sale(sku_id=sku, fscldt_id=day(7 * week))
        if sku == "a" and week in (4, 5, 8):
            return (
                2
                * line_count
                * [regular_sale | {"price_substate_id": "PRM", "sales_dollars": "8"}]
            )
        return line_count * [regular_sale]

    data_dir = write_extract(
        tmp_path,
        fact_trans=[
            row
            for sku in "abcd"
            for n in range(12)
            for row in make_weekly_sales(sku, n)
        ],
        fact_avgs=[cost("a", landed="5")],
        hier_prod=[product(sku, styl_id=sku) for sku in "abcd"],
    )
    measures = ("weeks", "price_cut", "units", "baseline_units", "lift")
    assert collect_sorted_rows(
        queries.promotion_lift(spark, data_dir), *measures, "margin", "baseline_margin"
    ) == [
        pytest.approx((1, 0.2, 100, 50, 1, 300, 250), rel=0.07),
        pytest.approx((2, 0.2, 600, 300, 1, 1800, 1500), rel=0.07),
    ]


def test_week_without_sales_does_not_split_promotion(spark, tmp_path):
    states = ["REG", "REG", "PRM", None, "PRM", None, "REG", "MKD"]
    weeks = [(day(7 * week), state) for week, state in enumerate(states) if state]
    sales = [
        sale(fscldt_id=date_id, price_substate_id=state) for date_id, state in weeks
    ]
    unmatched_sale = sale(sku_id="unknown", price_substate_id="PRM", sales_units="3")
    data_dir = write_extract(
        tmp_path, fact_trans=[*sales, unmatched_sale], hier_prod=[product()]
    )
    events = collect_sorted_rows(
        queries.promotion_lift(spark, data_dir), "price_substate_id", "weeks", "units"
    )
    assert events == [(None, None, 3), ("MKD", 1, 1), ("PRM", 3, 2)]


def test_promotion_baselines_converge_at_default_tolerance(spark, small_data):
    extract = Extract(spark, small_data)
    inputs = extract.trans, extract.costs, extract.products, extract.calendar
    default_rows, strict_rows = (
        collect_sorted_rows(
            events_df.dropna(subset="baseline_units"),
            "styl_id",
            "first_week",
            "baseline_units",
        )
        for events_df in (
            estimate_promotion_effects(*inputs),
            estimate_promotion_effects(*inputs, tolerance=1e-5),
        )
    )
    assert [row[-1] for row in default_rows] == pytest.approx(
        [row[-1] for row in strict_rows], rel=0.005
    )


def test_placebo_promotions_show_far_less_lift_than_real_ones(spark, large_data):
    extract = Extract(spark, large_data)

    def compute_overall_lift(trans_df) -> float:
        events_df = estimate_promotion_effects(
            trans_df, extract.costs, extract.products, extract.calendar
        )
        promotions_df = events_df.where(F.col("price_substate_id") == "PRM")
        return promotions_df.selectExpr(
            "sum(extra_units) / sum(baseline_units)"
        ).first()[0]

    # Relabel one in ten of each style's weeks as a promotion, leaving its sales unchanged.
    regular_df = extract.trans.where("price_substate_id = 'REG'")
    with_week_df = with_calendar(regular_df, extract.calendar, "week_start")
    with_style_df = with_product_levels(with_week_df, extract.products, "styl_id")
    label = F.when(F.pmod(F.hash("styl_id", "week_start"), 10) == 0, "PRM").otherwise(
        "REG"
    )
    placebo_df = with_style_df.withColumn("price_substate_id", label)
    real_lift = compute_overall_lift(extract.trans)
    placebo_lift = compute_overall_lift(placebo_df.select(extract.trans.columns))
    assert abs(placebo_lift) < real_lift / 3


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_promotion_lift_handles_dirty_and_empty_data(request, spark, data):
    events_pdf = queries.promotion_lift(spark, request.getfixturevalue(data)).toPandas()
    assert not events_pdf.duplicated(["styl_id", "first_week"]).any()
    assert (events_pdf.units > 0).all() and (
        events_pdf.baseline_units.dropna() > 0
    ).all()
