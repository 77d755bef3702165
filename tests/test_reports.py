"""Test reports on small inputs against hand-computed results for ties, nulls and boundaries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

import pytest

from tests.support import (
    FIRST_DAY,
    as_text,
    cost,
    day,
    make_file_lines,
    header,
    make_price_plan_entry,
    product,
    make_return,
    collect_sorted_rows,
    sale,
    write_extract,
)
from tillhouse.registry import discover_queries
from tillhouse.schemas import COSTS, PRODUCTS, TRANS


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Run a named query on the given tables. Rows are sorted and doubles rounded to nine places."""

    def run_query(name: str, **tables: list[dict]) -> list[tuple]:
        rows = collect_sorted_rows(
            discover_queries()[name](spark, write_extract(tmp_path, **tables))
        )
        return [
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    return run_query


def date_at_offset(day_offset: int) -> date:
    return FIRST_DAY + timedelta(day_offset)


def make_sale_with_amount(dollars: object, day_offset: int = 0, **overrides) -> dict:
    return sale(sales_dollars=str(dollars), fscldt_id=day(day_offset), **overrides)


def test_rollup_distinguishes_subtotals_from_unknown_products(run):
    products = [
        product("a", subcat_id="z"),
        product("a", cat_id="c2", subcat_id=None),
        product(""),
    ]
    sales = [
        make_sale_with_amount(10),
        make_sale_with_amount(10),
        make_sale_with_amount("junk", sku_id=""),
    ]
    assert run("hierarchy_sales_rollup", fact_trans=sales, hier_prod=products) == [
        (0, None, None, None, 3, 3, 20, 0),
        (1, None, None, None, 1, 1, None, 0),
        (1, "d1", None, None, 2, 2, 20, 0),
        (2, None, None, None, 1, 1, None, 0),
        (2, "d1", "c2", None, 2, 2, 20, 0),
        (3, None, None, None, 1, 1, None, 0),
        (3, "d1", "c2", None, 2, 2, 20, 0),
    ]


def test_reclassification_uses_only_latest_line_per_product(run):
    earlier = [product("a", cat_id="c9"), product("d", cat_id="c9")]
    later = [
        product("a", cat_id="c2"),
        product("b", cat_id="c2"),
        product("c", cat_id=""),
    ]
    lines = make_file_lines("z", [header(PRODUCTS), *earlier], 1)
    lines += make_file_lines(
        "y", [header(PRODUCTS), *later, product("d"), product("new")], 2
    )
    tables = {"hier_prod": list(map(product, "abcd")), "hier_file_lines": lines}
    assert run(
        "reclassification_impact",
        fact_trans=[make_sale_with_amount(4), make_sale_with_amount(-1)],
        **tables,
    ) == [
        ("c1", None, 1, 0, 0),
        ("c1", "c2", 2, 2, 3),
    ]


def test_yoy_growth_requires_positive_sales_in_previous_year(run):
    sales = [
        make_sale_with_amount(10),
        make_sale_with_amount(-5, 364),
        make_sale_with_amount(8, 728),
    ]
    sales += [
        make_sale_with_amount(1, pos_site_id=None),
        make_sale_with_amount("x", 728, pos_site_id=None),
    ]
    assert run("site_year_over_year", fact_trans=sales) == [
        (None, 2023, 1, 1, None, None),
        (None, 2025, 1, None, None, None),
        ("WEB", 2023, 1, 10, None, None),
        ("WEB", 2024, 1, -5, 10, -1.5),
        ("WEB", 2025, 1, 8, -5, None),
    ]


def test_trailing_window_spans_year_boundary_while_running_total_resets(run):
    sales = [
        make_sale_with_amount(1, 350),
        make_sale_with_amount(2, 363),
        make_sale_with_amount(4, 378),
    ]
    assert run("category_running_sales", fact_trans=sales) == [
        (None, 2023, date_at_offset(350), 1, 1, 1),
        (None, 2023, date_at_offset(357), 2, 3, 3),
        (None, 2024, date_at_offset(364), 0, 3, 0),
        (None, 2024, date_at_offset(371), 0, 3, 0),
        (None, 2024, date_at_offset(378), 4, 6, 4),
    ]


def test_price_state_mix_computes_share_of_period_sales(run):
    promo_sale = make_sale_with_amount(
        30, price_substate_id="PRM", discount_dollars=10.0
    )
    sales = [
        make_sale_with_amount(10),
        promo_sale,
        make_return("r", "o1"),
        make_sale_with_amount(0, 28, price_substate_id=None),
    ]
    assert run("price_state_mix", fact_trans=sales, hier_prod=[product()]) == [
        ("d1", 2023, 1, "PRM", 30, 10, 0.25, 0.75),
        ("d1", 2023, 1, "REG", 10, 0, 0, 0.25),
        ("d1", 2023, 2, None, 0, 0, None, None),
    ]


def test_seven_day_posting_lag_counts_as_within_week(run):
    sales = [
        make_sale_with_amount(1, n, dt="2023-01-30 23:59:59") for n in (0, 1, 2, 8, 9)
    ]
    sales += [sale(dt="2023-02-30 10:00:00"), sale(fscldt_id="0")]
    assert run("posting_lag", fact_trans=sales) == [
        ("WEB", "early", 1, -1),
        ("WEB", "later", 1, 8),
        ("WEB", "same_day", 1, 0),
        ("WEB", "unknown", 2, None),
        ("WEB", "within_week", 2, 7),
    ]


def test_top_skus_break_ties_by_smallest_sku_id(run):
    sales = [make_sale_with_amount(5, sku_id=sku) for sku in "Zabcdefghi"]
    sales += [
        make_sale_with_amount(9, sku_id="k"),
        make_sale_with_amount("x", sku_id="j"),
        make_sale_with_amount(99, sku_id="unknown"),
    ]
    products = list(map(product, "Zabcdefghijk"))
    ranked = run("top_skus_per_category", fact_trans=sales, hier_prod=products)
    assert [row[2:4] for row in ranked] == list(enumerate("kZabcdefgh", start=1))


def test_abc_class_uses_cumulative_share_of_preceding_ranks(run):
    dollars = {"a": 80, "b": 10, "c": 5, "d": 5, "zero": 0, "": 70}
    assert run(
        "sku_abc_classes",
        fact_trans=[make_sale_with_amount(d, sku_id=s) for s, d in dollars.items()],
    ) == [
        ("a", 80, 1, 0.8, "A"),
        ("b", 10, 2, 0.9, "B"),
        ("c", 5, 3, 0.95, "B"),
        ("d", 5, 4, 1, "C"),
    ]


def test_product_is_dormant_after_91_days_without_sales(run):
    sales = [
        make_sale_with_amount(1, 0),
        make_sale_with_amount(1, 1, sku_id="b"),
        make_sale_with_amount(1, 91, sku_id="unknown"),
    ]
    sales.append(make_return("r", "o1", sku_id="c", fscldt_id=day(200)))
    products = [
        *map(product, "abd"),
        product("c", issvc=None),
        product("d", isnfs=1),
        product(""),
    ]
    result = run("dormant_products", fact_trans=sales, hier_prod=products)
    assert result == [("a", date_at_offset(0), 91), ("c", None, None)]


def test_price_at_exactly_three_times_or_one_third_of_median_is_not_outlier(run):
    prices = ["1.99", "2", "5", "7", "18", "18.01", "0"]
    sales = [make_sale_with_amount(price, line_id=n) for n, price in enumerate(prices)]
    result = run("unit_price_outliers", fact_trans=sales)
    assert result == [("o1", 0, "a", 1.99, 6), ("o1", 5, "a", 18.01, 6)]


def test_return_matches_earliest_original_transaction(run):
    originals = [
        make_sale_with_amount(1, 5),
        make_sale_with_amount(1, 3, sku_id="b", type="exchange"),
    ]
    returns = [
        make_return("r1", "o1", "001"),
        make_return("r2", "o1", sku_id=None, fscldt_id="?"),
    ]
    returns += [make_return("r3", "r1"), make_return("r4", "o1", "1.0")]
    result = run("returns_to_originals", fact_trans=originals + returns)
    assert [(row[0], *row[5:]) for row in result] == [
        ("r1", "matched", date_at_offset(3), -3),
        ("r2", "other_sku", date_at_offset(3), None),
        ("r3", "not_found", None, None),
        ("r4", "no_reference", None, None),
    ]


def test_returns_are_counted_regardless_of_sign(run):
    unsigned_return = make_return("r2", "", sales_units="2", sales_dollars="5")
    rows = [sale(), sale(type="exchange"), sale(type="SALE")]
    rows += [make_return("r1", "o1"), unsigned_return, make_return("r3", "", sku_id="")]
    result = run("style_return_rates", fact_trans=rows, hier_prod=[product()])
    assert result == [(None, 0, 1, 10, None), ("s1", 2, 3, 15, 1.5)]


def test_return_chains_resolve_to_root_purchase_or_flag_cycle(run):
    edges = [
        ("b", "a"),
        ("c", "b"),
        ("c", "x"),
        ("d", "missing"),
        ("x", "x"),
        ("y", "x"),
    ]
    assert run(
        "return_chain_roots",
        fact_trans=[sale("a"), *(make_return(*edge) for edge in edges)],
    ) == [
        ("b", 1, "a", 1, 1, False),
        ("c", 1, "a", 1, 2, False),
        ("x", 1, None, None, None, True),
        ("y", 1, None, None, None, True),
    ]


def test_basket_median_averages_two_middle_values(run):
    first_order = [
        make_sale_with_amount(1),
        make_sale_with_amount(1),
        make_sale_with_amount(2, sku_id="b"),
        make_sale_with_amount(2, sku_id=""),
    ]
    other_orders = [
        make_sale_with_amount(d, order_id=o)
        for o, d in [("o2", "x"), ("o3", 3), ("o4", 31), ("", 99)]
    ]
    result = run("site_basket_metrics", fact_trans=first_order + other_orders)
    assert result == [("WEB", 4, 1.75, 1.25, 10, 4.5)]


def baskets(*basket_skus: str) -> dict[str, list[dict]]:
    sales = [
        sale(f"o{n}", sku_id=sku) for n, skus in enumerate(basket_skus) for sku in skus
    ]
    return {
        "fact_trans": sales,
        "hier_prod": [product(s, styl_id=s, subcat_id=s) for s in "abc"],
    }


def test_style_pair_requires_min_support_of_five_baskets(run):
    tables = baskets(*4 * ["abc"], "aabb", *3 * ["a"], *2 * ["c"], "?")
    assert run("style_pair_affinity", **tables) == [("a", "b", 5, 8, 5, 1.25)]


def test_frequent_itemset_requires_min_support_of_ten_baskets(run):
    assert run(
        "frequent_subcategory_sets", **baskets(*9 * ["abc"], "bba", *6 * ["a"], "?")
    ) == [
        ("a", 1, 16, 1),
        ("a|b", 2, 10, 0.625),
        ("b", 1, 10, 0.625),
    ]


def test_price_audit_uses_latest_plan_entry_for_transaction_week(run):
    sales = [
        make_sale_with_amount("10.02", 50),
        make_sale_with_amount("10.0201"),
        make_sale_with_amount("19.9699", sales_units="2"),
        make_sale_with_amount("x"),
    ]
    sales += [
        make_sale_with_amount(1, price_substate_id="STF"),
        make_sale_with_amount(10, price_substate_id=None),
    ]
    sales += [sale(dt="2023-01-29"), sale(sku_id="")]
    plan = [
        make_price_plan_entry(2**40),
        make_price_plan_entry(1, "99"),
        make_price_plan_entry(7, week_start=None),
        make_price_plan_entry(8, styl_id=""),
    ]
    result = run(
        "price_plan_audit", fact_trans=sales, hier_prod=[product()], promo_calendar=plan
    )
    assert result == [
        ("WEB", None, "unplanned", 1, None),
        ("WEB", date_at_offset(0), "ok", 1, 0.02),
        ("WEB", date_at_offset(0), "overcharged", 1, 0.0201),
        ("WEB", date_at_offset(0), "staff", 1, -9),
        ("WEB", date_at_offset(0), "undercharged", 1, -0.0301),
        ("WEB", date_at_offset(0), "unplanned", 1, None),
        ("WEB", date_at_offset(0), "unreadable", 1, None),
        ("WEB", date_at_offset(0), "wrong_state", 1, 0),
    ]


def test_price_volume_mix_reconciles_prior_year_to_current_year_sales(run):
    prior_year = [
        make_sale_with_amount(10),
        make_sale_with_amount(6, sku_id="b", sales_units="3"),
        make_sale_with_amount(7, sku_id="c"),
    ]
    current_year = [
        make_sale_with_amount(66, 364, sales_units="6"),
        make_sale_with_amount(2, 364, sku_id="b", sales_units="2"),
    ]
    edge_cases = [
        make_sale_with_amount(5, 364, sku_id="d"),
        make_sale_with_amount(9, 364, sku_id="unknown"),
        make_sale_with_amount(1, 400),
        make_sale_with_amount(-4),
    ]
    tables = {
        "fact_trans": prior_year + current_year + edge_cases,
        "hier_prod": list(map(product, "abcd")),
    }
    assert run("price_volume_mix", **tables) == [
        (None, 2024, 1, 0, 0, 0, 0, 0, 9),
        ("c1", 2024, 1, 23, 16, 32, 64, 68, 73),
    ]


def test_fiscal_week_sales_counts_distinct_days_and_keeps_undated_rows(run):
    sales = [
        make_sale_with_amount(1),
        make_sale_with_amount(1),
        make_sale_with_amount(1, 6),
        make_sale_with_amount("x", 7),
        sale(fscldt_id="?"),
    ]
    weeks = run("fiscal_week_sales", fact_trans=sales)
    assert [(row[2], *row[5:]) for row in weeks] == [
        (None, 1, 10, 0, 0),
        (date_at_offset(0), 3, 3, 0, 2),
        (date_at_offset(7), 1, None, 0, 1),
    ]


def test_header_check_classifies_each_header_variant(run):
    valid_header = header(COSTS)
    headers = [
        valid_header,
        "\ufeff " + valid_header.upper(),
        "|".join(reversed(COSTS.names)),
        valid_header + "|",
    ]
    lines = [
        line
        for n, text in enumerate(headers)
        for line in make_file_lines(f"f{n}", [text, "", " "])
    ]
    result = run(
        "file_header_check",
        avgs_file_lines=lines + make_file_lines("f4", [valid_header, ""])[1:],
    )
    expected = [
        ("exact", 1),
        ("cosmetic", 1),
        ("reordered", 1),
        ("unknown", 1),
        ("unknown", 0),
    ]
    assert [row[2:] for row in result] == expected


def test_type_violations_report_each_invalid_field_of_well_formed_lines(run):
    valid_row = sale(
        line_id=" -2147483648 ", sales_units="", sales_dollars="99999999999999.99994"
    )
    invalid_row = sale(line_id=2**31, sales_units=" ", discount_dollars="NaN")
    lines = make_file_lines(
        "f", [invalid_row, valid_row, invalid_row, as_text(invalid_row) + "|"]
    )
    assert [
        row[2:] for row in run("type_violations_files", trans_file_lines=lines)
    ] == [
        (3, "discount_dollars", "NaN"),
        (3, "line_id", "2147483648"),
        (3, "sales_units", " "),
    ]


def test_costs_with_equal_parsed_values_count_as_one_version(run):
    consistent = [cost(landed="1.50"), cost(landed=" 1.5"), cost("single")]
    conflicting = [
        cost(None, landed="x"),
        cost(None, landed=""),
        cost(None, landed="2"),
        cost(""),
    ]
    result = run("cost_key_conflicts", fact_avgs=consistent + conflicting)
    assert result == [(day(0), None, 3, 2, 2, 2), (day(0), "a", 2, 1, 1.5, 1.5)]


def test_null_label_or_parent_counts_as_conflicting_value(run):
    products = [product(), product(), product(styl_label=None, dept_id=None)]
    result = run("hierarchy_conflicts", hier_prod=products)
    assert result == [
        ("category_tbl", "c1", 2, 1, 2, 3),
        ("style_tbl", "s1", 2, 2, 1, 3),
    ]


def test_incoming_lines_are_classified_as_new_duplicate_or_correction(run):
    existing = [sale("o1", original_order_id=None), sale("o2")]
    incoming = [
        sale("o1"),
        make_sale_with_amount(3, order_id="o2"),
        sale("o3"),
        sale(""),
    ]
    lines = make_file_lines("f", [header(TRANS), *incoming])
    result = run("delivery_changes", fact_trans=existing, trans_file_lines=lines)
    assert result == [("fact_trans", "f", 1, 1, 1)]


def test_calendar_orphans_infer_date_from_key_digits(run):
    sales = [
        sale(fscldt_id=text)
        for text in ("2023-01-29", "2023-01-29", "20230230", day(0))
    ]
    assert run("calendar_orphans", fact_trans=sales, fact_avgs=[cost(on=None)]) == [
        ("fact_avgs", None, 1, None),
        ("fact_trans", "2023-01-29", 2, date_at_offset(0)),
        ("fact_trans", "20230230", 1, None),
    ]


def test_sign_violation_overstates_sales_by_twice_the_amount(run):
    rows = [
        make_sale_with_amount(-3),
        make_sale_with_amount(0),
        make_return("r1", "", sales_dollars="10"),
        make_return("r3", ""),
    ]
    rows += [
        make_return("r2", "", sales_units="1"),
        make_sale_with_amount(-3, type="void"),
    ]
    assert run("sign_violations", fact_trans=rows) == [
        ("o1", 1, "sale", 1, -3, -6),
        ("r1", 1, "return", -1, 10, 20),
        ("r2", 1, "return", 1, -10, 0),
    ]


def test_code_variants_map_to_most_frequent_spelling(run):
    sales = [sale(pos_site_id=site) for site in ("WEB", "WEB", " web", "", " ", None)]
    assert run("code_variants", fact_trans=sales) == [
        ("pos_site_id", " web", 1, "WEB", 2)
    ]
