"""Test the warehouse tables written by the staging jobs."""

from __future__ import annotations

import pytest

from tests.support import (
    cost,
    populate_feed_table,
    create_file_lines_df,
    product,
    collect_sorted_rows,
    sale,
    stopping_before_commit,
)
from tillhouse.schemas import COSTS, PRODUCTS, TRANS
from tillhouse.staging import facts, hierarchy, products
from tillhouse.staging.hierarchy import (
    ALL_LEVELS,
    PRODUCT,
    STYLE,
    LevelRowMode,
    stage_levels,
)
from tillhouse.staging.integrity import check_foreign_keys


def test_level_tables_keep_source_column_names(spark, warehouse):
    populate_feed_table(warehouse, PRODUCTS, [product()])
    stage_levels(warehouse)
    level_dfs = {
        level.name: spark.table(f"{warehouse.schema_prefix}stages.{level.name}")
        for level in ALL_LEVELS
    }
    assert {
        name: " ".join(df.dropna().first().asDict()) for name, df in level_dfs.items()
    } == {
        "product_tbl": "sku_id sku_label stylclr_id styl_id subcat_id issvc isasmbly isnfs",
        "style_tbl": "styl_id styl_label",
        "styleclr_tbl": "stylclr_id stylclr_label",
        "subcategory_tbl": "subcat_id subcat_label cat_id",
        "category_tbl": "cat_id cat_label dept_id",
        "dept_tbl": "dept_id dept_label",
    }


def test_each_row_mode_overwrites_existing_rows(warehouse):
    populate_feed_table(
        warehouse,
        PRODUCTS,
        [product("a"), product("b"), product("c", styl_label="Mule")],
    )
    for mode, labels in [
        (LevelRowMode.PER_PRODUCT, ["Clog", "Clog", "Mule"]),
        (LevelRowMode.DISTINCT, ["Clog", "Mule"]),
        (LevelRowMode.MAJORITY, ["Clog"]),
    ]:
        stage_levels(warehouse, mode)
        assert collect_sorted_rows(warehouse.table(STYLE.table).read()) == [
            ("s1", label) for label in labels
        ]
        assert warehouse.table(PRODUCT.table).read().count() == 3


def test_failed_table_does_not_block_other_tables(warehouse):
    populate_feed_table(warehouse, PRODUCTS, [product()])
    with stopping_before_commit(STYLE.table):
        outcomes = stage_levels(warehouse)
    assert [name for name, error in outcomes.items() if error] == ["style_tbl"]
    assert all(
        warehouse.table(level.table).has_rows() == (level is not STYLE)
        for level in ALL_LEVELS
    )
    with pytest.raises(hierarchy.StagingError, match="style_tbl"):
        hierarchy.raise_on_staging_failure(outcomes)


@pytest.mark.parametrize("form", [LevelRowMode.DISTINCT, LevelRowMode.PER_PRODUCT])
def test_consistent_hierarchy_round_trips_through_normalization(warehouse, form):
    unclassified = product(
        None, subcat_id=None, subcat_label="?", cat_id="", cat_label=None
    )
    populate_feed_table(
        warehouse,
        PRODUCTS,
        [product("a"), product("a"), product("b", styl_id="s2"), unclassified],
    )
    denormalized_df = warehouse.table(PRODUCTS.table).read()
    stage_levels(warehouse, form)
    assert hierarchy.find_conflicts(denormalized_df).isEmpty()
    assert collect_sorted_rows(
        hierarchy.rebuild_hierarchy(warehouse)
    ) == collect_sorted_rows(denormalized_df)


def test_rejected_transactions_are_staged_once_their_product_is_known(warehouse):
    populate_feed_table(
        warehouse, TRANS, [sale("o1", sku_id="a"), sale("o2", sku_id="b")]
    )
    for known_skus, staged_count, rejected_count in [
        ("", 0, 2),
        ("aa", 1, 1),
        ("ab", 2, 0),
    ]:
        populate_feed_table(
            warehouse, PRODUCTS, [product(sku_id) for sku_id in known_skus]
        )
        facts.stage_transactions(warehouse)
        assert warehouse.table(facts.STAGED_TRANS).read().count() == staged_count
        assert warehouse.table(facts.TRANS_REJECTS).read().count() == rejected_count


def test_rejected_costs_preserve_raw_values(warehouse):
    populate_feed_table(warehouse, PRODUCTS, [product("a")])
    costs = [cost("a", landed=" 1.5"), cost("a", landed="$2"), cost("b", landed="?")]
    populate_feed_table(warehouse, COSTS, costs)
    facts.stage_costs(warehouse)
    staged_df, rejects_df = (
        warehouse.table(spec).read()
        for spec in (facts.STAGED_COSTS, facts.COST_REJECTS)
    )
    assert dict(staged_df.dtypes)["landed_cost"] == "decimal(18,4)"
    assert collect_sorted_rows(staged_df, "landed_cost") == [(1.5,)]
    assert collect_sorted_rows(rejects_df, "average_unit_landedcost", "reason") == [
        ("$2", "bad_type"),
        ("?", "orphan"),
    ]


def test_majority_mode_resolves_ambiguous_keys_but_leaves_blank_keys_dangling(
    warehouse,
):
    products = [product("a"), product("b", styl_label="Mule"), product("c", styl_id="")]
    populate_feed_table(warehouse, PRODUCTS, products)
    for mode, expected in (
        (LevelRowMode.DISTINCT, (0, 2)),
        (LevelRowMode.MAJORITY, (1, 0)),
    ):
        stage_levels(warehouse, mode)
        violations_df = check_foreign_keys(warehouse).where("dangling + ambiguous > 0")
        assert collect_sorted_rows(violations_df) == [
            ("product_tbl", "styl_id", "style_tbl", 3, *expected)
        ]


def test_add_placeholders_is_idempotent(spark, warehouse):
    populate_feed_table(warehouse, PRODUCTS, [product("a")])
    stage_levels(warehouse, levels=[PRODUCT])
    for _ in range(2):
        products.add_placeholders(warehouse, spark.sql("SELECT 'b' AS sku_id"))
    assert collect_sorted_rows(
        warehouse.table(PRODUCT.table).read(), "sku_id", "sku_label"
    ) == [
        ("a", "Clog a"),
        ("b", products.PLACEHOLDER_LABEL),
    ]


def test_history_adds_version_for_reverted_values_but_not_for_rerun(spark, warehouse):
    old = product(cat_id="c1")
    new = product(cat_id="c2")
    lines_df = create_file_lines_df(
        spark, PRODUCTS, f1=[old], f2=[old], f3=[], f4=[new, old]
    )
    for _ in range(2):
        history_df = products.write_history(warehouse, lines_df)
    versions_df = history_df.selectExpr(
        "version", "cat_id", "day(valid_from)", "day(valid_to)", "is_current"
    )
    assert collect_sorted_rows(versions_df) == [
        (1, "c1", 1, 4, False),
        (2, "c2", 4, 4, False),
        (3, "c1", 4, None, True),
    ]
