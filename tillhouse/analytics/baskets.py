"""Market basket analysis. Each order is a basket, and no order is excluded because of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import dollars, is_sale
from tillhouse.functions.values import is_non_empty, safe_divide, sum_or_zero
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ordered import exact_medians
from tillhouse.operators.pairs import Baskets, find_frequent_pairs, with_item_counts
from tillhouse.schemas import DOUBLE
from tillhouse.sources.scratch import materialize, materialize_with_metrics
from tillhouse.staging.dimensions import with_product_levels
from tillhouse.tasks import small_tasks


def compute_basket_metrics(trans: DataFrame) -> DataFrame:
    """Compute the basket count, mean basket size and value, and exact median value per site."""
    baskets = (
        _filter_basket_lines(trans)
        .groupBy("pos_site_id", "order_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct(F.nullif("sku_id", F.lit(""))).alias("skus"),
            sum_or_zero(dollars()).alias("value"),
        )
    )
    with small_tasks(trans):
        value_counts = materialize(
            baskets.groupBy("pos_site_id", "value").agg(
                F.count("*").alias("baskets"),
                F.sum("lines").alias("lines"),
                F.sum("skus").alias("skus"),
            )
        )
    basket_count = F.sum("baskets")
    means = value_counts.groupBy("pos_site_id").agg(
        basket_count.alias("baskets"),
        safe_divide(F.sum("lines"), basket_count).alias("mean_lines"),
        safe_divide(F.sum("skus"), basket_count).alias("mean_skus"),
        safe_divide(F.sum(F.col("value") * F.col("baskets")), basket_count).alias(
            "mean_dollars"
        ),
    )
    medians = exact_medians(
        value_counts, ["pos_site_id"], "value", "baskets", name="median_dollars"
    )
    return join_null_safe(means, medians, ["pos_site_id"], "inner")


def find_frequent_style_pairs(
    trans: DataFrame, products: DataFrame, min_baskets: int = 5
) -> DataFrame:
    """Return pairs of styles bought together in at least ``min_baskets`` orders.

    ``lift`` is the ratio of observed co-occurrence to that expected for independent purchases.
    """
    orders = _filter_basket_lines(trans).select(F.col("order_id").alias("basket"))
    baskets = Baskets.of(_get_basket_items(trans, products, "styl_id"), ids_like=orders)
    basket_items = baskets.members()
    pairs = with_item_counts(
        find_frequent_pairs(baskets, min_baskets), basket_items, "baskets", basket_items
    )
    observed = F.col("baskets").cast(DOUBLE) * baskets.count()
    expected = F.col("baskets_a").cast(DOUBLE) * F.col("baskets_b")
    return pairs.select(
        F.col("item_a").alias("style_a"),
        F.col("item_b").alias("style_b"),
        F.col("baskets").alias("baskets_both"),
        "baskets_a",
        "baskets_b",
        safe_divide(observed, expected).alias("lift"),
    )


def find_frequent_subcategory_sets(
    trans: DataFrame,
    products: DataFrame,
    min_baskets: int = 10,
    support_denominator: int = 1000,
) -> DataFrame:
    """Return all frequent itemsets of subcategories.

    An itemset must appear in at least ``min_baskets`` orders and have a support of at least
    ``1 / support_denominator``.
    """
    # The collected set is bounded by the number of subcategories, regardless of order size.
    basket_itemsets = (
        _get_basket_items(trans, products, "subcat_id")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    itemset_counts = basket_itemsets.groupBy("items").agg(F.count("*").alias("baskets"))
    baskets, (total,) = materialize_with_metrics(
        itemset_counts, F.coalesce(F.sum("baskets"), F.lit(0))
    )
    return find_frequent_itemsets(
        baskets, max(min_baskets, -(-total // support_denominator))
    ).select(
        F.array_join("items", "|").alias("subcat_ids"),
        F.size("items").alias("set_size"),
        "baskets",
        safe_divide(F.col("baskets"), F.lit(total)).alias("support"),
    )


def _filter_basket_lines(trans: DataFrame) -> DataFrame:
    return trans.where(is_sale() & is_non_empty("order_id"))


def _get_basket_items(trans: DataFrame, products: DataFrame, level: str) -> DataFrame:
    """Return a (``basket``, ``item``) row per sale whose product has an ID at hierarchy ``level``."""
    lines = with_product_levels(_filter_basket_lines(trans), products, level)
    return lines.select(
        F.col("order_id").alias("basket"), F.col(level).alias("item")
    ).dropna()
