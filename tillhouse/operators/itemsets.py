"""Frequent itemset mining over baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize_with_metrics


def find_frequent_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return all itemsets, of any size, that occur in at least ``min_baskets`` baskets.

    The input has one row per distinct basket, with its sorted ``items`` and its frequency in
    ``baskets``. It is scanned once per itemset size. Within a basket, only frequent itemsets are
    extended, by one subsequent item. Counts are partially aggregated before the shuffle, and
    unlike in FP-growth, no task holds a tree of all the baskets that contain a given item.
    """
    prefixes = baskets.select(F.col("items").alias("later"), "baskets")
    item_cols: list[str] = []
    results: list[DataFrame] = []
    while True:
        next_item_col = f"item_{len(item_cols)}"
        candidates = prefixes.select(
            "*", F.posexplode("later").alias("position", next_item_col)
        )
        item_cols = [*item_cols, next_item_col]
        counts = candidates.groupBy(*item_cols).agg(F.sum("baskets").alias("baskets"))
        is_frequent = F.col("baskets") >= min_baskets
        frequent, (itemset_count,) = materialize_with_metrics(
            counts.where(is_frequent), F.count("*")
        )
        results.append(frequent.select(F.array(*item_cols).alias("items"), "baskets"))
        # Apriori property: a frequent itemset of size k + 1 needs k + 1 frequent subsets of size k.
        if itemset_count <= len(item_cols):
            return union_all(results)
        remaining_items = F.slice("later", F.col("position") + 2, F.size("later"))
        prefixes = lookup_join(
            candidates, frequent.select(*item_cols), item_cols, "left_semi"
        ).select(*item_cols, remaining_items.alias("later"), "baskets")
