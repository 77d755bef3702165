"""Frequent item pair mining with exact counts, even when some baskets are very large.

Enumerating a basket's pairs is quadratic in its size, and nearly all pairs in a very large basket
occur nowhere else, so this module uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With
a minimum support of n baskets, each item can defer its n - 1 largest: a frequent pair is still
found in the smallest basket it shares. The few candidates that can still reach n are then verified
against the deferred baskets. The remaining items of a large basket are paired block by block
across many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import INT
from tillhouse.sources.scratch import materialize

# A basket with more rows than this is considered large and is never collected into a single row.
BLOCK_SIZE = 64


@dataclass(frozen=True)
class Baskets:
    """Baskets as rows of distinct ``items``: one for a small basket, one per item for a large one.

    Only the rows of large baskets have a ``basket`` id and a ``size``.
    """

    rows: DataFrame
    block_size: int

    @classmethod
    def of(
        cls,
        items_df: DataFrame,
        block_size: int = BLOCK_SIZE,
        ids_like: DataFrame | None = None,
    ) -> Baskets:
        """Build baskets from non-null (``basket``, ``item``) rows, which may contain duplicates.

        If ``items_df`` is expensive to compute, pass a cheaper DataFrame containing at least its
        ``basket`` ids as ``ids_like``.
        """
        ids_df = items_df if ids_like is None else ids_like
        sizes_df = ids_df.groupBy("basket").agg(F.count("*").alias("size"))
        large_baskets_df = materialize(sizes_df.where(F.col("size") > block_size))
        baskets_df = (
            lookup_join(items_df, large_baskets_df, ["basket"], keys_like=ids_df)
            .groupBy("basket", "size", F.when(_is_large_basket(), F.col("item")))
            .agg(F.collect_set("item").alias("items"))
            .select(
                F.when(_is_large_basket(), F.col("basket")).alias("basket"),
                "size",
                "items",
            )
        )
        return cls(materialize(baskets_df), block_size)

    def count(self) -> int:
        return self.rows.agg(
            F.count_if(~_is_large_basket()) + F.count_distinct("basket")
        ).first()[0]

    def members(self) -> DataFrame:
        """Explode the baskets into one row per basket and ``item``."""
        return self.rows.select("basket", "size", F.explode("items").alias("item"))


def find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_baskets`` baskets."""
    large_baskets_df = materialize(baskets.members().where(_is_large_basket()))
    # Spark applies the rank limit before the shuffle, so hot items cause no skew here.
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked_df = large_baskets_df.withColumn("rank", F.row_number().over(largest_first))
    deferred_df = materialize(
        ranked_df.where(F.col("rank") < min_baskets).select("basket", "item")
    )
    remaining_df = large_baskets_df.join(deferred_df, ["basket", "item"], "left_anti")

    small_baskets_df = baskets.rows.where(~_is_large_basket()).selectExpr(
        "items AS left", "items AS right"
    )
    pair_counts_df = (
        union_all(
            [small_baskets_df, _build_block_pairs(remaining_df, baskets.block_size)]
        )
        .select(F.explode("left").alias("item_a"), "right")
        .select("item_a", F.explode("right").alias("item_b"))
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
    )
    # Prune pairs that can't reach min_baskets even with every deferred basket they could share.
    counts_df = with_item_counts(
        pair_counts_df, deferred_df, "held", items_like=baskets.members()
    )
    upper_bound = F.col("baskets") + F.least("held_a", "held_b")
    candidates_df = materialize(
        counts_df.where(upper_bound >= min_baskets).select(*pair_counts_df.columns)
    )
    return (
        union_all(
            [
                candidates_df,
                _find_deferred_cooccurrences(
                    candidates_df, deferred_df, large_baskets_df
                ),
            ]
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )


def with_item_counts(
    pairs_df: DataFrame, items_df: DataFrame, prefix: str, items_like: DataFrame
) -> DataFrame:
    """Add each item's row count in ``items_df`` as ``<prefix>_a`` and ``<prefix>_b``.

    ``items_like`` is a DataFrame that is cheap to scan and has the same hot items as ``pairs_df``.
    """
    counts_df = materialize(items_df.groupBy("item").count())
    for side in ("a", "b"):
        item_col = f"item_{side}"
        count_col = f"{prefix}_{side}"
        skew_hint_df = items_like.withColumnRenamed("item", item_col)
        pairs_df = lookup_join(
            pairs_df,
            counts_df.toDF(item_col, count_col),
            [item_col],
            keys_like=skew_hint_df,
        ).fillna({count_col: 0})
    return pairs_df


def _build_block_pairs(items_df: DataFrame, block_size: int) -> DataFrame:
    """Split each basket into item blocks and return one row per (``left``, ``right``) block pair."""
    items_df = materialize(items_df.select("basket", "item"))
    block_counts_df = items_df.groupBy("basket").agg(
        F.ceil(F.count("*") / block_size).cast(INT).alias("blocks")
    )
    blocks_df = (
        lookup_join(items_df, block_counts_df, ["basket"], "inner")
        .groupBy(
            "basket", "blocks", F.pmod(F.hash("item"), F.col("blocks")).alias("block")
        )
        .agg(F.collect_list("item").alias("items"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    left_df = blocks_df.selectExpr(
        "basket", "block AS i", "other AS j", "items AS left"
    )
    right_df = blocks_df.selectExpr(
        "basket", "other AS i", "block AS j", "items AS right"
    )
    return left_df.join(right_df.hint("merge"), ["basket", "i", "j"])


def _find_deferred_cooccurrences(
    candidates_df: DataFrame, deferred_df: DataFrame, large_baskets_df: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket that was deferred for either item."""
    probe_dfs = []
    for item_col, other_col in (("item_a", "item_b"), ("item_b", "item_a")):
        joined_df = lookup_join(
            candidates_df,
            deferred_df.withColumnRenamed("item", item_col),
            [item_col],
            "inner",
        )
        probe_dfs.append(
            joined_df.select(
                "item_a", "item_b", "basket", F.col(other_col).alias("item")
            )
        )
    join_keys = ["basket", "item"]
    matched_df = lookup_join(
        union_all(probe_dfs),
        large_baskets_df.select(*join_keys),
        join_keys,
        "left_semi",
    )
    return (
        matched_df.select("item_a", "item_b", "basket")
        .distinct()
        .withColumn("baskets", F.lit(1))
    )


def _is_large_basket() -> Column:
    return F.col("size").isNotNull()
