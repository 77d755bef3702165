"""Predict a product's subcategory from its label.

The model is a decision list: each word maps to the subcategory it most often occurs with, and a
label is classified by its highest-confidence word. Counts are of distinct styles, not products,
since all sizes and colours of a style share its name and would inflate confidence in brand names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import is_non_empty
from tillhouse.operators.frames import greatest_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import DELIVERY_ORDER, PRODUCTS
from tillhouse.sources.delimited import parse_keyed_lines
from tillhouse.sources.scratch import materialize

# Pseudo-count of occurrences in other subcategories, which lowers the confidence of rare words.
CONFIDENCE_SMOOTHING = 2


def learn_word_rules(products: DataFrame) -> DataFrame:
    """Return the most likely ``subcat_id`` and its ``confidence`` for each label ``word``."""
    examples = products.where(is_non_empty("sku_label") & is_non_empty("subcat_id"))
    style = F.coalesce(F.nullif("styl_id", F.lit("")), "sku_label")
    style_counts = (
        examples.select(_explode_label_words(), "subcat_id", style.alias("style"))
        .groupBy("word", "subcat_id")
        .agg(F.count_distinct("style").alias("styles"))
    )
    best = greatest_per_key(
        style_counts, ["word"], ["styles"], F.sum("styles").alias("all_styles")
    )
    confidence = F.col("styles") / (F.col("all_styles") + CONFIDENCE_SMOOTHING)
    return best.select("word", "subcat_id", confidence.alias("confidence"))


def find_new_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the first delivered record for each product missing from the hierarchy."""
    attributes = F.struct("sku_label", F.col("subcat_id").alias("given_subcat_id"))
    delivered = (
        parse_keyed_lines(lines, PRODUCTS)
        .groupBy("sku_id")
        .agg(F.min_by(attributes, F.struct(*DELIVERY_ORDER)).alias("first"))
    )
    existing_skus = products.select("sku_id").distinct()
    return delivered.join(existing_skus, "sku_id", "left_anti").select(
        "sku_id", "first.*"
    )


def suggest_subcategories(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Add a ``suggested_subcat_id`` to each distinct row, based only on its ``sku_label``."""
    words = materialize(products).select("*", _explode_label_words())
    best_subcat = F.max_by(
        "subcat_id", F.struct(is_non_empty("word"), "confidence", "subcat_id")
    )
    candidates = lookup_join(words, materialize(rules), ["word"])
    return candidates.groupBy(*products.columns).agg(
        best_subcat.alias("suggested_subcat_id")
    )


def _explode_label_words() -> Column:
    """Explode the label into its distinct words, plus an empty token for the fallback rule."""
    words = F.split(F.lower("sku_label"), r"[^\p{L}\p{M}\p{N}]+")
    return F.explode(F.array_union(F.coalesce(words, F.lit([""])), F.lit([""]))).alias(
        "word"
    )
