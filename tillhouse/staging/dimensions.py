"""Enrich fact rows with calendar and product hierarchy attributes without join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import is_non_empty
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import with_key_flag


def with_calendar(
    df: DataFrame, calendar_df: DataFrame, *col_names: str, keep_undated: bool = False
) -> DataFrame:
    """Join calendar columns on ``fscldt_id``, dropping unmatched rows unless ``keep_undated``."""
    # Safe to broadcast: at one row per day, a century is about 1 MB regardless of fact table size.
    days_df = F.broadcast(calendar_df.select("fscldt_id", *col_names))
    return df.join(days_df, "fscldt_id", "left" if keep_undated else "inner")


def get_product_levels(products_df: DataFrame, *col_names: str) -> DataFrame:
    """Return one row per non-blank ``sku_id`` with each given column's maximum non-blank value."""
    max_exprs = [F.max(F.nullif(name, F.lit(""))).alias(name) for name in col_names]
    return products_df.where(is_non_empty("sku_id")).groupBy("sku_id").agg(*max_exprs)


def with_product_levels(
    df: DataFrame,
    products_df: DataFrame,
    *col_names: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join :func:`get_product_levels` on ``sku_id``. Levels are null for blank or unknown SKUs."""
    source_df = products_df.select("sku_id", *col_names)
    levels_df = get_product_levels(source_df, *col_names)
    return lookup_join(
        df, levels_df, ["sku_id"], size_like=source_df, keys_like=keys_like
    )


def with_product_flag(df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add ``has_product``: whether ``sku_id`` is in the hierarchy. Null and ``''`` can match."""
    skus_df = products_df.select("sku_id")
    return with_key_flag(df, skus_df.distinct(), "has_product", size_like=skus_df)
