"""Returns analysis: matching returns to original purchases, and return rates by style."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import (
    dollars,
    has_key,
    is_outbound,
    is_return,
    references_original,
    original_line,
    original_order,
    units,
)
from tillhouse.functions.values import safe_divide, sum_or_zero
from tillhouse.operators.chains import trace_roots
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import semi_join_keys
from tillhouse.schemas import INT, TRANS
from tillhouse.sources.scratch import materialize
from tillhouse.staging.dimensions import get_product_levels, with_calendar

# Join key between a referencing row and the original line it references.
_TARGET_KEY = ["target_order", "target_line"]


def match_returns_to_originals(trans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Look up each return's original line and report the match status and days to return."""
    dated_lines = with_calendar(trans, calendar, "cal_date", keep_undated=True)
    id_columns = [
        "order_id",
        "line_id",
        "sku_id",
        "original_order_id",
        "original_line_id",
    ]
    returns = materialize(
        _with_target_key(dated_lines.where(is_return()).select(*id_columns, "cal_date"))
    )

    outbound = dated_lines.where(is_outbound()).select(*TRANS.key, "sku_id", "cal_date")
    original_sales = materialize(
        _filter_referenced_lines(outbound, returns)
        .groupBy(*_TARGET_KEY, "sku_id")
        .agg(F.min("cal_date").alias("sold_on"))
    )
    line_lookup = original_sales.groupBy(*_TARGET_KEY).agg(
        F.min("sold_on").alias("original_date"), F.lit(True).alias("line_found")
    )
    sku_lookup = original_sales.select(
        *_TARGET_KEY, "sku_id", F.lit(True).alias("sku_found")
    )
    matched = lookup_join(returns, line_lookup, _TARGET_KEY, size_like=original_sales)
    matched = lookup_join(
        matched, sku_lookup, [*_TARGET_KEY, "sku_id"], keys_like=returns
    )

    status = (
        F.when(F.col("target_order").isNull(), "no_reference")
        .when(F.col("sku_found"), "matched")
        .when(F.col("line_found"), "other_sku")
        .otherwise("not_found")
    )
    days_to_return = F.datediff("cal_date", "original_date").alias("days_to_return")
    return matched.select(
        *id_columns, status.alias("status"), "original_date", days_to_return
    )


def find_root_purchases(trans: DataFrame) -> DataFrame:
    """Find the root purchase for each line that references an existing line.

    If a line's rows reference several lines, the one with the smallest key is its parent.
    ``looped`` flags lines that lead into a cycle and therefore have no root.
    """
    lines = trans.where(has_key(TRANS))
    references = materialize(
        _with_target_key(lines.where(references_original())).select(
            *TRANS.key, *_TARGET_KEY
        )
    )
    existing_targets = materialize(
        _filter_referenced_lines(lines.select(*TRANS.key), references).distinct()
    )
    parent = F.struct(
        *(F.col(target).alias(key) for target, key in zip(_TARGET_KEY, TRANS.key))
    )
    edges = (
        lookup_join(references, existing_targets, _TARGET_KEY, "left_semi")
        .groupBy(*TRANS.key)
        .agg(F.min(parent).alias("parent"))
        .select(F.struct(*TRANS.key).alias("node"), "parent")
    )
    return trace_roots(edges).select(
        "node.*",
        F.col("root.order_id").alias("root_order_id"),
        F.col("root.line_id").alias("root_line_id"),
        F.col("depth").cast(INT),
        F.col("depth").isNull().alias("looped"),
    )


def compute_return_rates(trans: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units sold, units returned, dollars refunded and the return rate per style.

    Returns may be recorded with either sign, so their absolute values are used.
    """
    measures = {
        "sold_units": F.when(is_outbound(), units()),
        "returned_units": F.when(is_return(), F.abs(units())),
        "refunded_dollars": F.when(is_return(), F.abs(dollars())),
    }
    style_totals = (
        trans.where(is_outbound() | is_return())
        .groupBy("sku_id")
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .join(get_product_levels(products, "styl_id"), "sku_id", "left")
        .groupBy("styl_id")
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
    )
    sold_units = F.col("sold_units")
    return style_totals.withColumn(
        "return_rate",
        F.when(sold_units > 0, safe_divide(F.col("returned_units"), sold_units)),
    )


def _with_target_key(df: DataFrame) -> DataFrame:
    return df.withColumns(dict(zip(_TARGET_KEY, (original_order(), original_line()))))


def _filter_referenced_lines(lines: DataFrame, references: DataFrame) -> DataFrame:
    """Semi-join ``lines`` to ``references``, with their key columns renamed to the target key.

    Only a small fraction of the lines is expected to match.
    """
    renamed = lines.withColumnsRenamed(dict(zip(TRANS.key, _TARGET_KEY)))
    return semi_join_keys(renamed, references.select(*_TARGET_KEY).dropna())
