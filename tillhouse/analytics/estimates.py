"""Approximate aggregations using sketches: fixed-size summaries built per task and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillhouse.functions.retail import dollars, is_sale
from tillhouse.functions.values import distinct_sketch, is_non_empty
from tillhouse.operators.frames import rollup_by_depth
from tillhouse.schemas import DOUBLE, INT, LONG, STAGES, STRING, TableSpec, columns
from tillhouse.staging.dimensions import with_calendar, with_product_levels

_ORDER_LEVELS = ("dept_id", "fiscal_year", "fiscal_week")

ORDER_SKETCHES = TableSpec(
    STAGES,
    "weekly_order_sketches",
    columns(
        dept_id=STRING,
        fiscal_year=INT,
        fiscal_week=INT,
        lines=LONG,
        orders=BinaryType(),
    ),
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A product is reported when its estimated share of a site's lines is at least 0.75%. The error in
# that share is at most 3.5 / HEAVY_HITTER_COUNTERS, so every product with a true share of 1% or
# more is reported, and none below 0.5%.
HEAVY_HITTER_MIN_SHARE = 0.0075
HEAVY_HITTER_COUNTERS = 2000


def weekly_order_sketches(
    trans: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the line count and an HLL sketch of distinct orders per department and week."""
    dated_lines = with_calendar(
        trans.where(is_non_empty("order_id")), calendar, *_ORDER_LEVELS[1:]
    )
    return (
        with_product_levels(dated_lines, products, "dept_id")
        .groupBy(*_ORDER_LEVELS)
        .agg(
            F.count("*").alias("lines"),
            distinct_sketch(F.col("order_id")).alias("orders"),
        )
    )


def estimate_order_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders by week, year, department and company from the weekly sketches.

    Unlike distinct counts, sketches can be merged without double-counting orders.
    """
    estimate = F.hll_sketch_estimate(F.hll_union_agg("orders"))
    return rollup_by_depth(
        sketches,
        _ORDER_LEVELS,
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.coalesce(estimate, F.lit(0)).alias("approx_orders"),
    )


def estimate_line_value_quantiles(trans: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of sale line values per category."""
    sales = trans.where(is_sale()).select(
        "sku_id", dollars().cast(DOUBLE).alias("value")
    )
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_product_levels(sales, products, "cat_id")
        .groupBy("cat_id")
        .agg(
            F.count("value").alias("lines"),
            *(
                F.get(estimates, index).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
        .where(F.col("lines") > 0)
    )


def find_heavy_hitter_products(trans: DataFrame) -> DataFrame:
    """Return products that make up about 1% or more of a site's lines, with estimated counts."""
    max_items = int(2 / HEAVY_HITTER_MIN_SHARE)
    top_skus = F.call_function(
        "approx_top_k", F.col("sku_id"), F.lit(max_items), F.lit(HEAVY_HITTER_COUNTERS)
    )
    return (
        trans.where(is_non_empty("sku_id"))
        .groupBy("pos_site_id")
        .agg(F.count("*").alias("site_lines"), top_skus.alias("leaders"))
        .select(
            "pos_site_id",
            "site_lines",
            F.inline("leaders").alias("sku_id", "approx_lines"),
        )
        .where(F.col("approx_lines") >= F.col("site_lines") * HEAVY_HITTER_MIN_SHARE)
        .select("pos_site_id", "sku_id", "site_lines", "approx_lines")
    )
