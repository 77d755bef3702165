"""Analytics queries over an input directory. Sums are computed exactly and returned as doubles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import assortment, baskets, estimates, pricing, returns, trends
from tillhouse.operators.frames import decimals_as_doubles
from tillhouse.schemas import PRODUCTS
from tillhouse.sources.extract import Extract


def hierarchy_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales to subcategory, category, department and company level."""
    data = Extract(spark, data_dir)
    return decimals_as_doubles(trends.compute_sales_rollup(data.trans, data.products))


def reclassification_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much sales history the incoming product hierarchy would move between categories."""
    data = Extract(spark, data_dir)
    impact = trends.compute_reclassification_impact(
        data.trans, data.products, data.lines(PRODUCTS)
    )
    return decimals_as_doubles(impact)


def site_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's net sales per period with the prior year."""
    data = Extract(spark, data_dir)
    return decimals_as_doubles(trends.compute_year_over_year(data.trans, data.calendar))


def category_running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled weekly series per category with rolling and year-to-date totals."""
    data = Extract(spark, data_dir)
    return decimals_as_doubles(
        trends.compute_running_sales(data.trans, data.products, data.calendar)
    )


def price_state_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each department's sales by regular, promotional and markdown prices."""
    data = Extract(spark, data_dir)
    return decimals_as_doubles(
        trends.compute_price_mix(data.trans, data.products, data.calendar)
    )


def price_plan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every sale against the planned price and price state for its week."""
    data = Extract(spark, data_dir)
    audit = pricing.audit_prices(
        data.trans, data.products, data.calendar, data.price_plan
    )
    return decimals_as_doubles(audit)


def price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a year-over-year price-volume-mix sales bridge per category and period."""
    data = Extract(spark, data_dir)
    return decimals_as_doubles(
        pricing.compute_sales_bridge(data.trans, data.products, data.calendar)
    )


def posting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the transaction posting lag for each site."""
    data = Extract(spark, data_dir)
    return trends.compute_booking_lag(data.trans, data.calendar)


def top_skus_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling products in each category and fiscal year."""
    data = Extract(spark, data_dir)
    return decimals_as_doubles(
        assortment.rank_best_sellers(data.trans, data.products, data.calendar)
    )


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of net sales."""
    return decimals_as_doubles(
        assortment.assign_abc_classes(Extract(spark, data_dir).trans)
    )


def dormant_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sellable products that never sold or have not sold for at least 13 weeks."""
    data = Extract(spark, data_dir)
    return assortment.find_dormant_products(data.products, data.trans, data.calendar)


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale lines whose unit price is an outlier relative to the product's median."""
    return assortment.find_price_outliers(Extract(spark, data_dir).trans)


def returns_to_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its original line and compute the days between sale and return."""
    data = Extract(spark, data_dir)
    return returns.match_returns_to_originals(data.trans, data.calendar)


def style_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units sold, units returned and refunds for every style."""
    data = Extract(spark, data_dir)
    return decimals_as_doubles(returns.compute_return_rates(data.trans, data.products))


def return_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace chains of returns and exchanges back to the first purchase."""
    return returns.find_root_purchases(Extract(spark, data_dir).trans)


def site_basket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the number, size and value of orders at each site."""
    return decimals_as_doubles(
        baskets.compute_basket_metrics(Extract(spark, data_dir).trans)
    )


def style_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of styles that are bought in the same order, with their lift."""
    data = Extract(spark, data_dir)
    return baskets.find_frequent_style_pairs(data.trans, data.products)


def frequent_subcategory_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of subcategories that are frequently bought together."""
    data = Extract(spark, data_dir)
    return baskets.find_frequent_subcategory_sets(data.trans, data.products)


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store weekly sketches of orders per department, and estimate order counts from them."""
    data = Extract(spark, data_dir)
    sketches = estimates.weekly_order_sketches(data.trans, data.products, data.calendar)
    stored_sketches = (
        data.as_warehouse().table(estimates.ORDER_SKETCHES).replace(sketches)
    )
    return estimates.estimate_order_counts(stored_sketches)


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale line values in each category."""
    data = Extract(spark, data_dir)
    return estimates.estimate_line_value_quantiles(data.trans, data.products)


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's heavy-hitter products by estimated share of transaction lines."""
    return estimates.find_heavy_hitter_products(Extract(spark, data_dir).trans)
