"""Sales by hierarchy level, site and time. Net dollars sum signed amounts of all transaction types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.retail import discount_amount, dollars, is_sale
from tillhouse.functions.values import (
    date_of_time,
    is_non_empty,
    safe_divide,
    sum_or_zero,
)
from tillhouse.loading.merge import latest_per_key
from tillhouse.marts.sales import to_line_amounts, total_aggregates
from tillhouse.operators.frames import greatest_per_key, rollup_by_depth, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import DELIVERY_ORDER, PRODUCTS
from tillhouse.sources.delimited import parse_keyed_lines
from tillhouse.sources.scratch import materialize
from tillhouse.staging.dimensions import (
    get_product_levels,
    with_calendar,
    with_product_levels,
)


def compute_sales_rollup(trans: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up line counts and totals by subcategory, category, department and company.

    Every level sums to the same grand total. Sales are pre-aggregated by SKU, so the hierarchy
    join sees one row per product regardless of skew.
    """
    level_cols = ["dept_id", "cat_id", "subcat_id"]
    sku_totals = (
        to_line_amounts(trans)
        .groupBy("sku_id")
        .agg(F.count("*").alias("lines"), *total_aggregates())
    )
    hierarchy = products.where(is_non_empty("sku_id")).select("sku_id", *level_cols)
    joined = sku_totals.join(
        greatest_per_key(hierarchy, ["sku_id"], level_cols), "sku_id", "left"
    )
    aggregates = [
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        *total_aggregates(),
    ]
    return rollup_by_depth(
        materialize(joined.groupBy(*level_cols).agg(*aggregates)),
        level_cols,
        *aggregates,
    )


def compute_reclassification_impact(
    trans: DataFrame, products: DataFrame, raw_lines: DataFrame
) -> DataFrame:
    """Compute the historical sales that would change category under the hierarchy in ``raw_lines``."""
    incoming = parse_keyed_lines(raw_lines, PRODUCTS).select(
        "sku_id", *DELIVERY_ORDER, "cat_id"
    )
    new_categories = latest_per_key(incoming, PRODUCTS).select(
        "sku_id", F.nullif("cat_id", F.lit(""))
    )
    category_cols = ["old_cat_id", "new_cat_id"]
    joined = (
        get_product_levels(products, "cat_id")
        .join(new_categories, "sku_id")
        .toDF("sku_id", *category_cols)
    )
    reclassified = materialize(
        joined.where(~F.col("old_cat_id").eqNullSafe(F.col("new_cat_id")))
    )
    sku_totals = (
        lookup_join(trans, reclassified.select("sku_id"), ["sku_id"], "left_semi")
        .groupBy("sku_id")
        .agg(F.count("*").alias("lines"), F.sum(dollars()).alias("net_dollars"))
    )
    return (
        reclassified.join(sku_totals, "sku_id", "left")
        .groupBy(*category_cols)
        .agg(
            F.count("*").alias("skus"),
            F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
            sum_or_zero("net_dollars").alias("net_dollars"),
        )
    )


def compute_year_over_year(trans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each site's net dollars per fiscal period with the same period of the prior year."""
    period_totals = (
        with_calendar(trans, calendar, "fiscal_year", "fiscal_period")
        .groupBy("pos_site_id", "fiscal_year", "fiscal_period")
        .agg(F.sum(dollars()).alias("net_dollars"))
    )
    year_window = Window.partitionBy("pos_site_id", "fiscal_period").orderBy(
        "fiscal_year"
    )
    net = F.col("net_dollars")
    prior = F.col("prior_dollars")
    with_prior = period_totals.withColumn(
        "prior_dollars", F.max(net).over(year_window.rangeBetween(-1, -1))
    )
    return with_prior.withColumn(
        "growth", F.when(prior > 0, safe_divide(net - prior, prior))
    )


def compute_running_sales(
    trans: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute weekly net dollars per category, with trailing four-week and year-to-date sums.

    Every category is zero-filled from the first to the last week with any booked transaction.
    """
    week_cols = ["fiscal_year", "week_start"]
    weekly_totals = materialize(
        with_product_levels(
            with_calendar(trans, calendar, *week_cols), products, "cat_id"
        )
        .groupBy("cat_id", *week_cols)
        .agg(F.sum(dollars()).alias("net_dollars"))
    )
    first_week, last_week = weekly_totals.agg(
        F.min("week_start"), F.max("week_start")
    ).first()
    calendar_range = calendar.where(F.col("week_start").between(first_week, last_week))
    all_weeks = calendar_range.agg(F.collect_set(F.struct(*week_cols))).scalar()
    categories = (
        weekly_totals.select("cat_id").distinct().withColumn("weeks", all_weeks)
    )
    filled_series = (
        union_all([weekly_totals, categories.select("cat_id", F.inline("weeks"))])
        .groupBy("cat_id", *week_cols)
        .agg(sum_or_zero("net_dollars").alias("net_dollars"))
    )
    trailing_window = Window.partitionBy("cat_id").orderBy(F.unix_date("week_start"))
    ytd_window = Window.partitionBy("cat_id", "fiscal_year").orderBy("week_start")
    return filled_series.select(
        "*",
        F.sum("net_dollars")
        .over(trailing_window.rangeBetween(-21, 0))
        .alias("trailing_4_weeks"),
        F.sum("net_dollars").over(ytd_window).alias("year_to_date"),
    )


def compute_price_mix(
    trans: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute each price state's share of sales and discount rate, per department and period."""
    sales = with_calendar(
        trans.where(is_sale()), calendar, "fiscal_year", "fiscal_period"
    )
    group_cols = ["dept_id", "fiscal_year", "fiscal_period"]
    state_totals = (
        with_product_levels(sales, products, "dept_id")
        .groupBy(*group_cols, "price_substate_id")
        .agg(
            sum_or_zero(dollars()).alias("dollars"),
            sum_or_zero(discount_amount()).alias("discounts"),
        )
    )
    revenue = F.col("dollars")
    discounts = F.col("discounts")
    return state_totals.select(
        "*",
        safe_divide(discounts, revenue + discounts).alias("discount_rate"),
        safe_divide(
            revenue, F.sum(revenue).over(Window.partitionBy(*group_cols))
        ).alias("dollar_share"),
    )


def compute_booking_lag(trans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count lines per site, bucketed by the days between the transaction and its booking date."""
    dated = with_calendar(trans, calendar, "cal_date", keep_undated=True)
    with_lag = dated.withColumn(
        "lag", F.datediff("cal_date", date_of_time(F.col("dt")))
    )
    lag = F.col("lag")
    bucket = (
        F.when(lag.isNull(), "unknown")
        .when(lag < 0, "early")
        .when(lag == 0, "same_day")
        .when(lag <= 7, "within_week")
        .otherwise("later")
    )
    return with_lag.groupBy("pos_site_id", bucket.alias("bucket")).agg(
        F.count("*").alias("lines"), F.max(lag).alias("max_lag_days")
    )
