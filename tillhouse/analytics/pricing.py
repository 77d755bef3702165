"""Price plan compliance audit and year-over-year price-volume-mix analysis."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.assortment import filter_priced_sales
from tillhouse.functions.retail import dollars, is_sale, units
from tillhouse.functions.values import (
    date_of_time,
    is_non_empty,
    safe_divide,
    sum_or_zero,
    text_amount,
)
from tillhouse.operators.frames import greatest_per_key, with_columns_once
from tillhouse.operators.joins import lookup_join
from tillhouse.staging.dimensions import (
    get_product_levels,
    with_calendar,
    with_product_levels,
)

STAFF_PRICE_STATE = "STF"
# Rounding tolerance: one cent per line plus one cent per unit.
CENT = Decimal("0.01")


def audit_prices(
    trans: DataFrame, products: DataFrame, calendar: DataFrame, price_plan: DataFrame
) -> DataFrame:
    """Aggregate sale ``lines`` and ``gap_dollars`` by site, week of the POS date and ``verdict``.

    The gap is the amount charged minus the amount due at the style's planned price for that week.
    The verdict is the first match among 'unplanned', 'unreadable', 'staff', 'overcharged' or
    'undercharged', 'wrong_state' (the recorded price state differs from the plan), and 'ok'.
    """
    join_keys = ["styl_id", "week_start"]
    plan_entries = price_plan.where(
        is_non_empty("styl_id") & F.isnotnull("week_start")
    ).select(
        *join_keys,
        "entry_id",
        F.col("price_substate_id").alias("planned_state"),
        "selling_price",
    )
    deduplicated_plan = greatest_per_key(
        plan_entries, join_keys, ["entry_id"]
    ).withColumn("selling_price", text_amount(F.col("selling_price")))

    sales = with_columns_once(
        trans.where(is_sale()),
        cal_date=date_of_time(F.col("dt")),
        units=units(),
        dollars=dollars(),
    )
    sales_with_week = sales.join(
        F.broadcast(calendar.select("cal_date", "week_start")), "cal_date", "left"
    )
    sales_with_style = with_product_levels(
        sales_with_week, products, "styl_id", keys_like=trans
    )
    sales_with_plan = lookup_join(
        sales_with_style, deduplicated_plan, join_keys, size_like=plan_entries
    )

    gap = F.col("dollars") - F.col("units") * F.col("selling_price")
    exceeds_tolerance = F.abs(gap) > (F.abs("units") + 1) * F.lit(CENT)
    verdict = (
        F.when(F.isnull("entry_id"), "unplanned")
        .when(F.isnull(gap), "unreadable")
        .when(F.col("price_substate_id") == STAFF_PRICE_STATE, "staff")
        .when(
            exceeds_tolerance, F.when(gap > 0, "overcharged").otherwise("undercharged")
        )
        .when(
            ~F.col("price_substate_id").eqNullSafe(F.col("planned_state")),
            "wrong_state",
        )
        .otherwise("ok")
    )
    return sales_with_plan.groupBy(
        "pos_site_id", "week_start", verdict.alias("verdict")
    ).agg(F.count("*").alias("lines"), F.sum(gap).alias("gap_dollars"))


def compute_sales_bridge(
    trans: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute a year-over-year price-volume-mix bridge per category and period.

    The steps are running totals from last year's ``prior_dollars`` to this year's ``dollars``.
    ``after_lost`` excludes products that no longer sell. For products sold in both years,
    ``after_volume`` applies this year's total units, ``after_mix`` each product's own units, and
    ``after_price`` this year's prices. The remaining difference comes from new products. Only
    periods with sales in both years are compared.
    """
    totals = (
        with_calendar(
            filter_priced_sales(trans), calendar, "fiscal_year", "fiscal_period"
        )
        .groupBy("sku_id", "fiscal_year", "fiscal_period")
        .agg(F.sum("units").alias("units"), F.sum("dollars").alias("dollars"))
        .join(get_product_levels(products, "cat_id"), "sku_id", "left")
    )
    # Emit each total twice: as the current value for its year and as the prior value for the next.
    exploded = totals.withColumn("age", F.explode(F.lit([0, 1])))
    period_keys = [
        (F.col("fiscal_year") + F.col("age")).alias("fiscal_year"),
        "fiscal_period",
    ]
    yoy_totals = exploded.groupBy("sku_id", "cat_id", *period_keys).agg(
        *(
            F.sum(F.when(F.col("age") == year_offset, F.col(measure))).alias(
                prefix + measure
            )
            for year_offset, prefix in enumerate(["", "prior_"])
            for measure in ("units", "dollars")
        )
    )

    def sum_like_for_like(name: str) -> Column:
        return sum_or_zero(
            F.when(F.isnotnull("units") & F.isnotnull("prior_units"), F.col(name))
        )

    volume_ratio = safe_divide(
        sum_like_for_like("units"), sum_like_for_like("prior_units")
    )
    sales_at_prior_prices = F.col("units") * safe_divide(
        F.col("prior_dollars"), F.col("prior_units")
    )
    bridges = yoy_totals.groupBy("cat_id", "fiscal_year", "fiscal_period").agg(
        sum_or_zero("prior_dollars").alias("prior_dollars"),
        sum_like_for_like("prior_dollars").alias("after_lost"),
        F.nvl(sum_like_for_like("prior_dollars") * volume_ratio, F.lit(0.0)).alias(
            "after_volume"
        ),
        F.nvl(F.sum(sales_at_prior_prices), F.lit(0.0)).alias("after_mix"),
        sum_like_for_like("dollars").alias("after_price"),
        sum_or_zero("dollars").alias("dollars"),
    )
    period_window = Window.partitionBy("fiscal_year", "fiscal_period")
    min_peak_sales = F.least(
        *(F.max(name).over(period_window) for name in ("prior_dollars", "dollars"))
    )
    return (
        bridges.withColumn("is_compared", min_peak_sales > 0)
        .where("is_compared")
        .drop("is_compared")
    )
