"""Assortment analysis: best sellers, ABC classification, dormant products and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.retail import dollars, is_sale, units
from tillhouse.functions.values import is_non_empty, safe_divide
from tillhouse.operators.frames import with_columns_once
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import OrderedGroups, exact_medians
from tillhouse.sources.scratch import materialize
from tillhouse.staging.dimensions import get_product_levels, with_calendar

# Prevents floating-point error from flagging a price that is exactly at the outlier threshold.
_ROUNDING_TOLERANCE = 1 + 1e-14


def rank_best_sellers(
    trans: DataFrame, products: DataFrame, calendar: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by net dollars in each category and fiscal year."""
    totals = (
        with_calendar(trans, calendar, "fiscal_year")
        .groupBy("sku_id", "fiscal_year")
        .agg(F.sum(dollars()).alias("net_dollars"))
    )
    candidates = totals.join(get_product_levels(products, "cat_id"), "sku_id").dropna()
    # Spark pushes the rank limit below the shuffle, so a large category does not cause skew.
    sales_window = Window.partitionBy("cat_id", "fiscal_year").orderBy(
        F.desc("net_dollars"), "sku_id"
    )
    rank = F.row_number().over(sales_window).alias("sales_rank")
    ranked = candidates.select("cat_id", "fiscal_year", rank, "sku_id", "net_dollars")
    return ranked.where(F.col("sales_rank") <= top_n)


def assign_abc_classes(
    trans: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products with positive net dollars and classify them by cumulative share.

    A product is 'A' if those ranked before it make up less than ``a_percent`` of the total, 'B' if
    less than ``b_percent``, and otherwise 'C'.
    """
    net = F.col("net_dollars")
    sku_lines = trans.where(is_non_empty("sku_id"))
    totals = sku_lines.groupBy("sku_id").agg(F.sum(dollars()).alias("net_dollars"))
    # A global ranking is a single group, which OrderedGroups splits if it is too large for one task.
    candidates = totals.where(net > 0).withColumns(
        {"ranking": F.lit("all"), "negated": -net}
    )
    ranking = OrderedGroups.of(
        materialize(candidates), ["ranking"], ["negated", "sku_id"]
    )
    running_total = F.col("through")
    grand_total = F.col("through_total")
    scaled_preceding_total = (running_total - net) * 100
    abc_class = (
        F.when(scaled_preceding_total < grand_total * a_percent, "A")
        .when(scaled_preceding_total < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return ranking.with_running_sums(sales_rank=F.lit(1), through=net).rows.select(
        "sku_id",
        "net_dollars",
        "sales_rank",
        safe_divide(running_total, grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def find_dormant_products(
    products: DataFrame, trans: DataFrame, calendar: DataFrame, min_idle_days: int = 91
) -> DataFrame:
    """Return sellable products that never sold or have not sold for at least ``min_idle_days``.

    Idle days are counted up to the latest sale date across all products.
    """
    sales = with_calendar(trans.where(is_sale()), calendar, "cal_date")
    last_sales = materialize(
        sales.groupBy("sku_id").agg(F.max("cal_date").alias("last_sold"))
    )
    report_date = last_sales.agg(F.max("last_sold")).scalar()
    is_excluded = (F.col("issvc") == 1) | (F.col("isnfs") == 1)
    sellable_products = (
        products.where(is_non_empty("sku_id"))
        .groupBy("sku_id")
        .agg(F.count_if(is_excluded).alias("exclusions"))
        .where(F.col("exclusions") == 0)
    )
    return (
        sellable_products.join(last_sales, "sku_id", "left")
        .select(
            "sku_id",
            "last_sold",
            F.datediff(report_date, "last_sold").alias("idle_days"),
        )
        .where(F.col("last_sold").isNull() | (F.col("idle_days") >= min_idle_days))
    )


def filter_priced_sales(trans: DataFrame) -> DataFrame:
    """Return sale lines with a non-empty ``sku_id`` and positive ``units`` and ``dollars``."""
    sales = trans.where(is_sale() & is_non_empty("sku_id"))
    sales_with_amounts = with_columns_once(sales, units=units(), dollars=dollars())
    return sales_with_amounts.where((F.col("units") > 0) & (F.col("dollars") > 0))


def find_price_outliers(trans: DataFrame, factor: float = 3) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's exact median."""
    price = F.col("unit_price")
    median = F.col("median_price")
    unit_price = safe_divide(F.col("dollars"), F.col("units")).alias("unit_price")
    lines = filter_priced_sales(trans).select(
        "order_id", "line_id", "sku_id", unit_price
    )
    counts = materialize(lines.groupBy("sku_id", "unit_price").count())
    medians = exact_medians(
        counts, ["sku_id"], "unit_price", "count", name="median_price"
    )
    max_ratio = factor * _ROUNDING_TOLERANCE
    lines_with_median = lookup_join(
        lines, materialize(medians), ["sku_id"], keys_like=trans.where(is_sale())
    )
    return lines_with_median.where(
        (price > median * max_ratio) | (price * max_ratio < median)
    )
