"""Weekly demand forecasts and price elasticity per category."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.assortment import filter_priced_sales
from tillhouse.functions.retail import is_sale, units
from tillhouse.functions.values import safe_divide, sum_or_zero
from tillhouse.schemas import DATE, DOUBLE, INT, STRING
from tillhouse.sources.scratch import materialize_with_metrics
from tillhouse.staging.dimensions import (
    get_product_levels,
    with_calendar,
    with_product_levels,
)

WEEKS_PER_YEAR = 52
# Number of weeks before the forecast origin used to estimate the level.
LEVEL_WEEKS = 8
# Weekly units at which a category's own seasonality and the pooled seasonality have equal weight.
SEASONALITY_SHRINKAGE_UNITS = 100.0


def backtest_forecast(
    trans: DataFrame, products: DataFrame, calendar: DataFrame, horizon: int = 8
) -> DataFrame:
    """Forecast each category's units for the last ``horizon`` weeks from the weeks before them.

    The forecast is the category's recent level times a seasonal factor from the same weeks a year
    earlier. Medians keep a single bulk order from being mistaken for seasonality, and small
    categories are shrunk towards the pooled factor. Without a year of history, the forecast is
    flat. ``baseline_units``, the mean of the recent weeks, is a naive benchmark.
    """
    sales = with_calendar(trans.where(is_sale()), calendar, "week_start")
    totals = (
        with_product_levels(sales, products, "cat_id")
        .groupBy("cat_id", "week_start")
        .agg(sum_or_zero(units()).alias("units"))
    )
    weekly, (last_week,) = materialize_with_metrics(
        totals, F.max("week_start").cast(STRING)
    )
    origin = F.date_sub(F.lit(last_week).cast(DATE), 7 * (horizon - 1))
    # Offsets are relative to the first forecast week, so historical weeks are negative.
    week_offset = (F.datediff("week_start", origin) / 7).cast(INT)
    series = (
        weekly.where(F.col("cat_id").isNotNull())
        .groupBy("cat_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(week_offset, "units"))).alias(
                "series"
            )
        )
        .where(F.array_min(F.map_keys("series")) < 0)
    )

    lookback = range(-LEVEL_WEEKS, 0)
    step = F.col("ahead")
    steps = series.select(
        "*", F.explode(F.lit(list(range(horizon)))).alias("ahead")
    ).select(
        "cat_id",
        F.date_add(origin, step * 7).alias("week_start"),
        _units_for_week(step).alias("actual_units"),
        (
            sum(_units_for_week(F.lit(w)) for w in lookback).cast(DOUBLE) / LEVEL_WEEKS
        ).alias("baseline_units"),
        _median_units(F.lit(w) for w in lookback).alias("level"),
        _median_units(F.lit(w - WEEKS_PER_YEAR) for w in lookback).alias("level_then"),
        _median_units(step - WEEKS_PER_YEAR + delta for delta in (-1, 0, 1)).alias(
            "units_then"
        ),
    )
    week_window = Window.partitionBy("week_start")
    last_year_level = F.col("level_then")
    comparable_units = F.sum(F.when(last_year_level > 0, F.col("units_then"))).over(
        week_window
    )
    pooled_factor = F.coalesce(
        safe_divide(comparable_units, F.sum(last_year_level).over(week_window)),
        F.lit(1.0),
    )
    seasonal_factor = (
        F.col("units_then") + pooled_factor * SEASONALITY_SHRINKAGE_UNITS
    ) / (last_year_level + SEASONALITY_SHRINKAGE_UNITS)
    forecast = (F.col("level") * seasonal_factor).alias("forecast_units")
    return steps.select(
        "cat_id", "week_start", "actual_units", "baseline_units", forecast
    )


def _units_for_week(week_offset: Column) -> Column:
    return F.coalesce(F.try_element_at("series", week_offset), F.lit(0))


def _median_units(week_offsets: Iterable[Column]) -> Column:
    """Return the median units over the given weeks, floored at 0."""
    values = [_units_for_week(week_offset).cast(DOUBLE) for week_offset in week_offsets]
    sorted_values = F.sort_array(F.array(*values))
    median = (
        sorted_values[(len(values) - 1) // 2] + sorted_values[len(values) // 2]
    ) / 2
    return F.greatest(median, F.lit(0.0))


def estimate_elasticities(
    trans: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Estimate each category's percentage change in weekly units for a 1% price increase.

    This is the least-squares slope of log units on log price, with product fixed effects.
    It is null for categories in which no product's price varies.
    """
    sku_weeks = (
        with_calendar(filter_priced_sales(trans), calendar, "week_start")
        .groupBy("sku_id", "week_start")
        .agg(
            F.log(safe_divide(F.sum("dollars"), F.sum("units"))).alias("x"),
            F.log(F.sum("units").cast(DOUBLE)).alias("y"),
        )
    )
    sku_stats = sku_weeks.groupBy("sku_id").agg(
        F.count("*").alias("observations"),
        F.regr_sxy("y", "x").alias("xy"),
        F.regr_sxx("y", "x").alias("xx"),
    )
    return (
        sku_stats.join(get_product_levels(products, "cat_id").dropna(), "sku_id")
        .groupBy("cat_id")
        .agg(
            F.sum("observations").alias("observations"),
            F.count("*").alias("skus"),
            F.when(F.sum("xx") >= 1e-9, safe_divide(F.sum("xy"), F.sum("xx"))).alias(
                "elasticity"
            ),
        )
    )
