"""Estimate promotion and markdown lift against a regular-price baseline.

Prices are set per style and week. The baseline is a style's sales rate times its category's
seasonal index for the week, both fitted on regular-price weeks only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.assortment import filter_priced_sales
from tillhouse.analytics.margins import daily_costs, with_levels
from tillhouse.functions.retail import landed_cost
from tillhouse.functions.values import safe_divide
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import (
    join_as_of,
    lookup_join,
    materialize_lookup_with_totals,
)
from tillhouse.schemas import DOUBLE, INT
from tillhouse.sources.scratch import materialize
from tillhouse.staging.dimensions import with_calendar

# Regular, promotion, markdown and clearance. Staff purchases don't reflect the shelf price.
REGULAR = "REG"
PRICE_STATES = (REGULAR, "PRM", "MKD", "CLR")

# Rates and indexes are fitted alternately until every index's relative change is below this.
CONVERGENCE_TOLERANCE = 1e-3
MAX_ITERATIONS = 500

_MEASURES = ("lines", "units", "dollars", "costed_units", "cost")


def estimate_promotion_effects(
    trans: DataFrame,
    costs: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> DataFrame:
    """Return one row per discount event, with its incremental units and margin.

    An event is a run of consecutive weeks in which a style sold mostly in one discounted price
    state. ``extra_units`` and ``extra_margin`` are measured against the baseline, at landed cost;
    ``lift`` is extra units per baseline unit. They are null for a style that never sold at the
    regular price, and margins are also null if it has no cost yet. Discounted sales of products
    without a style are reported in one additional row, with only ``units`` populated.
    """
    category = F.max(F.nullif("cat_id", F.lit(""))).alias("cat_id")
    selling_weeks = materialize(
        _aggregate_style_weeks(trans, costs, products, calendar)
    )
    unmatched = selling_weeks.where(F.isnull("styl_id") & (F.col("reduced_units") > 0))
    all_weeks = _fill_missing_weeks(selling_weeks.where(F.isnotnull("styl_id")))
    weeks = materialize(
        all_weeks.join(products.groupBy("styl_id").agg(category), "styl_id")
    )
    style_window = Window.partitionBy("styl_id").orderBy("week_start")
    state = F.col("price_substate_id")
    events = (
        _with_baseline(weeks, tolerance)
        .withColumn("is_start", ~state.eqNullSafe(F.lag(state).over(style_window)))
        .withColumn("event_no", F.count_if("is_start").over(style_window))
        .where(~_is_regular())
        .groupBy("styl_id", "cat_id", "event_no", state, "regular_price")
        .agg(
            F.min("week_start").alias("first_week"),
            F.count("*").cast(INT).alias("weeks"),
            F.sum("units").alias("units"),
            F.sum("dollars").alias("dollars"),
            F.sum("baseline_units").alias("baseline_units"),
            safe_divide(F.sum("cost"), F.sum("costed_units")).alias("unit_cost"),
        )
    )
    units = F.col("units")
    baseline = F.col("baseline_units")
    unit_cost = F.col("unit_cost")
    margin = F.col("dollars") - units * unit_cost
    baseline_margin = baseline * (F.col("regular_price") - unit_cost)
    effects = events.select(
        "styl_id",
        "cat_id",
        "price_substate_id",
        "first_week",
        "weeks",
        (1 - safe_divide(F.col("dollars"), units * F.col("regular_price"))).alias(
            "price_cut"
        ),
        "units",
        "baseline_units",
        (units - baseline).alias("extra_units"),
        safe_divide(units - baseline, baseline).alias("lift"),
        margin.alias("margin"),
        baseline_margin.alias("baseline_margin"),
        (margin - baseline_margin).alias("extra_margin"),
    )
    unmatched_total = unmatched.groupBy("styl_id").agg(
        F.sum("reduced_units").alias("units")
    )
    return union_all([effects, unmatched_total])


def _aggregate_style_weeks(
    trans: DataFrame, costs: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate sales by style and week, with the most frequent price state by line count."""
    sales = filter_priced_sales(
        trans.where(F.col("price_substate_id").isin(*PRICE_STATES))
    )
    amounts = [F.col(name).cast(DOUBLE) for name in ("units", "dollars")]
    lines = with_calendar(sales, calendar, "cal_date", "week_start").select(
        "sku_id", "cal_date", "week_start", "price_substate_id", *amounts
    )
    unit_costs = daily_costs(costs, calendar, landed_cost().cast(DOUBLE)).where(
        F.col("unit_cost") > 0
    )
    cost_history = with_levels(unit_costs, products, "styl_id")
    state_counts = [
        F.struct(
            F.count_if(F.col("price_substate_id") == s).alias("n"),
            F.lit(s).alias("state"),
        )
        for s in PRICE_STATES
    ]
    costed_units = F.when(F.col("unit_cost").isNotNull(), F.col("units"))
    return (
        join_as_of(lines, cost_history, ["sku_id"], "cal_date", keys_like=trans)
        .groupBy("styl_id", "week_start")
        .agg(
            F.greatest(*state_counts)["state"].alias("price_substate_id"),
            F.count("*").alias("lines"),
            F.sum("units").alias("units"),
            F.sum("dollars").alias("dollars"),
            F.sum(F.when(~_is_regular(), F.col("units"))).alias("reduced_units"),
            F.sum(costed_units).alias("costed_units"),
            F.sum(F.col("units") * F.col("unit_cost")).alias("cost"),
        )
    )


def _fill_missing_weeks(weeks: DataFrame) -> DataFrame:
    """Fill gaps between a style's selling weeks with zero-sales rows, so they count in the fit.

    Filled weeks take the price state of the surrounding weeks if both match, or else regular.
    """
    style_window = Window.partitionBy("styl_id").orderBy("week_start")
    state = F.col("price_substate_id")
    spans = weeks.withColumns(
        {
            "until": F.coalesce(
                F.date_sub(F.lead("week_start").over(style_window), 1), "week_start"
            ),
            "quiet_state": F.when(
                F.lead(state).over(style_window) == state, state
            ).otherwise(REGULAR),
        }
    )
    week = F.explode(F.sequence("week_start", "until", F.expr("INTERVAL 7 DAYS")))
    has_sales = F.col("week") == F.col("week_start")
    return spans.withColumn("week", week).select(
        "styl_id",
        F.col("week").alias("week_start"),
        F.when(has_sales, state)
        .otherwise(F.col("quiet_state"))
        .alias("price_substate_id"),
        *(
            F.when(has_sales, F.col(name)).otherwise(0.0).alias(name)
            for name in _MEASURES
        ),
    )


def _with_baseline(weeks: DataFrame, tolerance: float) -> DataFrame:
    """Add each style's ``regular_price`` and each week's ``baseline_units``."""
    # Events are detected from sales, so their first and last weeks always have one. The baseline
    # for those weeks is therefore conditional on at least one line (a zero-truncated Poisson mean).
    # Otherwise lift would be biased upwards for slow sellers.
    style_window = Window.partitionBy("styl_id").orderBy("week_start")
    state = F.col("price_substate_id")
    is_interior = (F.lag(state).over(style_window) == state) & (
        F.lead(state).over(style_window) == state
    )
    mean_lines = _regular_rate("lines", per="index") * F.col("index")
    expected_lines = F.when(is_interior & ~_is_regular(), mean_lines).when(
        F.col("lines") > 0, safe_divide(mean_lines, -F.expm1(-mean_lines))
    )
    expected = _with_season_index(weeks, tolerance).withColumn(
        "expected", expected_lines
    )
    return expected.select(
        "*",
        _regular_rate("dollars", per="units").alias("regular_price"),
        (F.col("expected") * _regular_rate("units", per="expected")).alias(
            "baseline_units"
        ),
    )


def _with_season_index(weeks: DataFrame, tolerance: float) -> DataFrame:
    """Add a seasonal ``index`` per category and week, using iterative proportional fitting.

    After a single iteration, a style discounted throughout the peak season would look like a
    slow seller, and would inflate the index of its other weeks.
    """
    index_keys = ["cat_id", "week_start"]
    # Normalize each category's indexes to mean 1, or rates could grow unbounded as indexes shrink.
    normalized_index = F.col("index") / F.avg("index").over(
        Window.partitionBy("cat_id")
    )
    indexed = weeks.withColumn("index", F.lit(1.0))
    for _ in range(MAX_ITERATIONS):
        totals = (
            indexed.where(_is_regular())
            .withColumn("usual", _regular_rate("lines", per="index"))
            .groupBy(*index_keys, F.col("index").alias("before"))
            .agg(F.sum("lines").alias("lines"), F.sum("usual").alias("usual"))
        )
        indexes, (max_change,) = materialize_lookup_with_totals(
            totals.withColumn("index", _smoothed_index()).withColumn(
                "index", normalized_index
            ),
            F.max(F.abs(F.col("index") / F.col("before") - 1)),
        )
        indexed = lookup_join(
            weeks, indexes.select(*index_keys, "index"), index_keys, size_like=indexes
        )
        indexed = indexed.fillna({"index": 1.0})
        if (max_change or 0) < tolerance:
            return indexed
    raise ArithmeticError(
        f"the season indexes still move by {max_change:.2%} after {MAX_ITERATIONS} passes"
    )


def _smoothed_index() -> Column:
    """Return the ratio of observed ``lines`` to expected (``usual``) lines, shrunk towards 1.

    This is the empirical Bayes estimate for Poisson counts: the more overdispersed a category's
    weekly counts are, the less shrinkage is applied.
    """
    lines = F.col("lines")
    expected = F.col("usual")
    category_window = Window.partitionBy("cat_id")
    excess_variance = F.sum((lines - expected) ** 2 - expected).over(category_window)
    variance = F.greatest(
        safe_divide(excess_variance, F.sum(expected**2).over(category_window)),
        F.lit(0.0),
    )
    return (lines * variance + 1) / (expected * variance + 1)


def _regular_rate(measure: str, per: str) -> Column:
    """Return ``sum(measure) / sum(per)`` over each style's regular-price weeks."""
    style_window = Window.partitionBy("styl_id")
    return safe_divide(
        *(
            F.sum(F.when(_is_regular(), F.col(name))).over(style_window)
            for name in (measure, per)
        )
    )


def _is_regular() -> Column:
    return F.col("price_substate_id") == REGULAR
