"""Predict the probability that a sale line is returned, training on earlier fiscal years.

The model is additive in log odds. Subcategory, site and price state each shift the overall return
rate according to their own rates, as in naive Bayes. Each style then gets a residual correction,
shrunk towards zero for styles with few sales. All parameters are estimated from counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.retail import (
    has_key,
    is_return,
    is_sale,
    references_original,
    original_line,
    original_order,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import TRANS
from tillhouse.sources.scratch import materialize, materialize_with_metrics
from tillhouse.staging.dimensions import with_calendar, with_product_levels

FACTORS = ["subcat_id", "pos_site_id", "price_substate_id"]
# Prior return rate, assumed before any sales are observed.
DEFAULT_RETURN_RATE = 0.1
# Weight of the prior when smoothing a rate, as a pseudo-count of sales.
PRIOR_SALES = 50
# Prior precision (inverse variance) of style effects within a subcategory, in log odds.
STYLE_SHRINKAGE = 6.0
# Bisection searches for a style's correction within plus or minus this many log odds, which is
# wide enough for any sales count. The iteration count gives nine decimal places of precision.
MAX_CORRECTION = 64.0
BISECTION_ITERATIONS = 38


def label_sales(trans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per sold order line, from its earliest year, with a ``returned`` label."""
    sale = F.struct("fiscal_year", "sku_id", "pos_site_id", "price_substate_id").alias(
        "sale"
    )
    sales = with_calendar(
        trans.where(is_sale() & has_key(TRANS)), calendar, "fiscal_year"
    )
    returns = trans.where(is_return() & references_original()).select(
        original_order().alias("order_id"), original_line().alias("line_id")
    )
    return (
        union_all([sales.select(*TRANS.key, sale), returns])
        .groupBy(*TRANS.key)
        .agg(
            F.min("sale").alias("sale"),
            F.bool_or(F.col("sale").isNull()).alias("returned"),
        )
        .where(F.col("sale").isNotNull())
        .select(*TRANS.key, "returned", "sale.*")
    )


def score_latest_year(
    trans: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Predict the return probability (``score``) of each line sold in the latest year.

    The ``returned`` label is included for evaluation only and does not affect the scores.
    """
    labelled = label_sales(trans, calendar)
    enriched = with_product_levels(
        labelled, products, "styl_id", "subcat_id", keys_like=trans
    )
    sales, (latest_year,) = materialize_with_metrics(
        enriched.drop("sku_id"), F.max("fiscal_year")
    )

    # Keep the latest year's factor combinations, but exclude its sales from the training counts.
    is_training = F.col("fiscal_year") < F.lit(latest_year)
    counts = sales.groupBy(
        F.when(is_training, F.col("styl_id")).alias("styl_id"), *FACTORS
    ).agg(
        F.count_if(is_training).alias("sold"),
        F.count_if(is_training & F.col("returned")).alias("came_back"),
    )
    history, (sale_count, return_count) = materialize_with_metrics(
        counts, F.sum("sold"), F.sum("came_back")
    )
    overall_rate = _smoothed_rate(
        F.lit(return_count or 0), F.lit(sale_count or 0), F.lit(DEFAULT_RETURN_RATE)
    )
    probabilities = materialize(_estimate_return_probabilities(history, overall_rate))
    corrections = materialize(
        fit_style_corrections(lookup_join(history, probabilities, FACTORS))
    )

    latest = sales.where(~is_training)
    scored = lookup_join(
        lookup_join(latest, probabilities, FACTORS),
        corrections,
        ["styl_id"],
        keys_like=latest,
    )
    score = _chance(_log_odds(F.col("chance")) + F.coalesce("correction", F.lit(0.0)))
    return scored.select(*TRANS.key, "returned", score.alias("score"))


def _estimate_return_probabilities(
    history: DataFrame, overall_rate: Column
) -> DataFrame:
    """Estimate the return probability (``chance``) for each combination of factors.

    The number of combinations does not grow with sales volume.
    """
    combinations = history.groupBy(*FACTORS).agg(
        F.sum("sold").alias("sold"), F.sum("came_back").alias("came_back")
    )
    log_odds = _log_odds(overall_rate)
    for window in map(Window.partitionBy, FACTORS):
        rate = _smoothed_rate(
            F.sum("came_back").over(window), F.sum("sold").over(window), overall_rate
        )
        log_odds += _log_odds(rate) - _log_odds(overall_rate)
    return combinations.select(*FACTORS, _chance(log_odds).alias("chance"))


def fit_style_corrections(history: DataFrame) -> DataFrame:
    """Fit the log-odds correction that maximizes each style's penalized likelihood.

    The log-likelihood is concave, so bisection on its gradient finds the maximum. A style has at
    most one row per factor combination, so its rows are collected and solved in a single row.
    """
    cell = F.struct("sold", "came_back", _log_odds(F.col("chance")).alias("log_odds"))
    styles = history.dropna(subset="styl_id").groupBy("styl_id")

    def bisect_step(estimate: Column, iteration: Column) -> Column:
        gradient = F.aggregate(
            "cells",
            -STYLE_SHRINKAGE * estimate,
            lambda acc, c: acc
            + c["came_back"]
            - c["sold"] * _chance(c["log_odds"] + estimate),
        )
        return estimate + F.signum(gradient) * MAX_CORRECTION / F.pow(2, iteration)

    correction = F.aggregate(
        F.sequence(F.lit(1), F.lit(BISECTION_ITERATIONS)), F.lit(0.0), bisect_step
    )
    style_cells = styles.agg(F.collect_list(cell).alias("cells"))
    return style_cells.select("styl_id", correction.alias("correction"))


def _smoothed_rate(
    return_count: Column, sale_count: Column, prior_rate: Column
) -> Column:
    return (return_count + PRIOR_SALES * prior_rate) / (sale_count + PRIOR_SALES)


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
