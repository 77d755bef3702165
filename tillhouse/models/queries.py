"""Entry points that run the models on an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import classification, demand, promotions, return_risk, seasons
from tillhouse.operators.frames import decimals_as_doubles
from tillhouse.schemas import PRODUCTS
from tillhouse.sources.extract import Extract


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly units per category eight weeks ahead, backtested on the last eight weeks."""
    data = Extract(spark, data_dir)
    return decimals_as_doubles(
        demand.backtest_forecast(data.trans, data.products, data.calendar)
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of weekly demand for each category."""
    data = Extract(spark, data_dir)
    return demand.estimate_elasticities(data.trans, data.products, data.calendar)


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental units and margin from each promotion or markdown."""
    data = Extract(spark, data_dir)
    return promotions.estimate_promotion_effects(
        data.trans, data.costs, data.products, data.calendar
    )


def return_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a return probability model on earlier years and score the latest year's sale lines."""
    data = Extract(spark, data_dir)
    return return_risk.score_latest_year(data.trans, data.products, data.calendar)


def sku_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by their sales seasonality over the fiscal year."""
    data = Extract(spark, data_dir)
    return seasons.cluster_profiles(
        seasons.build_season_profiles(data.trans, data.calendar)
    )


def subcategory_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on product labels and suggest a subcategory for each new product."""
    data = Extract(spark, data_dir)
    new_products = classification.find_new_products(data.lines(PRODUCTS), data.products)
    return classification.suggest_subcategories(
        classification.learn_word_rules(data.products), new_products
    )
