"""Cluster products by their sales seasonality over the fiscal year."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import is_sale
from tillhouse.functions.values import is_non_empty
from tillhouse.sources.scratch import materialize_with_metrics
from tillhouse.staging.dimensions import with_calendar

PERIODS = range(1, 13)
# k-means has converged once no centroid moves further than this, allowing for rounding error only.
CONVERGENCE_TOLERANCE = 1e-9
MAX_ITERATIONS = 10_000


def build_season_profiles(
    trans: DataFrame, calendar: DataFrame, min_lines: int = 20
) -> DataFrame:
    """Return each product's ``profile``: the share of its sale ``lines`` in each fiscal period.

    Products with fewer than ``min_lines`` sale lines are excluded.
    """
    sales = with_calendar(
        trans.where(is_sale() & is_non_empty("sku_id")), calendar, "fiscal_period"
    )
    shares = [
        F.count_if(F.col("fiscal_period") == period) / F.count("*")
        for period in PERIODS
    ]
    return (
        sales.groupBy("sku_id")
        .agg(F.count("*").alias("lines"), F.array(*shares).alias("profile"))
        .where(F.col("lines") >= min_lines)
    )


def cluster_profiles(profiles: DataFrame, max_clusters: int = 8) -> DataFrame:
    """Assign each product a ``cluster_id`` using k-means with at most ``max_clusters`` clusters."""
    profile_hash = F.xxhash64("profile")
    materialized, (profiles_differ,) = materialize_with_metrics(
        profiles, F.min(profile_hash) < F.max(profile_hash)
    )
    if not profiles_differ:
        return materialized.select("sku_id", "lines", F.lit(0).alias("cluster_id"))
    points = materialized.withColumn("features", array_to_vector(F.col("profile")))
    k_means = KMeans(
        k=max_clusters, seed=1, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE
    )
    model = k_means.setPredictionCol("cluster_id").fit(points)
    if model.summary.numIter == MAX_ITERATIONS:
        raise ArithmeticError(f"the clusters still move after {MAX_ITERATIONS} passes")
    return model.transform(points).select("sku_id", "lines", "cluster_id")
