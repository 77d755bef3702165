"""Connected components of a distributed graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    lookup_join,
    materialize_lookup,
    materialize_lookup_with_totals,
)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    Edges must satisfy ``node`` > ``parent``. Roots have no output row. Small-star and large-star
    steps alternate until all components are stars (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014), so even a long chain takes few iterations and the edge count never
    grows. Each step is a min aggregation with map-side combine and a lookup join that salts hot
    keys, so no single task receives all edges of a high-degree node.
    """
    edges = materialize_lookup(edges.select("node", "parent").distinct())
    while True:
        updated = _large_star(_small_star(edges), like=edges)
        deduplicated = updated.groupBy("node", "parent").agg(
            F.max("moved").alias("moved")
        )
        edges, (num_changed,) = materialize_lookup_with_totals(
            deduplicated, F.count_if("moved")
        )
        if not num_changed:
            return edges.select("node", F.col("parent").alias("root"))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    is_changed = F.col("parent") != F.col("lowest")
    return lookup_join(edges, _min_parents(edges), ["node"], size_like=edges).select(
        F.when(is_changed, F.col("parent")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("parent"),
        is_changed.alias("moved"),
    )


def _large_star(edges: DataFrame, like: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent.

    ``like`` is a materialized edge list of the same size, used for the join's estimates.
    """
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(
        edges, grandparents, ["parent"], size_like=like, keys_like=like
    ).select(
        "node",
        F.coalesce("lowest", "parent").alias("parent"),
        (F.col("moved") | F.isnotnull("lowest")).alias("moved"),
    )


def build_star_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[children], nodes[parent[children]]
