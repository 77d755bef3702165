"""Resolve parent-child chains of any length to their root nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import LONG
from tillhouse.sources.scratch import materialize, materialize_with_metrics


def trace_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each node, given (``node``, ``parent``) edges.

    A node has at most one parent; a root has none. Root and depth are null for nodes that lead
    into a cycle. Each iteration points every unresolved node at its ancestor's ancestor (pointer
    jumping), so a chain of n edges takes about log2(n) iterations. The unresolved node closest to
    a root always resolves next, so if an iteration resolves nothing, the rest lead into cycles.

    A node only inherits a pointer from another unresolved node. Each iteration therefore needs only
    the rows that the previous one updated or looked up, and the work shrinks as nodes resolve.
    """
    unresolved = pointers = materialize(
        edges.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).cast(LONG).alias("depth"),
            F.lit(False).alias("arrived"),
        )
    )
    is_resolved = F.coalesce("ahead.arrived", F.lit(True))
    resolved: list[DataFrame] = []
    while True:
        ancestors = pointers.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "arrived").alias("ahead"),
        )
        joined, (resolved_count, active_count) = materialize_with_metrics(
            lookup_join(unresolved, ancestors, ["root"]),
            F.count_if(is_resolved),
            F.count("*"),
        )
        updated = joined.select(
            "node",
            F.coalesce("ahead.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("ahead.depth", F.lit(0))).alias("depth"),
            is_resolved.alias("arrived"),
        )
        resolved.append(updated.where("arrived"))
        unresolved = updated.where(~F.col("arrived"))
        if resolved_count in (0, active_count):
            return union_all([*resolved, unresolved.select("node")]).drop("arrived")
        resolved_ancestors = joined.where("ahead.arrived").select(
            F.col("root").alias("node"), "ahead.*"
        )
        pointers = updated.unionByName(resolved_ancestors.distinct())
