"""Referential integrity checks for the staged tables, since Parquet can't enforce foreign keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_with_label
from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.facts import STAGED_COSTS, STAGED_TRANS
from tillhouse.staging.hierarchy import (
    ALL_LEVELS,
    CATEGORY,
    DEPARTMENT,
    PRODUCT,
    STYLE,
    STYLE_COLOUR,
    SUBCATEGORY,
    HierarchyLevel,
)
from tillhouse.tasks import small_tasks

# Each staged table and the levels it references. A foreign key is named after its level's id column.
FOREIGN_KEYS = (
    (STAGED_TRANS, ALL_LEVELS),
    (STAGED_COSTS, [PRODUCT]),
    (PRODUCT.table, [STYLE_COLOUR, STYLE, SUBCATEGORY]),
    (SUBCATEGORY.table, [CATEGORY]),
    (CATEGORY.table, [DEPARTMENT]),
)


def check_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Count the violations of each foreign key in the non-empty staged tables.

    An inner join would drop the ``dangling`` rows (no match) and duplicate the ``ambiguous`` rows
    (multiple matches). Key comparison is null-safe.
    """
    references_df = union_with_label(
        "table_name",
        {
            spec.name: _count_references(warehouse.table(spec).read(), levels)
            for spec, levels in FOREIGN_KEYS
        },
    )
    level_dfs = {
        level.name: warehouse.table(level.table).read().select(*level.member_columns())
        for level in ALL_LEVELS
    }
    join_keys = ["refers_to", "member_id"]
    members_df = (
        union_with_label("refers_to", level_dfs)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("matches"))
    )
    results_df = (
        join_null_safe(references_df, members_df, join_keys, "left")
        .groupBy("table_name", "column_name", "refers_to")
        .agg(
            F.sum("count").alias("row_count"),
            _count_rows_where(F.col("matches").isNull()).alias("dangling"),
            _count_rows_where(F.col("matches") > 1).alias("ambiguous"),
        )
    )
    with small_tasks(results_df):
        return materialize(results_df)


def _count_references(df: DataFrame, levels: Sequence[HierarchyLevel]) -> DataFrame:
    """Count the references to each member of ``levels`` in a single scan of ``df``."""
    reference_structs = [
        F.struct(
            F.lit(level.member_id).alias("column_name"),
            F.lit(level.name).alias("refers_to"),
            F.col(level.member_id).alias("member_id"),
        )
        for level in levels
    ]
    return (
        df.groupBy(*(level.member_id for level in levels))
        .count()
        .select(F.inline(F.array(*reference_structs)), "count")
        .groupBy("column_name", "refers_to", "member_id")
        .agg(F.sum("count").alias("count"))
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
