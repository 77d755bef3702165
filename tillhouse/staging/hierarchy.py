"""Normalise the wide product hierarchy into six tables and denormalise it again.

A product references its style-colour, style and subcategory; a subcategory references its
category; and a category references its department.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import is_non_empty
from tillhouse.operators.frames import greatest_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import LONG, PRODUCTS, STAGES, STRING, TableSpec, columns
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HierarchyLevel:
    """A staging table and the columns it selects from the wide hierarchy."""

    name: str
    member_id: str
    label: str
    parent_id: str | None = None
    others: tuple[str, ...] = ()

    @property
    def table(self) -> TableSpec:
        column_names = {self.member_id, self.label, self.parent_id, *self.others}
        fields = [field for field in PRODUCTS.schema if field.name in column_names]
        return TableSpec(STAGES, self.name, columns(*fields))

    def member_columns(self) -> list[Column]:
        """Return the id, label and parent columns, aliased to the names shared by all levels."""
        parent = F.col(self.parent_id) if self.parent_id else F.lit(None).cast(STRING)
        return [
            F.col(self.member_id).alias("member_id"),
            F.col(self.label).alias("label"),
            parent.alias("parent_id"),
        ]


PRODUCT = HierarchyLevel(
    "product_tbl",
    "sku_id",
    "sku_label",
    "subcat_id",
    others=("stylclr_id", "styl_id", "issvc", "isasmbly", "isnfs"),
)
STYLE = HierarchyLevel("style_tbl", "styl_id", "styl_label")
STYLE_COLOUR = HierarchyLevel("styleclr_tbl", "stylclr_id", "stylclr_label")
SUBCATEGORY = HierarchyLevel("subcategory_tbl", "subcat_id", "subcat_label", "cat_id")
CATEGORY = HierarchyLevel("category_tbl", "cat_id", "cat_label", "dept_id")
DEPARTMENT = HierarchyLevel("dept_tbl", "dept_id", "dept_label")

UPPER_LEVELS = (STYLE, STYLE_COLOUR, SUBCATEGORY, CATEGORY, DEPARTMENT)
ALL_LEVELS = (PRODUCT, *UPPER_LEVELS)

# Extra columns written when a level is staged by majority vote.
VOTE_COLUMNS = columns(votes=LONG, overruled=LONG)


class LevelRowMode(StrEnum):
    """The grain of the upper-level tables. The product table always keeps every row."""

    DISTINCT = "distinct"  # one row per id, label and parent, so conflicts stay visible
    PER_PRODUCT = "per_product"  # one row per row of the wide hierarchy
    MAJORITY = "majority"  # one row per id, with its most frequent label and parent


class StagingError(RuntimeError):
    """Raised when staging tables could not be overwritten and still hold their previous rows."""


def level_rows(
    products_df: DataFrame, level: HierarchyLevel, form: LevelRowMode
) -> DataFrame:
    """Return the rows of a hierarchy level at the grain specified by ``form``."""
    level_df = products_df.select(*level.table.names)
    if level is PRODUCT or form is LevelRowMode.PER_PRODUCT:
        return level_df
    if form is LevelRowMode.DISTINCT:
        return level_df.distinct()
    grouped = level_df.where(is_non_empty(level.member_id)).groupBy(*level_df.columns)
    counts_df = grouped.agg(F.count("*").alias("votes"))
    majority_df = greatest_per_key(
        counts_df, [level.member_id], ["votes"], F.sum("votes").alias("cast")
    )
    return majority_df.withColumn("overruled", F.col("cast") - F.col("votes")).drop(
        "cast"
    )


def stage_levels(
    warehouse: Warehouse,
    form: LevelRowMode = LevelRowMode.DISTINCT,
    levels: Sequence[HierarchyLevel] = ALL_LEVELS,
) -> dict[str, Exception | None]:
    """Overwrite the staging tables from the raw hierarchy. One failure doesn't stop the others.

    Returns a mapping from table name to the exception raised, or None on success.
    """
    form = LevelRowMode(form)
    products_df = warehouse.table(PRODUCTS.table).read()

    def stage_level(level: HierarchyLevel) -> Exception | None:
        try:
            warehouse.table(level.table).replace(level_rows(products_df, level, form))
        except Exception as error:
            log.exception("%s: failed", level.name)
            return error
        log.info("%s: done", level.name)
        return None

    errors = run_concurrently(
        warehouse.spark, [partial(stage_level, level) for level in levels]
    )
    return {level.name: error for level, error in zip(levels, errors)}


def raise_on_staging_failure(results: dict[str, Exception | None]) -> None:
    """Raise :class:`StagingError` if :func:`stage_levels` reported a failure for any table."""
    if failed := [name for name, error in results.items() if error is not None]:
        raise StagingError("could not stage " + ", ".join(failed)) from results[
            failed[0]
        ]


def find_conflicts(products_df: DataFrame) -> DataFrame:
    """Return the ids in each upper level that have more than one label or parent."""
    member_structs = [
        F.struct(F.lit(level.name).alias("table_name"), *level.member_columns())
        for level in UPPER_LEVELS
    ]
    members_df = products_df.select(F.inline(F.array(*member_structs)))
    variants_df = members_df.groupBy(*members_df.columns).count()
    # Wrap each column in a struct so that count_distinct counts null as a value.
    return (
        variants_df.groupBy("table_name", "member_id")
        .agg(
            F.count("*").alias("variants"),
            F.count_distinct(F.struct("label")).alias("labels"),
            F.count_distinct(F.struct("parent_id")).alias("parents"),
            F.sum("count").alias("source_rows"),
        )
        .where(F.col("variants") > 1)
    )


def rebuild_hierarchy(warehouse: Warehouse) -> DataFrame:
    """Rebuild the wide hierarchy from only the six staging tables, with one row per product row.

    Upper levels are deduplicated by id, keeping the greatest label and parent, so the joins never
    fan out.
    """

    def read_deduplicated_level(level: HierarchyLevel) -> DataFrame:
        level_df = warehouse.table(level.table).read()
        return materialize(greatest_per_key(level_df, [level.member_id], [level.label]))

    def join_lookups(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
        joined_df = df
        for join_key, lookup_df in lookups.items():
            joined_df = lookup_join(joined_df, lookup_df, [join_key], keys_like=df)
        return joined_df

    styles_df, colours_df, subcategories_df, categories_df, departments_df = (
        run_concurrently(
            warehouse.spark,
            [partial(read_deduplicated_level, level) for level in UPPER_LEVELS],
        )
    )
    categories_df = join_lookups(categories_df, {"dept_id": departments_df})
    subcategories_df = join_lookups(subcategories_df, {"cat_id": categories_df})
    lookups = {
        "stylclr_id": colours_df,
        "styl_id": styles_df,
        "subcat_id": subcategories_df,
    }
    return join_lookups(warehouse.table(PRODUCT.table).read(), lookups).select(
        *PRODUCTS.names
    )
