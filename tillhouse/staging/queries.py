"""Run the staging jobs on an input folder. Jobs that write tables use a temporary warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.functions.retail import landed_cost, standard_cost
from tillhouse.operators.frames import decimals_as_doubles, union_with_label
from tillhouse.schemas import COSTS, FEEDS, PRODUCTS, TRANS
from tillhouse.session import run_concurrently
from tillhouse.sources.extract import Extract
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging import facts, hierarchy, integrity, products
from tillhouse.staging.hierarchy import (
    ALL_LEVELS,
    PRODUCT,
    UPPER_LEVELS,
    HierarchyLevel,
    LevelRowMode,
)


def stage_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the hierarchy into six tables and return their union."""
    warehouse = _stage_hierarchy_levels(
        Extract(spark, data_dir), LevelRowMode.DISTINCT, ALL_LEVELS
    )
    return _union_levels(warehouse, ALL_LEVELS)


def stage_levels_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the five upper levels with one row per product row and return their union."""
    warehouse = _stage_hierarchy_levels(
        Extract(spark, data_dir), LevelRowMode.PER_PRODUCT, UPPER_LEVELS
    )
    return _union_levels(warehouse, UPPER_LEVELS)


def hierarchy_resolve_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the five upper levels with the most frequent row per id and return their union."""
    warehouse = _stage_hierarchy_levels(
        Extract(spark, data_dir), LevelRowMode.MAJORITY, UPPER_LEVELS
    )
    return _union_levels(warehouse, UPPER_LEVELS, hierarchy.VOTE_COLUMNS.fields)


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hierarchy ids that have more than one label or parent."""
    return hierarchy.find_conflicts(Extract(spark, data_dir).products)


def hierarchy_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the six tables, then join them back into the wide hierarchy."""
    warehouse = _stage_hierarchy_levels(
        Extract(spark, data_dir), LevelRowMode.DISTINCT, ALL_LEVELS
    )
    return hierarchy.rebuild_hierarchy(warehouse)


def stage_fact_trans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage transactions with a foreign key to every hierarchy level and return the staged rows."""
    return _stage_transaction_tables(spark, data_dir).table(facts.STAGED_TRANS).read()


def stage_fact_trans_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage transactions and return the rejected rows with their rejection reason."""
    return _stage_transaction_tables(spark, data_dir).table(facts.TRANS_REJECTS).read()


def stage_fact_avgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage costs as numeric values and return the staged and rejected rows with their outcome."""
    warehouse = Extract(spark, data_dir).as_warehouse(COSTS, PRODUCTS)
    facts.stage_costs(warehouse)
    staged_df = (
        warehouse.table(facts.STAGED_COSTS)
        .read()
        .withColumn("outcome", F.lit("staged"))
    )
    raw_rejects_df = warehouse.table(facts.COST_REJECTS).read()
    rejected_df = raw_rejects_df.select(
        *COSTS.key,
        standard_cost().alias("standard_cost"),
        landed_cost().alias("landed_cost"),
        F.col("reason").alias("outcome"),
    )
    return decimals_as_doubles(staged_df.unionByName(rejected_df))


def staged_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all tables, then count the rows with no match or multiple matches per foreign key."""
    warehouse = Extract(spark, data_dir).as_warehouse(*FEEDS)
    steps = [hierarchy.stage_levels, facts.stage_transactions, facts.stage_costs]
    level_results, *_ = run_concurrently(
        spark, [partial(step, warehouse) for step in steps]
    )
    hierarchy.raise_on_staging_failure(level_results)
    return integrity.check_foreign_keys(warehouse)


def duplicate_product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that were entered under more than one id."""
    return products.find_duplicate_labels(Extract(spark, data_dir).products)


def inferred_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a placeholder product for each SKU found only in fact tables and return those SKUs."""
    data = Extract(spark, data_dir)

    def find_missing_skus() -> DataFrame:
        inputs = (data.trans, data.costs, data.products, data.calendar)
        return materialize(products.find_missing_products(*inputs))

    stage_products = partial(
        _stage_hierarchy_levels, data, LevelRowMode.DISTINCT, [PRODUCT]
    )
    warehouse, missing_df = run_concurrently(spark, [stage_products, find_missing_skus])
    products.add_placeholders(warehouse, missing_df)
    return missing_df


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of every delivered product, with its validity period."""
    data = Extract(spark, data_dir)
    return products.write_history(data.as_warehouse(), data.lines(PRODUCTS))


def _stage_hierarchy_levels(
    data: Extract, form: LevelRowMode, levels: Sequence[HierarchyLevel]
) -> Warehouse:
    warehouse = data.as_warehouse(PRODUCTS)
    hierarchy.raise_on_staging_failure(hierarchy.stage_levels(warehouse, form, levels))
    return warehouse


def _union_levels(
    warehouse: Warehouse,
    levels: Sequence[HierarchyLevel],
    extra_fields: Sequence[StructField] = (),
) -> DataFrame:
    def read_level(level: HierarchyLevel) -> DataFrame:
        level_df = warehouse.table(level.table).read(also=extra_fields)
        return level_df.select(
            *level.member_columns(), *level.others, *(f.name for f in extra_fields)
        )

    return union_with_label(
        "table_name", {level.name: read_level(level) for level in levels}
    )


def _stage_transaction_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Extract(spark, data_dir).as_warehouse(TRANS, PRODUCTS)
    facts.stage_transactions(warehouse)
    return warehouse
