"""DataFrame construction and reshaping helpers shared across jobs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StructType

from tillhouse.schemas import DOUBLE, INT


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    nulls = [f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema]
    return spark.range(1).selectExpr(*nulls).limit(0)


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of literals. Unlike ``createDataFrame``, it needs no Python task."""
    records = json.dumps([dict(zip(schema.names, row)) for row in rows])
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(F.inline(F.from_json(F.lit(records), ArrayType(schema))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, with each row's source name in a leading ``label_col`` column."""
    return union_all(
        rows.select(F.lit(name).alias(label_col), "*") for name, rows in dfs.items()
    )


def with_columns_once(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns, evaluating them once per row even if both filtered on and selected.

    With ``withColumns``, Catalyst inlines the expression into every predicate that references the
    column. Wrapping the expressions in a generator prevents this.
    """
    record = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
    return rows.select("*", F.inline(F.array(record)))


def decimals_as_doubles(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double, for tools that don't support decimals."""
    decimal_cols = [f.name for f in rows.schema if isinstance(f.dataType, DecimalType)]
    return rows.withColumns({name: F.col(name).cast(DOUBLE) for name in decimal_cols})


def count_rows(rows: DataFrame) -> DataFrame:
    """Return a single row with the ``row_count``, even for empty input."""
    return rows.agg(F.count("*").alias("row_count"))


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *also: Column
) -> DataFrame:
    """Return the greatest row per key by ``order``, breaking ties on the remaining columns.

    Nulls sort lowest. ``also`` holds additional aggregates to compute per key. This uses an
    aggregate rather than a window, so each task shuffles only one row per key.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    best = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_cols)).alias("_best"), *also
    )
    agg_cols = best.columns[len(keys) + 1 :]
    return best.select(*keys, "_best.*", *agg_cols).select(*rows.columns, *agg_cols)


def rollup_by_depth(
    rows: DataFrame, levels: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by every prefix of ``levels``, including a grand total even for empty input.

    ``depth`` is the number of grouping levels, which distinguishes subtotals from null-id groups.
    """
    prefixes = [list(levels[:depth]) for depth in range(1, len(levels) + 1)]
    depth = (len(levels) - F.bit_count(F.grouping_id())).cast(INT)
    subtotals = rows.groupingSets(prefixes, *levels).agg(
        depth.alias("depth"), *aggregates
    )
    grand_total = rows.agg(*aggregates)
    combined = union_all([subtotals, grand_total.withColumn("depth", F.lit(0))])
    return combined.select("depth", *levels, *grand_total.columns)
