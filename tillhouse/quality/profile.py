"""Table profiling. Each function scans the table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.functions.values import distinct_sketch
from tillhouse.operators.frames import count_rows
from tillhouse.schemas import LONG, STRING

PREVIEW_ROWS = 5


def profile_table_size(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``row_count`` and a ``has_data`` flag."""
    return count_rows(df).withColumn("has_data", F.col("row_count") > 0)


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows as text, sorted by all columns for determinism."""
    head_df = df.orderBy(*df.columns).limit(num_rows)
    sorted_df = head_df.agg(
        F.sort_array(F.collect_list(F.struct(*df.columns))).alias("rows")
    )
    text_cols = [
        F.coalesce(F.col("row")[name].cast(STRING), F.lit("<null>"))
        for name in df.columns
    ]
    return sorted_df.select(F.posexplode("rows").alias("position", "row")).select(
        (F.col("position") + 1).alias("row_no"),
        F.concat_ws("|", *text_cols).alias("row_text"),
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the nulls and empty strings (exactly ``''``) in each column."""

    def build_metrics(field: StructField) -> list[Column]:
        value = F.col(field.name)
        empty_count = (
            F.count_if(value == "") if field.dataType == STRING else F.lit(0).cast(LONG)
        )
        return [
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            empty_count.alias("empty_count"),
            (F.count_if(value.isNull()) + empty_count > 0).alias("has_missing"),
        ]

    table_has_missing = F.exists("columns", lambda column: column["has_missing"]).alias(
        "table_has_missing"
    )
    return _aggregate_per_column(df, build_metrics).select(
        F.inline("columns"), table_has_missing
    )


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column."""

    def build_metrics(field: StructField) -> list[Column]:
        estimate = F.hll_sketch_estimate(distinct_sketch(F.col(field.name)))
        return [
            F.count(field.name).alias("filled_rows"),
            estimate.alias("approx_distinct"),
        ]

    return _aggregate_per_column(df, build_metrics).select(F.inline("columns"))


def _aggregate_per_column(
    df: DataFrame, build_metrics: Callable[[StructField], list[Column]]
) -> DataFrame:
    """Return a single row whose ``columns`` array holds each column's name and metrics."""
    column_stats = [
        F.struct(F.lit(f.name).alias("column_name"), *build_metrics(f))
        for f in df.schema
    ]
    return df.agg(F.array(*column_stats).alias("columns"))
