"""Control totals that detect missing transactions or dollars in staging and the mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import dollars
from tillhouse.functions.values import sum_or_zero
from tillhouse.marts.sales import MART
from tillhouse.operators.frames import union_all
from tillhouse.schemas import TRANS, TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.facts import STAGED_TRANS, TRANS_REJECTS

_COUNT_COLUMNS = (
    "raw_rows",
    "staged_rows",
    "orphan_rows",
    "unvalued_rows",
    "mart_rows",
)
_SUM_COLUMNS = ("raw_dollars", "staged_dollars", "orphan_dollars", "mart_dollars")


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and dollar total per fiscal day, with a ``balanced`` flag.

    Tables are aggregated independently, so a day present in only one of them is still reported.
    """

    def aggregate_by_day(
        prefix: str, spec: TableSpec, amount: Column, *extra_aggregates: Column
    ) -> DataFrame:
        amounts = (
            warehouse.table(spec).read().select("fscldt_id", amount.alias("value"))
        )
        return amounts.groupBy("fscldt_id").agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.sum("value").alias(f"{prefix}_dollars"),
            *extra_aggregates,
        )

    null_amount_count = F.count_if(F.col("value").isNull()).alias("unvalued_rows")
    table_totals = [
        aggregate_by_day("raw", TRANS.table, dollars(), null_amount_count),
        aggregate_by_day("staged", STAGED_TRANS, dollars()),
        aggregate_by_day("orphan", TRANS_REJECTS, dollars()),
        aggregate_by_day("mart", MART, F.col("total_sales_dollars")),
    ]
    totals = (
        union_all(table_totals)
        .groupBy("fscldt_id")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS),
            *(sum_or_zero(name).alias(name) for name in _SUM_COLUMNS),
        )
    )
    is_balanced = (
        (F.col("staged_rows") + F.col("orphan_rows") == F.col("raw_rows"))
        & (F.col("staged_dollars") + F.col("orphan_dollars") == F.col("raw_dollars"))
        & (F.col("mart_dollars") == F.col("raw_dollars"))
    )
    return totals.withColumn("balanced", is_balanced)
