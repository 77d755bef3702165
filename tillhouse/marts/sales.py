"""The sales mart: units, dollars and discounts by site, product, day, price state and type.

Despite its name, ``mview_weekly_sales`` has fiscal-day grain; :func:`aggregate_by_week` rolls it
up to weeks. It is partitioned by date, so late-arriving rows and corrections rewrite only the
affected partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import discount_amount, dollars, units
from tillhouse.loading.load_log import get_last_load_no
from tillhouse.operators.spans import SPAN, TASK, SpanLayout, plan_span_layout
from tillhouse.schemas import (
    DATE,
    INT,
    PUBLIC,
    STAGES,
    STRING,
    TOTAL,
    TRANS,
    TableSpec,
    columns,
)
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.staging.dimensions import with_calendar
from tillhouse.tasks import repartition_if_needed

MART_KEYS = ("pos_site_id", "sku_id", "fscldt_id", "price_substate_id", "type")
TOTAL_COLUMNS = ("total_sales_units", "total_sales_dollars", "total_discount_dollars")

MART = TableSpec(
    STAGES,
    "mview_weekly_sales",
    columns(**dict.fromkeys(MART_KEYS, STRING), **dict.fromkeys(TOTAL_COLUMNS, TOTAL)),
    dated_by="fscldt_id",
)

# A separate snapshot with the same schema, for consumers limited to the raw tables' namespace.
PUBLIC_MART = replace(MART, namespace=PUBLIC)

WEEK_MART = TableSpec(
    STAGES,
    "fiscal_week_sales",
    columns(
        pos_site_id=STRING,
        sku_id=STRING,
        week_start=DATE,
        price_substate_id=STRING,
        type=STRING,
        **dict.fromkeys(TOTAL_COLUMNS, TOTAL),
        active_days=INT,
    ),
)

BUILT = "built"
KEPT = "kept"


class BuildMode(StrEnum):
    """How a build handles an existing mart."""

    IF_ABSENT = "if_absent"  # Leave it unchanged
    CREATE = "create"  # Raise MartExistsError
    REFRESH = "refresh"  # Overwrite it


class MartExistsError(RuntimeError):
    """Raised when the mart already exists in ``CREATE`` mode."""


def to_line_amounts(transactions: DataFrame) -> DataFrame:
    """Project transactions onto the mart's columns so they can be aggregated with stored rows."""
    amounts = (units(), dollars(), discount_amount())
    return transactions.select(
        *MART_KEYS, *(value.alias(name) for name, value in zip(TOTAL_COLUMNS, amounts))
    )


def total_aggregates() -> list[Column]:
    """Return exact sum expressions for the three mart totals. Each is null if it has no values."""
    return [F.sum(name).cast(TOTAL).alias(name) for name in TOTAL_COLUMNS]


def sum_amounts(amounts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sum ``amounts`` by the mart keys and any extra grouping columns in ``within``."""
    return amounts.groupBy(*within, *MART_KEYS).agg(*total_aggregates())


def aggregate_sales(
    transactions: DataFrame, layout: SpanLayout | None = None
) -> DataFrame:
    """Aggregate all transactions into mart rows, keeping returns separate from sales.

    With a ``layout``, the result covers only the spans it distributes, clustered by ``SPAN``.
    """
    amounts = to_line_amounts(transactions)
    if layout is None:
        return sum_amounts(amounts)
    return sum_amounts(layout.deal(amounts), within=[SPAN, TASK]).drop(TASK)


def build_mart(
    warehouse: Warehouse, mode: BuildMode = BuildMode.REFRESH, spec: TableSpec = MART
) -> str:
    """Build the mart from the raw transactions. Return 'built', or 'kept' if it was skipped.

    The raw table's state is checkpointed in the mart's ``summed`` mark for incremental updates.
    """
    mode = BuildMode(mode)
    mart = warehouse.table(spec)
    if mart.is_written and mode is BuildMode.IF_ABSENT:
        return KEPT
    if mart.is_written and mode is BuildMode.CREATE:
        raise MartExistsError(f"{spec.namespace}.{spec.name} exists already")
    raw_table = warehouse.table(TRANS.table)
    mart.commit(
        _write_aggregates(mart, raw_table.read()), summed=get_raw_table_state(raw_table)
    )
    return BUILT


def _write_aggregates(mart: Table, transactions: DataFrame) -> dict[str, str]:
    """Write the mart's partitions, aggregating in the write tasks when that shuffles less data."""
    layout = plan_span_layout(transactions, MART_KEYS, "fscldt_id", mart.span())
    transactions = repartition_if_needed(transactions)
    if layout is None:
        return mart.write_spans(aggregate_sales(transactions))
    folders = mart.write_spans(aggregate_sales(transactions, layout), dealt_by=SPAN)
    if layout.hot:
        folders |= mart.write_spans(aggregate_sales(layout.hot_rows(transactions)))
    return folders


def get_raw_table_state(raw_table: Table) -> dict:
    """Return a checkpoint for detecting if later changes were append-only, and finding new rows."""
    return {
        "replaced_in": raw_table.marks.get("replaced_in", 0),
        "load_no": get_last_load_no(raw_table),
        "partitions": list(raw_table.folders),
    }


def aggregate_by_week(amounts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll up mart rows or :func:`to_line_amounts` output to fiscal weeks in a single shuffle.

    Days missing from the calendar get a null week. ``active_days`` counts a week's distinct days
    with a weekday bitmask, which avoids the extra shuffle of a distinct count.
    """
    group_keys = ["week_start" if key == "fscldt_id" else key for key in MART_KEYS]
    calendar_with_bits = calendar.withColumn(
        "weekday_bit", F.expr("shiftleft(1, dayofweek(cal_date))")
    )
    dated_amounts = with_calendar(
        amounts, calendar_with_bits, "week_start", "weekday_bit", keep_undated=True
    )
    active_days = F.coalesce(F.bit_count(F.bit_or("weekday_bit")), F.lit(0)).alias(
        "active_days"
    )
    return dated_amounts.groupBy(*group_keys).agg(*total_aggregates(), active_days)
