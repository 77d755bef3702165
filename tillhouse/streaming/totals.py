"""Running aggregates over streams of transactions and costs.

Each job returns a writer. Start it with any trigger, or pass it to ``run_available_now``.
"""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions import retail
from tillhouse.functions.values import date_of_time, parse_hour, is_non_empty
from tillhouse.marts.sales import MART, to_line_amounts
from tillhouse.marts.upkeep import MartWriterError, add_amounts
from tillhouse.operators.frames import greatest_per_key, with_columns_once
from tillhouse.operators.joins import lookup_join, materialize_lookup_with_totals
from tillhouse.operators.keys import semi_join_keys
from tillhouse.schemas import (
    AMOUNT,
    AUDIT,
    DATE,
    INT,
    LONG,
    STAGES,
    STRING,
    TOTAL,
    TRANS,
    TableSpec,
    columns,
)
from tillhouse.sources.partitions import span_of
from tillhouse.sources.scratch import materialize
from tillhouse.sources.upserts import upsert
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.dimensions import with_calendar
from tillhouse.streaming.sinks import (
    is_batch_committed,
    create_idempotent_writer,
    upsert_into,
)

HOURLY_SALES = TableSpec(
    STAGES,
    "hourly_site_sales",
    columns(
        pos_site_id=STRING,
        sale_date=DATE,
        sale_hour=INT,
        lines=LONG,
        return_lines=LONG,
        net_dollars=TOTAL,
    ),
    dated_by="sale_date",
)

CURRENT_COSTS = TableSpec(
    STAGES,
    "current_cost_tbl",
    columns(sku_id=STRING, cost_date=DATE, standard_cost=AMOUNT, landed_cost=AMOUNT),
    dated_by="cost_date",
)

OVER_RETURNS = TableSpec(
    AUDIT,
    "over_returns",
    columns(
        order_id=STRING,
        line_id=INT,
        sold_units=TOTAL,
        returned_units=TOTAL,
        return_lines=LONG,
    ),
)

# Per-batch changes to each order line's balance. Lines with returns are partitioned separately.
LINE_MOVEMENTS = TableSpec(
    STAGES, "line_movements", OVER_RETURNS.schema, appendable=True
)
_SOLD, _RETURNED = "sold", "returned"


def maintain_mart(warehouse: Warehouse, trans_df: DataFrame) -> DataStreamWriter:
    """Add each micro-batch of transactions to the mart, which may already be populated.

    These rows bypass the raw table, so the stream becomes the mart's only writer: jobs that add
    raw rows to it fail, and the stream itself fails if the mart is rebuilt. To combine streaming
    and batch updates, load the stream with ``update_mart`` instead.
    """
    mart = warehouse.table(MART)

    def add_batch_to_mart(amounts_df: DataFrame, **commit_metadata: Any) -> None:
        if mart.marks.get("stream") and mart.marks.get("summed"):
            raise MartWriterError(
                "the mart was rebuilt from the raw table under this stream"
            )
        add_amounts(mart, amounts_df, summed=None, **commit_metadata)

    return create_idempotent_writer(to_line_amounts(trans_df), mart, add_batch_to_mart)


def maintain_hourly_sales(
    warehouse: Warehouse, trans_df: DataFrame
) -> DataStreamWriter:
    """Maintain hourly line counts and net dollars per site, skipping unparseable POS timestamps."""
    pos_timestamp = F.col("dt")
    parsed_df = with_columns_once(
        trans_df,
        sale_date=date_of_time(pos_timestamp),
        sale_hour=parse_hour(pos_timestamp),
    )
    keys = ["pos_site_id", "sale_date", "sale_hour"]
    hourly_df = (
        parsed_df.where(F.col("sale_date").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("lines"),
            F.count_if(retail.is_return()).alias("return_lines"),
            F.sum(retail.dollars()).alias("net_dollars"),
        )
    )
    return upsert_into(hourly_df, warehouse.table(HOURLY_SALES), keys)


def maintain_current_costs(
    warehouse: Warehouse, costs_df: DataFrame, calendar_df: DataFrame
) -> DataStreamWriter:
    """Upsert each product's latest costs. An older cost date never overwrites a newer one."""
    table = warehouse.table(CURRENT_COSTS)
    get_latest = partial(
        greatest_per_key, keys=["sku_id"], order=["cost_date", "landed_cost"]
    )

    def upsert_costs(batch_df: DataFrame, **commit_metadata: Any) -> None:
        dated_df = with_calendar(
            batch_df.where(is_non_empty("sku_id")), calendar_df, "cal_date"
        )
        parsed_df = with_columns_once(
            dated_df.withColumnRenamed("cal_date", "cost_date"),
            standard_cost=retail.standard_cost(),
            landed_cost=retail.landed_cost(),
        )
        valid_df = parsed_df.where(
            F.coalesce("landed_cost", "standard_cost").isNotNull()
        )
        upsert(
            table,
            get_latest(valid_df.select(*CURRENT_COSTS.names)),
            ["sku_id"],
            get_latest,
            **commit_metadata,
        )

    return create_idempotent_writer(costs_df, table, upsert_costs)


def watch_over_returns(warehouse: Warehouse, trans_df: DataFrame) -> DataStreamWriter:
    """Maintain an alert for each order line with more units returned than sold.

    The query is stateless. Each batch is appended to ``LINE_MOVEMENTS``, and balances are
    recomputed only for the batch's order lines that have ever had a return. A sale and its return
    may therefore arrive in either order, and a later sale can clear an alert.
    """
    alerts = warehouse.table(OVER_RETURNS)
    ledger = warehouse.table(LINE_MOVEMENTS)
    keys = list(TRANS.key)

    def update_alerts(batch_df: DataFrame, stream: dict) -> None:
        deltas_df = materialize(_compute_line_movements(batch_df))
        if not is_batch_committed(ledger, stream):
            movement_type = F.when(F.col("return_lines") > 0, _RETURNED).otherwise(
                _SOLD
            )
            ledger.commit(
                ledger.folders | ledger.write_spans(deltas_df, movement_type),
                stream=stream,
            )

        returns_df = ledger.read(
            {name for name in ledger.folders if span_of(name) == _RETURNED}
        )
        affected_keys_df, (min_order_id, max_order_id) = materialize_lookup_with_totals(
            semi_join_keys(returns_df.select(keys), deltas_df.select(keys)).distinct(),
            F.min("order_id"),
            F.max("order_id"),
        )
        if min_order_id is None:
            alerts.commit(alerts.folders, stream=stream)
            return
        agg_exprs = [
            F.sum(name).alias(name) for name in OVER_RETURNS.names if name not in keys
        ]
        # When order ids increase over time, this range filter lets the scan skip older files.
        movements_df = ledger.read().where(
            F.col("order_id").between(min_order_id, max_order_id)
        )
        balances_df = (
            lookup_join(movements_df, affected_keys_df, keys, "left_semi")
            .groupBy(keys)
            .agg(*agg_exprs)
        )
        new_alerts_df = balances_df.where(F.col("returned_units") > F.col("sold_units"))
        unchanged_alerts_df = lookup_join(
            alerts.read(), affected_keys_df, keys, "left_anti"
        )
        alerts.replace(unchanged_alerts_df.unionByName(new_alerts_df), stream=stream)

    return create_idempotent_writer(
        trans_df, alerts, update_alerts, also_written=[ledger]
    )


def _compute_line_movements(trans_df: DataFrame) -> DataFrame:
    """Aggregate transactions into units sold and returned per original order line."""
    is_return = retail.is_return()
    is_keyed_outbound = retail.is_outbound() & retail.has_key(TRANS)
    is_linked_return = is_return & retail.references_original()
    sale_order_id = F.when(is_return, retail.original_order()).otherwise(
        F.col("order_id")
    )
    sale_line_id = F.when(is_return, retail.original_line()).otherwise(F.col("line_id"))
    return (
        trans_df.where(is_keyed_outbound | is_linked_return)
        .groupBy(sale_order_id.alias("order_id"), sale_line_id.alias("line_id"))
        .agg(
            F.sum(F.when(~is_return, retail.units())).alias("sold_units"),
            F.sum(F.when(is_return, F.abs(retail.units()))).alias("returned_units"),
            F.count_if(is_return).alias("return_lines"),
        )
    )
