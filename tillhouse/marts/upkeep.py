"""Incremental maintenance of the sales mart, without reaggregating the full history."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.loading.load_log import LoadCounts, get_last_load_no
from tillhouse.loading.loader import load_new_files
from tillhouse.loading.merge import merge_lines
from tillhouse.marts.sales import (
    KEPT,
    MART,
    MART_KEYS,
    build_mart,
    to_line_amounts,
    get_raw_table_state,
    sum_amounts,
    aggregate_sales,
)
from tillhouse.operators.joins import lookup_join, materialize_lookup_with_totals
from tillhouse.schemas import LINEAGE, LONG, TRANS
from tillhouse.session import run_concurrently
from tillhouse.sources.upserts import upsert
from tillhouse.sources.warehouse import Table, Warehouse

EXTENDED = "extended"


class MartWriterError(RuntimeError):
    """Raised when a mart fed by a stream is updated from the raw table, or vice versa."""


def add_amounts(mart: Table, amounts: DataFrame, **marks: Any) -> None:
    """Add :func:`to_line_amounts` rows to the stored totals, reaggregating only affected groups."""
    upsert(mart, sum_amounts(amounts), MART_KEYS, sum_amounts, **marks)


def catch_up(warehouse: Warehouse) -> str:
    """Sync the mart with the raw table, and return 'kept', 'extended' or 'built'.

    The last aggregated load is checkpointed in the same commit as the totals, so no load is counted
    twice. A full rebuild runs only if the mart is missing or raw rows have been replaced since the
    checkpoint.
    """
    raw_table = warehouse.table(TRANS.table)
    mart = _get_synced_mart(warehouse)
    checkpoint = mart.marks.get("summed", {})
    current_state = get_raw_table_state(raw_table)
    if checkpoint.get("replaced_in") != current_state["replaced_in"]:
        return build_mart(warehouse)
    new_partitions = raw_table.folders.keys() - set(checkpoint["partitions"])
    if not new_partitions or checkpoint["load_no"] == get_last_load_no(raw_table):
        return KEPT
    # A compacted partition has a new name but may contain loads that were already aggregated.
    new_rows = raw_table.read(new_partitions, LINEAGE).where(
        F.col("load_no").cast(LONG) > checkpoint["load_no"]
    )
    add_amounts(mart, to_line_amounts(new_rows), summed=current_state)
    return EXTENDED


def add_deliveries(warehouse: Warehouse, lines: DataFrame) -> LoadCounts:
    """Load new transaction files, identified by name, and add their rows to the mart."""
    _get_synced_mart(warehouse)
    counts = load_new_files(warehouse, TRANS, lines)
    catch_up(warehouse)
    return counts


def restate(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Merge corrections into the raw table, then rebuild and return the affected days of the mart.

    A correction affects its own day and the day of each row it replaces. Amounts are read only
    from the raw partitions for those days. If the job stops after the merge, the next
    :func:`catch_up` detects the change to the raw table and brings the mart back in sync.
    """
    catch_up(warehouse)
    raw_table = warehouse.table(TRANS.table)
    mart = warehouse.table(MART)
    day_cols = ["fscldt_id"]
    merge_result = merge_lines(warehouse, TRANS, lines, note=day_cols)
    affected_days = (
        merge_result.applied.select(day_cols)
        .union(merge_result.replaced.select(day_cols))
        .distinct()
    )
    days_lookup, (day_keys,) = materialize_lookup_with_totals(
        affected_days, F.collect_set(mart.day())
    )

    def rebuild_affected_days() -> dict[str, str]:
        transactions = lookup_join(
            raw_table.read(raw_table.partitions_for(day_keys)),
            days_lookup,
            day_cols,
            "left_semi",
        )
        return mart.write_spans(aggregate_sales(transactions))

    def retain_unaffected_days() -> dict[str, str]:
        return mart.rewrite(
            day_keys, lambda df: lookup_join(df, days_lookup, day_cols, "left_anti")
        )

    rebuilt_folders, retained_folders = run_concurrently(
        warehouse.spark, [rebuild_affected_days, retain_unaffected_days]
    )
    mart.commit(
        retained_folders | rebuilt_folders, summed=get_raw_table_state(raw_table)
    )
    return mart.scan(rebuilt_folders.values())


def _get_synced_mart(warehouse: Warehouse) -> Table:
    mart = warehouse.table(MART)
    if mart.is_written and mart.marks.get("summed") is None:
        raise MartWriterError(
            "a stream has added to the mart, so it isn't known which raw rows it holds; "
            "rebuild it to let it follow the raw table again"
        )
    return mart
