"""Upsert into a stored table at a cost that scales with the change set."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, materialize_lookup_with_totals
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Table


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame] | None = None,
    **marks: Any,
) -> None:
    """Upsert ``changes`` into a date-partitioned table. Both must have one row per key.

    ``combine`` merges a key's incoming and existing rows; by default the incoming row replaces the
    existing one. Only those rows are shuffled. Partitions with matched rows are rewritten without
    them and all others are untouched, so an insert-only batch rewrites nothing.
    """
    if not table.folders:
        table.commit(table.write_spans(changes), **marks)
        return
    changes, (days,) = materialize_lookup_with_totals(
        changes, F.collect_set(table.day())
    )
    candidates_df = table.read(
        table.partitions_for(days) if table.spec.dated_by in keys else None
    )
    matched_df = lookup_join(
        candidates_df, changes.select(*keys), keys, "left_semi", size_like=changes
    )
    matched_df, (matched_days,) = materialize_lookup_with_totals(
        matched_df, F.collect_set(table.day())
    )

    def exclude_matched(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, matched_df.select(*keys), keys, "left_anti", size_like=matched_df
        )

    merged_df = (
        combine(changes.unionByName(matched_df))
        if combine and matched_days
        else changes
    )
    steps = [
        partial(table.rewrite, matched_days, exclude_matched),
        partial(table.write_spans, merged_df),
    ]
    retained_folders, new_folders = run_concurrently(table.spark, steps)
    table.commit(retained_folders | new_folders, **marks)
