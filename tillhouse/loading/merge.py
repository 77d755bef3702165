"""Upserts of delivered lines into a raw table, so that corrections replace existing rows.

A merge first finds the rows to replace, reading little more than their key columns. Only the
monthly partitions containing those rows are rewritten, so an insert-only merge rewrites nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.loading.load_log import get_last_load_no, record_load
from tillhouse.loading.loader import parse_load
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import materialize_lookup, materialize_lookup_with_totals
from tillhouse.operators.keys import (
    drop_few,
    anti_join_keys,
    selective_inner_join,
    find_common_keys,
    with_key_flag,
)
from tillhouse.schemas import DELIVERY_ORDER, LINEAGE, Feed
from tillhouse.session import run_concurrently
from tillhouse.sources.delimited import is_valid_line, parse_keyed_lines
from tillhouse.sources.scratch import materialize, materialize_with_metrics
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.tasks import small_tasks

KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge. The ``kept`` and ``applied`` rows together form the merged table.

    ``replaced`` holds the key, the ``noted`` columns and the ``count`` of the replaced rows.
    """

    feed: Feed
    noted: Sequence[str]
    kept: DataFrame
    applied: DataFrame
    replaced: DataFrame

    def rows(self) -> DataFrame:
        """Return the merged table with ``action``, ``source_file`` and ``replaced_rows`` columns.

        A no-op update is reported as 'unchanged' if ``noted`` covers every non-key column, and as
        'updated' otherwise.
        """
        key_cols = list(self.feed.key)
        tracked_values = F.struct(*self.noted)
        aggregates = [F.sum("count").alias("replaced_rows")]
        is_unchanged = F.lit(False)
        if {*key_cols, *self.noted} == set(self.feed.names):
            aggregates += [
                F.min(tracked_values).alias("least"),
                F.max(tracked_values).alias("greatest"),
            ]
            is_unchanged = (F.col("least") == tracked_values) & (
                F.col("greatest") == tracked_values
            )
        action = (
            F.when(F.col("replaced_rows").isNull(), INSERTED)
            .when(is_unchanged, UNCHANGED)
            .otherwise(UPDATED)
        )
        applied = self.applied.join(
            self.replaced.groupBy(*key_cols).agg(*aggregates), key_cols, "left"
        )
        merged = union_all(
            [
                self.kept.withColumn("action", F.lit(KEPT)),
                applied.withColumn("action", action),
            ]
        )
        return merged.select(
            *self.feed.names,
            "action",
            F.col("file_name").alias("source_file"),
            F.coalesce("replaced_rows", F.lit(0)).alias("replaced_rows"),
        )


def latest_per_key(changes: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate by key, keeping the most recently delivered line."""
    # Spark pushes the rank limit below the shuffle, so a hot key adds no extra cost.
    latest_first = Window.partitionBy(*feed.key).orderBy(*map(F.desc, DELIVERY_ORDER))
    ranked = changes.withColumn("rank", F.row_number().over(latest_first))
    return ranked.where(F.col("rank") == 1).drop("rank")


def merge_lines(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, note: Sequence[str] = ()
) -> MergeResult:
    """Upsert the latest delivered line for each key, replacing all stored rows with that key.

    A line delivered before the stored row's source line is ignored, so files can be merged in any
    order. A merge is logged like a load, and lines that are invalid or lack a key are quarantined.
    The commit is atomic, so an interrupted or completed merge is safe to rerun. ``note`` lists the
    columns of the replaced rows to include in the result.
    """
    raw = warehouse.table(feed.table)
    tracked_cols = [name for name in note if name not in feed.key]
    load_no = get_last_load_no(raw) + 1
    parsed, (delivered_days,) = materialize_with_metrics(
        parse_load(lines, feed, load_no, need_key=True), F.collect_set(raw.day())
    )
    latest = latest_per_key(
        parsed.where(is_valid_line()).select(*feed.names, *LINEAGE.names), feed
    )
    (retained_folders, new_folders, replaced), _ = run_concurrently(
        warehouse.spark,
        [
            partial(_apply_merge, raw, feed, latest, delivered_days, tracked_cols),
            partial(record_load, warehouse, feed, parsed, load_no),
        ],
    )
    marks = {} if retained_folders == raw.folders else {"replaced_in": raw.version + 1}
    raw.commit(retained_folders | new_folders, load_no=load_no, **marks)
    applied = raw.scan(new_folders.values(), LINEAGE)
    return MergeResult(
        feed, tracked_cols, raw.read(retained_folders), applied, replaced
    )


def _apply_merge(
    raw: Table,
    feed: Feed,
    latest: DataFrame,
    delivered_days: list[str],
    noted: Sequence[str],
) -> tuple[dict[str, str], dict[str, str], DataFrame]:
    """Write the merged partitions. Return the retained folders, new folders and replaced rows."""
    new_folders = raw.write_spans(latest)
    changes = raw.scan(new_folders.values(), LINEAGE)
    delivery_order = F.struct(*DELIVERY_ORDER)
    incoming_keys = changes.select(*feed.key, delivery_order.alias("offered"))
    # Prune partitions when the date is part of the key, since rows from other days cannot match.
    candidate_partitions = (
        raw.partitions_for(delivered_days) if raw.spec.dated_by in feed.key else None
    )
    matches = selective_inner_join(
        raw.read(candidate_partitions, LINEAGE), incoming_keys, feed.key
    )
    replaced, (affected_days, stale_count) = materialize_lookup_with_totals(
        matches.groupBy(*feed.key, *noted, raw.day().alias("day")).agg(
            F.count("*").alias("count"),
            F.bool_or(delivery_order > F.col("offered")).alias("is_newer"),
        ),
        F.collect_set("day"),
        F.count_if("is_newer"),
    )
    if stale_count:
        stale_keys = replaced.where("is_newer").select(*feed.key)
        superseded_folders = new_folders
        new_folders = raw.write_spans(anti_join_keys(changes, stale_keys))
        raw.discard(superseded_folders.values())
        still_replaced = anti_join_keys(replaced, stale_keys)
        replaced, (affected_days,) = materialize_lookup_with_totals(
            still_replaced, F.collect_set("day")
        )

    drop_replaced_rows = partial(drop_few, side=replaced, keys=feed.key)
    return (
        raw.rewrite(affected_days, drop_replaced_rows, also_move=delivered_days),
        new_folders,
        replaced,
    )


def preview_merge(stored: DataFrame, lines: DataFrame, feed: Feed) -> DataFrame:
    """Count each file's keyed lines that are new, duplicates or corrections of ``stored`` rows.

    This is a dry run. Files cannot distinguish null from ``''``, so the two are treated as equal
    in string columns. Keys are compared first, and full rows only for keys present on both sides.
    """
    incoming = materialize(
        parse_keyed_lines(lines, feed).select("file_name", *feed.names)
    )
    common_keys = find_common_keys(stored, incoming, feed.key)
    with small_tasks(stored):
        matched_stored = materialize_lookup(
            selective_inner_join(stored, common_keys, feed.key).fillna("").distinct()
        )

    matched_incoming = selective_inner_join(incoming, common_keys, feed.key)
    compared = with_key_flag(
        matched_incoming, matched_stored, "is_repeat", keys_like=incoming
    )
    # Count every line as new (+1), then subtract those whose key already exists (-1).
    count_deltas = [
        incoming.select("file_name", F.lit(1).alias("new")),
        compared.select("file_name", F.lit(-1).alias("new"), "is_repeat"),
    ]
    return (
        union_all(count_deltas)
        .groupBy("file_name")
        .agg(
            F.sum("new").alias("new_lines"),
            F.count_if("is_repeat").alias("repeats"),
            F.count_if(~F.col("is_repeat")).alias("corrections"),
        )
    )
