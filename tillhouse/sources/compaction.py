"""Compact the small files that frequent small writes leave in a table."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection
from functools import partial

from tillhouse.session import run_concurrently
from tillhouse.sources.folders import Folder
from tillhouse.sources.partitions import assign_partition_names, span_of
from tillhouse.sources.warehouse import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024
# A folder is already compact if its average file size exceeds this fraction of the target size.
COMPACT_SIZE_RATIO = 0.25


def compact_table(
    table: Table,
    partitions: Collection[str] | None = None,
    *,
    min_folders: int = 1,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the small files within each date span, without a shuffle and in a single commit.

    Only spans with at least ``min_folders`` folders are considered. Already compact folders and
    attached external data are left untouched, so the operation is idempotent.
    """
    partitions_by_span = defaultdict(list)
    for name, folder in table.folders.items():
        if folder.startswith(table.home.child("")) and (
            partitions is None or name in partitions
        ):
            partitions_by_span[span_of(name)].append(name)
    eligible_groups = [
        names for names in partitions_by_span.values() if len(names) >= min_folders
    ]
    steps = [
        partial(_compact_partitions, table, names, file_bytes)
        for names in eligible_groups
    ]
    if compacted := dict(filter(None, run_concurrently(table.spark, steps))):
        folders = table.folders_except(
            {name for names in compacted.values() for name in names}
        )
        for folder, (*_, last_partition) in compacted.items():
            # When numbered partitions are merged, the result reuses the last partition's number.
            folders |= (
                {last_partition: folder}
                if last_partition.isdigit()
                else assign_partition_names({span_of(last_partition): folder})
            )
        table.commit(folders)


def _compact_partitions(
    table: Table, names: list[str], file_bytes: int
) -> tuple[str, list[str]] | None:
    """Rewrite the partitions that have small files into one new folder.

    Return the folder and its source partitions, or None if there is at most one file to compact.
    """
    file_sizes = {
        name: Folder(table.spark, table.folders[name]).data_file_sizes()
        for name in names
    }
    to_compact = [
        n
        for n in names
        if sum(file_sizes[n]) <= len(file_sizes[n]) * file_bytes * COMPACT_SIZE_RATIO
    ]
    input_sizes = [size for name in to_compact for size in file_sizes[name]]
    if len(input_sizes) <= 1:
        return None
    df = table.read(to_compact, table.spec.hidden)
    return (
        table.write(df.coalesce(math.ceil(sum(input_sizes) / file_bytes))),
        to_compact,
    )


def count_data_files(table: Table) -> int:
    """Count a table's data files, including superseded files that haven't been deleted yet."""
    folders = [*table.folders.values(), *table.unused_folders()]
    return sum(len(Folder(table.spark, folder).data_file_sizes()) for folder in folders)
