"""Warehouse tables stored as plain Parquet with atomic commits.

Spark's overwrite mode deletes the old files first, and its append mode exposes new files one by
one. Neither is safe if a job is killed mid-write. Instead, each change is written to a new folder,
a small commit manifest lists the folders that make up the table, and the catalog is pointed at
them. Files not listed in a manifest are not part of the table, so incomplete writes are never read
and a job can rewrite a table it is reading. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.operators.frames import create_empty_df, union_all
from tillhouse.schemas import TableSpec
from tillhouse.sources.catalog import ensure_catalog_entry, ensure_schema
from tillhouse.sources.folders import Folder, UniqueFolder
from tillhouse.sources.partitions import (
    ANY_DAY,
    PartitionGrain,
    assign_partition_names,
    day_key_sql,
    filter_days_in_partition,
    in_date_ranges_sql,
    get_excluded_ranges,
    span_of,
    exclude_ranges,
)
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.tasks import small_tasks

# The partition that holds all rows of a table with a single folder.
BASE_PARTITION = "0"

PARTITION_GRAIN_KEY = "spark.tillhouse.partitionGrain"


class Table:
    """A versioned warehouse table.

    ``folders`` maps partition names to storage paths. ``marks`` holds small metadata values
    committed with the data, such as the last batch applied; each persists until overwritten.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, root: str, schema_name: str
    ):
        self.spark = spark
        self.spec = spec
        self.home = Folder(spark, f"{root}/{spec.namespace}/{spec.name}")
        self.grain = PartitionGrain(
            spark.conf.get(PARTITION_GRAIN_KEY, None) or PartitionGrain.MONTH
        )
        self.version = 0
        self.folders: dict[str, str] = {}
        self.marks: dict[str, Any] = {}
        self._root = root
        self._written: list[UniqueFolder] = []
        self._scans: dict[tuple, DataFrame] = {}
        self._entry = ensure_catalog_entry(
            spark, schema_name, spec, self.home.child("empty")
        )
        if manifests := self.home.names("commit-*.json"):
            self._switch_to(**json.loads(self.home.read_note(manifests[-1])))

    @property
    def is_written(self) -> bool:
        """Whether any write has been committed, even an empty one."""
        return self.version > 0

    def has_rows(self) -> bool:
        return bool(self.folders) and not self.read().isEmpty()

    def read(
        self,
        partitions: Collection[str] | None = None,
        also: Collection[StructField] = (),
    ) -> DataFrame:
        """Read a snapshot of all or selected partitions, unaffected by later writes.

        ``also`` selects stored columns outside the declared schema, such as lineage columns.
        """
        filters = self._conditions(
            p for p in self.folders if partitions is None or p in partitions
        )
        unfiltered_df = self.scan(
            [folder for folder, predicate in filters.items() if not predicate], also
        )
        filtered_dfs = [
            self.scan([f], also).where(predicate)
            for f, predicate in filters.items()
            if predicate
        ]
        return union_all([unfiltered_df, *filtered_dfs])

    def scan(
        self, folders: Collection[str], also: Collection[StructField] = ()
    ) -> DataFrame:
        """Read folders written for this table, whether committed or not."""
        schema = StructType([*self.spec.schema, *also])
        if not folders:
            return create_empty_df(self.spark, schema)
        # Folders are immutable, so reuse the scan to avoid listing their files on every read.
        cache_key = tuple(folders), tuple(schema.names)
        if (df := self._scans.get(cache_key)) is None:
            df = self._scans[cache_key] = self.spark.read.schema(schema).parquet(
                *folders
            )
        return df

    def day(self) -> Column:
        """Return the day key that determines a row's partition."""
        return (
            F.expr(day_key_sql(self.spec.dated_by))
            if self.spec.dated_by
            else F.lit(ANY_DAY)
        )

    def span(self) -> Column:
        """Return the date range of a new row's target partition."""
        return F.substring(self.day(), 1, self.grain.digits)

    def partitions_for(self, days: Collection[str]) -> set[str]:
        """Return the partitions that may contain rows with any of these :meth:`day` values."""
        return {
            partition
            for partition in self.folders
            if filter_days_in_partition(partition, days)
        }

    def replace(self, rows: DataFrame, **marks: Any) -> DataFrame:
        """Overwrite the table and return its new contents."""
        folders = (
            self.write_spans(rows)
            if self.spec.dated_by
            else {BASE_PARTITION: self.write(rows)}
        )
        self.commit(folders, replaced_in=self.version + 1, **marks)
        return self.read()

    def append(self, rows: DataFrame, partition: str, **marks: Any) -> DataFrame:
        """Append rows as one partition and return it. A retry overwrites that partition."""
        self.commit(self.folders | {partition: self.write(rows)}, **marks)
        return self.read([partition])

    def attach(self, path: str) -> None:
        """Use existing Parquet data as the table's contents, without ever modifying the source.

        A folder is referenced in place; a job that replaces one of its rows copies that row's month
        out of it. A single file is copied immediately because the catalog only accepts folders.
        """
        if (source := Folder(self.spark, path)).exists():
            self.commit({BASE_PARTITION: source.path}, replaced_in=self.version + 1)
        else:
            self.replace(self.scan([path]))

    def write(self, rows: DataFrame) -> str:
        """Write rows to a new, uncommitted folder and return its path."""
        target = self._new_folder()
        with small_tasks(rows):
            self._conform(rows).write.parquet(target.path)
        return target.path

    def write_split(self, rows: DataFrame, partition_expr: Column) -> dict[str, str]:
        """Write rows in one pass to a new, uncommitted folder per value of ``partition_expr``.

        ``partition_expr`` must have bounded cardinality and produce plain words or numbers.
        """
        target = self._new_folder()
        output_df = self._conform(rows).withColumn("part", partition_expr)
        with small_tasks(rows):
            output_df.write.partitionBy("part").parquet(target.path)
        return {
            name.removeprefix("part="): target.child(name)
            for name in target.names("part=*")
        }

    def write_spans(
        self,
        rows: DataFrame,
        date_range: Column | None = None,
        *,
        dealt_by: str | None = None,
    ) -> dict[str, str]:
        """Write rows as new partitions, with file counts that scale with partition size.

        If rows are already partitioned by date range, name that column in ``dealt_by`` to skip the
        shuffle.
        """
        rows = (
            rows.withColumnRenamed(dealt_by, "part")
            if dealt_by
            else self._gathered(rows, date_range)
        )
        return assign_partition_names(self.write_split(rows, F.col("part")))

    def rewrite(
        self,
        days: Collection[str],
        filter_rows: Callable[[DataFrame], DataFrame],
        also_move: Collection[str] = (),
    ) -> dict[str, str]:
        """Rewrite the date ranges of ``days`` with ``filter_rows`` and return the new ``folders``.

        Rows already partitioned by date range are rewritten without rebalancing. A coarser
        partition, such as attached history, keeps its files; only the affected ranges are copied
        out and excluded from it. Since that requires a scan, the ranges of ``also_move`` are moved
        in the same pass.
        """
        affected_partitions = self.partitions_for(days)
        folders = self.folders_except(affected_partitions)
        output_dfs = []
        digits = self.grain.digits if self.spec.dated_by else 0
        coarse_partitions = {
            partition
            for partition in affected_partitions
            if len(span_of(partition)) < digits
        }
        for partition in coarse_partitions:
            date_ranges = {
                day[:digits]
                for day in filter_days_in_partition(partition, {*days, *also_move})
            }
            moved_df = self.read([partition], self.spec.hidden).where(
                self.span().isin(*date_ranges)
            )
            output_dfs.append(self._gathered(filter_rows(moved_df)))
            folders[exclude_ranges(partition, date_ranges)] = self.folders[partition]
        if aligned_partitions := affected_partitions - coarse_partitions:
            retained_df = filter_rows(self.read(aligned_partitions, self.spec.hidden))
            output_dfs.append(retained_df.withColumn("part", self.span()))
        new_folders = (
            self.write_split(union_all(output_dfs), F.col("part")) if output_dfs else {}
        )
        return folders | assign_partition_names(new_folders)

    def commit(self, folders: Mapping[str, str], **marks: Any) -> None:
        """Atomically switch the table to these folders. Fails if another writer committed first."""
        relative_paths = {
            p: _rebase_path(folder, self._root, ".") for p, folder in folders.items()
        }
        state = {
            "version": self.version + 1,
            "folders": relative_paths,
            "marks": self.marks | marks,
        }
        self.home.add_note(f"commit-{state['version']:010d}.json", json.dumps(state))
        self._switch_to(**state)

    def folders_except(self, partitions: Collection[str]) -> dict[str, str]:
        """Return ``folders`` without the given partitions, for rewriting or dropping them."""
        return {p: folder for p, folder in self.folders.items() if p not in partitions}

    def unused_folders(self, used_elsewhere: Collection[str] = ()) -> list[str]:
        """List folders left by superseded or incomplete writes from this or earlier runs."""
        data_folders = [
            Folder(self.spark, self.home.child(name))
            for name in self.home.names("data-*")
        ]
        return [
            path
            for folder in data_folders
            for path in self._unused(folder, used_elsewhere)
        ]

    def free_replaced(self, used_elsewhere: Collection[str] = ()) -> None:
        """Delete unused folders written by this instance. Do not call while it is writing.

        Folders from earlier runs are left to the operator, who knows if they still have readers.
        """
        self._free(list(self._written), used_elsewhere)

    def discard(self, folders: Collection[str]) -> None:
        """Delete the uncommitted output of the partitioned write that produced these folders."""
        parents = {folder.rpartition("/")[0] for folder in folders}
        self._free(
            [
                data_folder
                for data_folder in self._written
                if data_folder.path in parents
            ],
            (),
        )

    def _free(
        self, data_folders: list[UniqueFolder], used_elsewhere: Collection[str]
    ) -> None:
        for data_folder in data_folders:
            unused = self._unused(data_folder, used_elsewhere)
            if unused == [data_folder.path]:
                data_folder.remove()
                self._written.remove(data_folder)
            else:
                for folder in unused:
                    data_folder.remove_child(folder.rpartition("/")[2])

    def _unused(
        self, data_folder: Folder, used_elsewhere: Collection[str]
    ) -> list[str]:
        in_use = {*self.folders.values(), *used_elsewhere}
        if data_folder.path in in_use:
            return []
        paths = [data_folder.child(name) for name in data_folder.names("part=*")]
        return (
            [p for p in paths if p not in in_use]
            if in_use.intersection(paths)
            else [data_folder.path]
        )

    def _new_folder(self) -> UniqueFolder:
        self._written.append(folder := UniqueFolder(self.spark, self.home.path, "data"))
        return folder

    def _gathered(self, rows: DataFrame, date_range: Column | None = None) -> DataFrame:
        keyed_df = rows.withColumn(
            "part", self.span() if date_range is None else date_range
        )
        return keyed_df.hint("rebalance", "part") if self.spec.dated_by else keyed_df

    def _switch_to(
        self, version: int, folders: Mapping[str, str], marks: dict[str, Any]
    ) -> None:
        self.version, self.marks, self._scans = version, marks, {}
        self.folders = {
            p: _rebase_path(folder, ".", self._root) for p, folder in folders.items()
        }
        self._entry.point_at(self._conditions(self.folders))

    def _conditions(self, partitions: Iterable[str]) -> dict[str, str | None]:
        """Map each partition's folder to a SQL filter that drops its excluded ranges, or None."""
        excluded = {
            self.folders[partition]: get_excluded_ranges(partition)
            for partition in partitions
        }
        return {
            folder: (
                f"NOT ({in_date_ranges_sql(self.spec.dated_by, date_ranges)})"
                if date_ranges
                else None
            )
            for folder, date_ranges in excluded.items()
        }

    def _conform(self, rows: DataFrame) -> DataFrame:
        input_schema = rows.schema
        mismatched_fields = [
            f for f in self.spec.schema if input_schema[f.name].dataType != f.dataType
        ]
        return rows.withColumns(
            {f.name: F.col(f.name).cast(f.dataType) for f in mismatched_fields}
        )


def _rebase_path(path: str, old_root: str, new_root: str) -> str:
    """Replace a path's root. Manifests use relative paths so a warehouse can be copied or moved."""
    return (
        new_root + path.removeprefix(old_root)
        if path.startswith(f"{old_root}/")
        else path
    )


class Warehouse:
    """A collection of tables stored under one shared folder.

    ``schema_prefix`` is prepended to SQL schema names so that several warehouses can share a
    catalog: with ``"test_"``, the mart is ``test_stages.mview_weekly_sales``.
    """

    def __init__(self, spark: SparkSession, path: str, schema_prefix: str = ""):
        self.spark = spark
        self.path = Folder(spark, path).path
        self.schema_prefix = schema_prefix
        self._schemas: set[str] = set()
        self._tables: dict[str, Table] = {}
        self._opening = threading.Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder, with a unique schema prefix."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"tmp_{uuid.uuid4().hex[:12]}_",
        )

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists in storage."""
        return Folder(self.spark, f"{self.path}/{spec.namespace}/{spec.name}").exists()

    def table(self, spec: TableSpec) -> Table:
        """Open a table at its latest committed version, creating the schema and table if absent."""
        schema_name = self.schema_prefix + spec.namespace
        schema_path = f"{self.path}/{spec.namespace}"
        path = f"{schema_path}/{spec.name}"
        with self._opening:
            if schema_name not in self._schemas:
                ensure_schema(self.spark, schema_name, schema_path)
                self._schemas.add(schema_name)
            if path not in self._tables:
                self._tables[path] = Table(self.spark, spec, self.path, schema_name)
            return self._tables[path]
