"""Register warehouse tables in the Spark catalog so that they can be queried with SQL.

The tables are external: the catalog only references folders and never owns or deletes files.
Each change is published atomically by one statement, so a query sees either old or new data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tillhouse.schemas import TableSpec
from tillhouse.sources.folders import Folder


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_schema(spark: SparkSession, name: str, location: str) -> None:
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{name}` LOCATION {_quote_sql_string(location)}"
        )


def ensure_catalog_entry(
    spark: SparkSession, schema_name: str, spec: TableSpec, empty_folder: str
) -> SingleFolderEntry | MultiFolderEntry:
    """Return a table's catalog entry, creating it with the declared schema if it doesn't exist."""
    entry_cls = (
        MultiFolderEntry if spec.appendable or spec.dated_by else SingleFolderEntry
    )
    return entry_cls(spark, schema_name, spec, empty_folder)


def _create_table_if_absent(
    spark: SparkSession, name: str, spec: TableSpec, partitioning: str, folder: str
) -> bool:
    """Create an empty external table if it doesn't exist, and return whether it was created."""
    if spark.catalog.tableExists(name):
        return False
    Folder(spark, folder).create()
    columns_ddl = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {partitioning} "
        f"LOCATION {_quote_sql_string(folder)}"
    )
    return True


class SingleFolderEntry:
    """An external table that is updated by setting its location to each new folder."""

    def __init__(
        self, spark: SparkSession, schema_name: str, spec: TableSpec, empty_folder: str
    ):
        self._spark = spark
        self._empty_folder = empty_folder
        self._name = f"`{schema_name}`.`{spec.name}`"
        _create_table_if_absent(spark, self._name, spec, "", empty_folder)

    def point_at(self, folders: Mapping[str, str | None]) -> None:
        location = next(iter(folders), self._empty_folder)
        self._spark.sql(
            f"ALTER TABLE {self._name} SET LOCATION {_quote_sql_string(location)}"
        )


class MultiFolderEntry:
    """A view over the active partitions of the backing table ``<name>_folders``.

    New folders are added as partitions first, then published atomically by replacing the view.
    """

    def __init__(
        self, spark: SparkSession, schema_name: str, spec: TableSpec, empty_folder: str
    ):
        self._spark = spark
        self._view = f"`{schema_name}`.`{spec.name}`"
        self._table = f"`{schema_name}`.`{spec.name}_folders`"
        self._columns = ", ".join(f"`{name}`" for name in spec.names)
        self._registered: set[str] = set()
        if _create_table_if_absent(
            spark, self._table, spec, "PARTITIONED BY (folder string)", empty_folder
        ):
            self._show(set())
        else:
            partitions = spark.sql(f"SHOW PARTITIONS {self._table}").collect()
            self._shown = self._registered = {
                row.partition.partition("=")[2] for row in partitions
            }

    def point_at(self, folders: Mapping[str, str | None]) -> None:
        """Point the view at ``folders``, filtering each by its optional SQL predicate."""
        folders_by_key = {
            hashlib.sha256(folder.encode()).hexdigest()[:20]: folder
            for folder in folders
        }
        if new_keys := folders_by_key.keys() - self._registered:
            add_clauses = (
                f"{_partition_clause(key)} LOCATION {_quote_sql_string(folders_by_key[key])}"
                for key in new_keys
            )
            self._spark.sql(
                f"ALTER TABLE {self._table} ADD IF NOT EXISTS {' '.join(add_clauses)}"
            )
        # Retain the previous view's partitions for one more update, as a query may be starting.
        stale_keys = self._registered - self._shown - folders_by_key.keys()
        predicates = [
            f"(folder != '{k}' OR {folders[f]})"
            for k, f in folders_by_key.items()
            if folders[f]
        ]
        self._show(set(folders_by_key), predicates)
        if stale_keys:
            drop_clauses = ", ".join(map(_partition_clause, stale_keys))
            self._spark.sql(f"ALTER TABLE {self._table} DROP IF EXISTS {drop_clauses}")
        self._registered = (self._registered | new_keys) - stale_keys

    def _show(self, keys: set[str], predicates: Sequence[str] = ()) -> None:
        partition_filter = (
            f"folder IN ({', '.join(map(_quote_sql_string, sorted(keys)))})"
            if keys
            else "false"
        )
        condition = " AND ".join([partition_filter, *predicates])
        query = f"SELECT {self._columns} FROM {self._table} WHERE {condition}"
        self._spark.sql(f"CREATE OR REPLACE VIEW {self._view} AS {query}")
        self._shown = keys


def _partition_clause(key: str) -> str:
    return f"PARTITION (folder = {_quote_sql_string(key)})"
