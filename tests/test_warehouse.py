"""Warehouse table tests: atomic writes that are visible to later sessions and to Spark SQL."""

from __future__ import annotations

import shutil
from importlib import import_module
from pathlib import Path
from pkgutil import walk_packages
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import tillhouse
from tests.support import (
    SimulatedJobFailure,
    reopen_warehouse,
    collect_sorted_rows,
    stopping_before_commit,
    write_parquet,
)
from tillhouse.schemas import LONG, STRING, TableSpec, columns
from tillhouse.session import run_concurrently, with_defaults
from tillhouse.sources.compaction import count_data_files
from tillhouse.sources.folders import Folder
from tillhouse.sources.partitions import PartitionGrain, span_of
from tillhouse.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_root,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import ALL_TABLES

NUMBERS = TableSpec("stages", "numbers", columns(id=LONG))
BATCHES = TableSpec("stages", "batches", columns(id=LONG), appendable=True)
DAYS = TableSpec("stages", "days", columns(id=LONG, day=STRING), dated_by="day")


def ids(df) -> list[int]:
    return [value for (value,) in collect_sorted_rows(df, "id")]


def read_ids_via_sql(warehouse, spec) -> list[int]:
    return ids(
        warehouse.spark.table(f"{warehouse.schema_prefix}{spec.namespace}.{spec.name}")
    )


def test_new_table_is_registered_and_empty(warehouse):
    table = warehouse.table(NUMBERS)
    assert not table.is_written and not table.has_rows()
    assert table.read().dtypes == [("id", "bigint")]
    assert read_ids_via_sql(warehouse, NUMBERS) == []


def test_table_can_be_overwritten_from_its_own_data(spark, warehouse):
    table = warehouse.table(NUMBERS)
    original_df = table.replace(spark.range(2))
    assert read_ids_via_sql(warehouse, NUMBERS) == [0, 1]
    table.replace(table.read().withColumn("id", F.col("id") + 10))
    assert ids(table.read()) == read_ids_via_sql(warehouse, NUMBERS) == [10, 11]
    assert ids(original_df) == [0, 1]


def test_append_overwrites_existing_partition(spark, warehouse):
    table = warehouse.table(BATCHES)
    for partition, start in (("1", 0), ("2", 5), ("2", 7)):
        table.append(spark.range(start, start + 1), partition)
    assert ids(table.read()) == read_ids_via_sql(warehouse, BATCHES) == [0, 7]
    assert ids(table.read(["2"])) == [7]

    table.replace(spark.range(3, 4))
    assert read_ids_via_sql(warehouse, BATCHES) == [3]


@pytest.mark.parametrize("new_catalog", [False, True])
def test_rows_and_commit_metadata_persist_across_sessions(
    spark, warehouse, new_catalog
):
    warehouse.table(BATCHES).append(spark.range(2), "1", colour="red")
    warehouse.table(BATCHES).append(spark.range(2, 3), "2", size=3)
    reopened = reopen_warehouse(warehouse, new_catalog)
    assert reopened.table(BATCHES).marks == {"colour": "red", "size": 3}
    assert (
        ids(reopened.table(BATCHES).read())
        == read_ids_via_sql(reopened, BATCHES)
        == [0, 1, 2]
    )


def test_failed_and_uncommitted_writes_leave_table_unchanged(spark, warehouse):
    table = warehouse.table(NUMBERS)
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).where(F.assert_true(F.col("id") < 8).isNull()))
    with stopping_before_commit(NUMBERS), pytest.raises(SimulatedJobFailure):
        table.replace(spark.range(5))

    reopened_table = reopen_warehouse(warehouse).table(NUMBERS)
    assert ids(reopened_table.read()) == [0]
    assert len(reopened_table.unused_folders()) == 2


def test_concurrent_writer_is_rejected(spark, warehouse):
    first = warehouse.table(NUMBERS)
    second = reopen_warehouse(warehouse).table(NUMBERS)
    first.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second.replace(spark.range(5))
    assert ids(reopen_warehouse(warehouse).table(NUMBERS).read()) == [0]


def test_attached_data_is_never_modified(spark, warehouse, tmp_path):
    path = tmp_path / "given.parquet"
    write_parquet(path, BATCHES.schema, [{"id": 42}])
    original = path.read_bytes()
    table = warehouse.table(BATCHES)
    table.attach(str(path))
    table.append(spark.range(1), "1")
    assert read_ids_via_sql(warehouse, BATCHES) == [0, 42]
    table.replace(spark.range(1))
    assert path.read_bytes() == original


def make_two_month_df(spark, first_id: int = 0):
    day = F.expr("string(20230101 + id % 2 * 100 + id % 3)").alias("day")
    return spark.range(first_id, first_id + 120, numPartitions=12).select("id", day)


def test_replace_is_atomic_for_sql_readers(spark, warehouse, monkeypatch):
    table = warehouse.table(DAYS)
    original_sql = spark.sql
    snapshots = []
    table.replace(make_two_month_df(spark))

    def run_sql_and_snapshot(statement: str):
        result = original_sql(statement)
        snapshots.append(read_ids_via_sql(warehouse, DAYS))
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_snapshot)
    for first_id in (1000, 2000):
        table.replace(make_two_month_df(spark, first_id))
    versions = [list(range(start, start + 120)) for start in (0, 1000, 2000)]
    assert [versions.index(snapshot) for snapshot in snapshots] == [0, 1, 1, 2, 2]


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    warehouse.table(DAYS).replace(make_two_month_df(spark))
    shutil.copytree(warehouse.path.removeprefix("file:"), tmp_path / "copy")
    copy = Warehouse(spark, str(tmp_path / "copy"), warehouse.schema_prefix + "copy_")
    assert (
        ids(copy.table(DAYS).read()) == read_ids_via_sql(copy, DAYS) == list(range(120))
    )
    assert all(str(tmp_path) in path for path in copy.table(DAYS).read().inputFiles())


def test_file_count_depends_on_date_partitions_not_tasks(spark, warehouse):
    table = warehouse.table(DAYS)
    table.replace(make_two_month_df(spark))
    assert count_data_files(table) == 2


def test_table_supports_mixed_monthly_and_daily_partitions(spark, warehouse):
    table = warehouse.table(DAYS)
    table.replace(make_two_month_df(spark))
    monthly_folders, table.grain = set(table.folders.values()), PartitionGrain.DAY
    table.commit(table.rewrite(["20230101"], lambda df: df.where("id > 0")))
    assert monthly_folders < set(table.folders.values())
    matching_partitions = table.partitions_for(["20230101", "20230203"])
    assert sorted(map(span_of, matching_partitions)) == ["20230101", "202302"]
    assert ids(table.read()) == read_ids_via_sql(warehouse, DAYS) == list(range(1, 120))


def test_free_replaced_deletes_only_folders_from_current_run(spark, warehouse):
    warehouse.table(NUMBERS).replace(spark.range(1))
    previous_folders = list(warehouse.table(NUMBERS).folders.values())
    reopened_table = reopen_warehouse(warehouse).table(NUMBERS)
    for size in (2, 3):
        reopened_table.replace(spark.range(size))
    reopened_table.free_replaced()
    assert reopened_table.unused_folders() == previous_folders and ids(
        reopened_table.read()
    ) == [0, 1, 2]


def test_materialize_writes_under_checkpoint_root(spark):
    root = Path(get_checkpoint_root(spark).removeprefix("file:"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(root in Path(f.removeprefix("file:")).parents for f in files)


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope():
        scoped_paths = run_concurrently(
            spark, 2 * [lambda: create_scratch_folder(spark, "step")]
        )
        assert all(Folder(spark, path).exists() for path in scoped_paths)
    outer_path = create_scratch_folder(spark, "after")
    assert not any(Folder(spark, path).exists() for path in scoped_paths)
    assert ids(outer_df) == [0, 1] and Folder(spark, outer_path).exists()


def test_replaced_partitions_are_reported_as_unused(spark, warehouse):
    table = warehouse.table(BATCHES)
    initial_folders = table.write_split(spark.range(4), F.col("id") % 2)
    table.commit(initial_folders)
    table.append(spark.range(1), "0")
    assert table.unused_folders() == [initial_folders["0"]]


def test_every_declared_table_is_listed_once():
    names = [
        module_info.name
        for module_info in walk_packages(tillhouse.__path__, "tillhouse.")
    ]
    modules = [import_module(name) for name in names if name != "tillhouse.__main__"]
    declared = [
        v
        for module in modules
        for v in vars(module).values()
        if isinstance(v, TableSpec)
    ]
    assert all(spec in ALL_TABLES for spec in declared)
    assert len({(spec.namespace, spec.name) for spec in ALL_TABLES}) == len(ALL_TABLES)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_session_config_overrides_defaults(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    defaults = {
        "spark.sql.shuffle.partitions": "6",
        "spark.sql.files.minPartitionNum": "7",
    }
    derived_session = with_defaults(session, defaults)
    assert [derived_session.conf.get(key) for key in defaults] == ["5", "7"]
    assert session.conf.get("spark.sql.files.minPartitionNum") is None
