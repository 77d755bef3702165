"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.sources.folders import TemporaryFolder

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, deleted when its scratch scope or the application exits."""
    folder = TemporaryFolder(spark, get_checkpoint_root(spark), f"tillhouse-{label}")
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within this context on exit.

    Long-running jobs must wrap each unit of work in a scope to avoid filling the disk.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate ``rows`` once by writing them to Parquet in shared storage and reading them back."""
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Run :func:`materialize` and also return aggregate metrics observed during the write."""
    observation = Observation()
    aliased_metrics = [metric.alias(f"total_{n}") for n, metric in enumerate(metrics)]
    materialized_df = materialize(rows.observe(observation, *aliased_metrics))
    return materialized_df, [observation.get[f"total_{n}"] for n in range(len(metrics))]
