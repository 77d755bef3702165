"""Exactly-once streaming sinks for warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.session import with_defaults
from tillhouse.sources.compaction import compact_table
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.upserts import upsert
from tillhouse.sources.warehouse import Table
from tillhouse.tasks import small_tasks

# A stream compacts a date range once its micro-batches have written this many folders to it.
MAX_FOLDERS_PER_RANGE = 16

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamChangedError(RuntimeError):
    """Raised when a table receives batches from a new, reset or outdated checkpoint."""


def with_rocksdb_state_store(spark: SparkSession) -> SparkSession:
    """Return a session that uses the RocksDB state store, unless another provider is configured."""
    return with_defaults(spark, _ROCKSDB_STATE_CONF)


def create_idempotent_writer(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable,
    *,
    also_written: Sequence[Table] = (),
    folders_per_span: int = MAX_FOLDERS_PER_RANGE,
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch(batch_df, stream=batch_marker)`` per new batch.

    The callback must commit the marker together with its rows. On restart, Spark replays the last
    batch unless it was checkpointed as complete, and the marker shows whether the table already
    has it. Batch ids are only meaningful within one checkpoint, so the marker also holds the query
    id, and batches from any other query are rejected; see :func:`forget_stream`.

    After each batch, partitions with too many folders are compacted. Folders written by the stream
    itself are deleted one batch after being replaced, which gives readers time to finish.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_marker = {"id": query_id, "batch": batch_id}
        targets = [table, *also_written]
        if is_batch_committed(table, batch_marker):
            # Force evaluation: a stateful query saves its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        folders_in_use = {
            folder for target in targets for folder in target.folders.values()
        }
        with scratch_scope():
            process_batch(batch_df, stream=batch_marker)
        for target in targets:
            compact_table(target, min_folders=folders_per_span)
            target.free_replaced(folders_in_use)

    checkpoint_dir = table.home.child("stream")
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(write_batch)


def is_batch_committed(table: Table, batch_marker: dict) -> bool:
    """Return whether the batch is committed to the table. Raise on a checkpoint mismatch."""
    if not (last_marker := table.marks.get("stream")):
        return False
    if (
        last_marker["id"] != batch_marker["id"]
        or last_marker["batch"] > batch_marker["batch"]
    ):
        raise StreamChangedError(
            f"{table.spec.name} was fed up to batch {last_marker['batch']} of stream {last_marker['id']}, and "
            f"can't tell which rows of batch {batch_marker['batch']} of stream {batch_marker['id']} it holds. "
            "Restore the checkpoint, or call forget_stream if only new rows will come."
        )
    return last_marker == batch_marker


def forget_stream(*tables: Table) -> None:
    """Clear the tables' batch markers so that they accept a stream with a new checkpoint.

    The new stream's source must contain only rows that are not already in the tables.
    """
    for table in tables:
        table.commit(table.folders, stream=None)


def upsert_into(
    aggregated_df: DataFrame, table: Table, keys: Sequence[str]
) -> DataStreamWriter:
    """Return a writer that upserts the updated rows of a streaming aggregation into ``table``."""
    return create_idempotent_writer(
        aggregated_df, table, partial(upsert, table, keys=keys)
    ).outputMode("update")


def run_available_now(
    writer: DataStreamWriter, size_like: DataFrame | None = None
) -> None:
    """Process all data that has arrived since the last run, then stop.

    A batch is partitioned before the writer receives it. To keep tasks small regardless of the
    backlog, pass a batch read of the stream's source, from the same session, as ``size_like``.
    """
    with nullcontext() if size_like is None else small_tasks(size_like):
        writer.trigger(availableNow=True).start().awaitTermination()
