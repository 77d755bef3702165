"""Split a job into tasks whose size is independent of the job's input size.

Spark sizes tasks by compressed bytes. A transaction takes about 11 bytes in Parquet and over 300 in
a hash table or a sort, so a task that reads the default 128 MB would need gigabytes of memory.
"""

from __future__ import annotations

import math
import re
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_INPUT_BYTES_KEY = "spark.tillhouse.taskInputBytes"
DEFAULT_TASK_INPUT_BYTES = 8 * 1024 * 1024

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Spark reports a size above this threshold for sources without size statistics.
_UNKNOWN_SIZE = 1 << 50

# Converts the ``TASK_INPUT_BYTES_KEY`` setting into a target row count per task.
_BYTES_PER_ROW = 16
# Partitions up to this multiple of the target row count aren't worth a shuffle.
_TASK_SIZE_TOLERANCE_FACTOR = 3
# Shuffle chunks of consecutive rows, which aggregate and compress better than individual rows.
_CHUNKS_PER_TASK = 256


@dataclass
class _TaskSizingState:
    """Per-session state: active context count, maximum input size and fan-out, original config."""

    count: int = 0
    size: int = 0
    fan_out: int = 1
    own: dict[str, str | None] = field(default_factory=dict)
    usual: dict[str, int] = field(default_factory=dict)


_conf_lock = threading.Lock()
_open: dict[SparkSession, _TaskSizingState] = {}


@contextmanager
def small_tasks(rows: DataFrame, fan_out: int = 1) -> Iterator[None]:
    """Limit task size within this context, scaling the task count to the source size of ``rows``.

    Lowers the size limits in the DataFrame's session config, keeping any that are already lower.
    Contexts may be nested or concurrent. The largest input then determines the settings, and the
    original config is restored when the last context exits.

    If the actions produce ``fan_out`` rows per input row, task size is divided by that factor.
    """
    spark = rows.sparkSession
    source_bytes = _get_source_bytes(rows)
    with _conf_lock:
        state = _open.setdefault(spark, _TaskSizingState())
        state.count += 1
    try:
        with _conf_lock:
            if source_bytes > state.size or fan_out > state.fan_out:
                state.size, state.fan_out = max(source_bytes, state.size), max(
                    fan_out, state.fan_out
                )
                _apply_task_size_limits(spark, state)
        yield
    finally:
        with _conf_lock:
            state.count -= 1
            if not state.count:
                for key, value in _open.pop(spark).own.items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def repartition_if_needed(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repartition ``rows`` evenly if :func:`small_tasks` can't make its partitions small enough.

    A task reads a whole row group, and Parquet's default 128 MB holds over ten million transactions.
    Rows are therefore counted per partition first, which reads no columns for a stored table.

    ``by`` lists columns that distinguish the rows, used as partitioning keys. If it is empty, rows
    are partitioned by position. They must then be read directly from files, so that a retried task
    sees them in the same order.
    """
    if not needs_repartition(rows):
        return rows
    with small_tasks(rows):
        partition_counts = rows.groupBy(F.spark_partition_id()).count()
        max_partition_rows, total_rows = partition_counts.agg(
            F.max("count"), F.sum("count")
        ).first()
    rows_per_task = get_rows_per_task(rows.sparkSession)
    if (
        not total_rows
        or max_partition_rows <= _TASK_SIZE_TOLERANCE_FACTOR * rows_per_task
    ):
        return rows
    chunk_id = F.expr(
        f"monotonically_increasing_id() div {math.ceil(rows_per_task / _CHUNKS_PER_TASK)}"
    )
    return rows.repartition(math.ceil(total_rows / rows_per_task), *(by or [chunk_id]))


def needs_repartition(rows: DataFrame) -> bool:
    """Return whether the source files of ``rows`` exceed the per-task input limit."""
    task_input_bytes = _get_task_input_bytes(rows.sparkSession)
    return bool(task_input_bytes) and _get_source_bytes(rows) > task_input_bytes


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return math.ceil(_get_task_input_bytes(spark) / _BYTES_PER_ROW)


def get_original_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's settings without any :func:`small_tasks` overrides."""
    with _conf_lock:
        settings = spark.conf.getAll | _open.get(spark, _TaskSizingState()).own
    return {key: value for key, value in settings.items() if value is not None}


def get_num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(
        spark.conf.get(_INITIAL_PARTITION_NUM_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def _apply_task_size_limits(spark: SparkSession, state: _TaskSizingState) -> None:
    """Apply task size limits to the session config.

    Does nothing if the input is far below the per-task limit or ``TASK_INPUT_BYTES_KEY`` is set to 0.
    """
    conf = spark.conf
    task_input_bytes = _get_task_input_bytes(spark)
    if not task_input_bytes or state.size <= task_input_bytes // 8:
        return
    # Shuffle data compresses less well. Parallelize even a small load, or one core would write
    # all rows for its month. The file open cost keeps its default ratio to the task size.
    bytes_per_core = max(
        state.size // spark.sparkContext.defaultParallelism, task_input_bytes // 16
    )
    limits = {
        _MAX_PARTITION_BYTES_KEY: task_input_bytes,
        _ADVISORY_PARTITION_SIZE_KEY: 2 * min(task_input_bytes, bytes_per_core),
        _OPEN_COST_KEY: task_input_bytes // 32,
    }
    state.usual = state.usual or {
        key: _parse_byte_size(conf.get(key)) for key in limits
    }
    limits = {key: min(limit, state.usual[key]) for key, limit in limits.items()}
    settings = {key: math.ceil(limit / state.fan_out) for key, limit in limits.items()}
    settings[_INITIAL_PARTITION_NUM_KEY] = max(
        2 * state.size * state.fan_out // task_input_bytes,
        get_num_shuffle_partitions(spark),
    )
    for key, value in settings.items():
        state.own.setdefault(key, conf.get(key, None))
        conf.set(key, str(value))


def _get_task_input_bytes(spark: SparkSession) -> int:
    return _parse_byte_size(
        spark.conf.get(TASK_INPUT_BYTES_KEY, None) or str(DEFAULT_TASK_INPUT_BYTES)
    )


def _get_source_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files of ``rows``, using Spark's existing file listing."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def _parse_byte_size(setting: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", setting.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
