"""Helpers for running NumPy code over Arrow batches in bounded-size chunks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

import tillhouse
from tillhouse.llm.columns import column

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package importable on local workers."""
    _add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def make_batch_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on each batch of values."""
    _add_package_to_worker_path(spark)
    return F.arrow_udf(lambda values: func(values), return_type)


def map_column(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Iterable[Sequence[pa.Array]]],
    output_schema: StructType,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to a column and return the ``keep`` columns followed by the output columns.

    Output columns replace ``keep`` columns of the same name. ``func`` takes a batch of values and
    yields outputs a few rows at a time, which bounds memory when they are much larger than the input.
    """
    output_names = {name.lower() for name in output_schema.names}
    passthrough_cols = [name for name in keep if name.lower() not in output_names]
    input_df = df.select(*map(column, passthrough_cols), input_col).toDF(
        *(f"_{i}" for i in range(len(passthrough_cols) + 1))
    )
    schema = StructType([*input_df.schema.fields[:-1], *output_schema])

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            row_offset = 0
            for results in func(batch.columns[-1]):
                passthrough_arrays = batch.slice(row_offset, len(results[0])).columns[
                    :-1
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, *results], names=schema.names
                )
                row_offset += len(results[0])

    return map_batches(input_df, process_batches, schema).toDF(
        *passthrough_cols, *output_schema.names
    )


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Make this package importable on local workers. Cluster workers get it via ``--py-files``."""
    sc = spark.sparkContext
    import_root = str(Path(tillhouse.__file__).parents[1])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and import_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by a numeric ``key`` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if last_run_start := find_run_starts(batch[key].to_numpy())[-1]:
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        elif pending and pending[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_range(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offset_dtype = np.int64 if is_large_type else np.int32
    end = values.offset + len(values) + 1
    offsets = np.frombuffer(offsets, offset_dtype, end)[values.offset :].astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
