"""Skew-aware joins between a large table and a lookup table whose size isn't known in advance."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from tillhouse.functions.values import all_of, any_of
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import SALT, find_hot_keys
from tillhouse.sources.scratch import materialize_with_metrics

BROADCAST_LIMIT = "spark.tillhouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_size_cache: WeakKeyDictionary[DataFrame, int | None] = WeakKeyDictionary()


def join_null_safe(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Key columns appear once in the result."""
    aliases = {key: f"_side_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return rows.join(side.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    size_like: DataFrame | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe left, inner, semi or anti join to a lookup table.

    ``side`` must have at most a few rows per key. If it is small enough, it is broadcast to avoid
    shuffling ``rows``. Otherwise both are shuffled, with the hot keys of ``rows`` salted.

    Measuring its size evaluates ``side``. If that is expensive, use :func:`materialize_lookup`, or
    set ``size_like`` to a cheap DataFrame that is at least as large. Hot key detection evaluates
    ``rows``; to avoid that, set ``keys_like`` to a cheap DataFrame with the same key distribution.
    """
    if fits_broadcast(side if size_like is None else size_like):
        return join_null_safe(rows, F.broadcast(side), keys, how)
    # The merge hint stops Spark from auto-broadcasting based on compressed file sizes.
    hot_keys = find_hot_keys(rows if keys_like is None else keys_like, keys)
    salted_side = hot_keys.replicate(side).hint("merge")
    return join_null_safe(hot_keys.scatter(rows), salted_side, [*keys, SALT], how).drop(
        SALT
    )


def fits_broadcast(side: DataFrame) -> bool:
    """Return whether broadcasting is enabled and ``side``, uncompressed, fits the size limit."""
    conf = side.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    size = (
        _size_cache[side]
        if side in _size_cache
        else side.agg(_total_bytes(side)).first()[0]
    )
    return (size or 0) <= int(
        conf.get(BROADCAST_LIMIT, None) or DEFAULT_BROADCAST_LIMIT
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and cache its size, so that joins don't have to measure it."""
    return materialize_lookup_with_totals(rows)[0]


def materialize_lookup_with_totals(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like :func:`materialize_lookup`, but also return aggregates computed during the write."""
    materialized, (size, *values) = materialize_with_metrics(
        rows, _total_bytes(rows), *aggregates
    )
    _size_cache[materialized] = size
    return materialized, values


def materialize_lookups(
    rows: DataFrame, specs: Sequence[tuple[Column, Sequence[str]]]
) -> list[DataFrame]:
    """Materialize one lookup table per (condition, columns) pair, evaluating ``rows`` only once.

    Sizes are cached as in :func:`materialize_lookup`.
    """
    flags = {f"_in_side_{n}": condition for n, (condition, _) in enumerate(specs)}
    cols_by_flag = {flag: names for flag, (_, names) in zip(flags, specs)}
    required_cols = dict.fromkeys(
        name for names in cols_by_flag.values() for name in names
    )
    flagged = (
        rows.withColumns(flags)
        .select(*required_cols, *flags)
        .where(any_of(map(F.col, flags)))
    )
    size_exprs = [
        F.sum(
            F.when(
                F.col(flag),
                _estimate_bytes(F.struct(*names), rows.select(*names).schema),
            )
        )
        for flag, names in cols_by_flag.items()
    ]
    materialized, sizes = materialize_with_metrics(flagged, *size_exprs)
    lookups = [
        materialized.where(flag).select(*names) for flag, names in cols_by_flag.items()
    ]
    _size_cache.update(zip(lookups, sizes))
    return lookups


def _total_bytes(rows: DataFrame) -> Column:
    return F.sum(_estimate_bytes(F.struct("*"), rows.schema))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a row: an eight-byte slot plus any variable-length data."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[f.name], f.dataType) for f in data_type), slot_bytes
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, (ArrayType, MapType)):
        raise TypeError("Explode arrays and maps before looking them up.")
    return (
        slot_bytes + 16
        if isinstance(data_type, DecimalType) and data_type.precision > 18
        else slot_bytes
    )


def join_as_of(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the ``history`` values in effect for its key as of ``time_col``.

    Each ``history`` column other than the keys and time is added, with its latest non-null value at
    or before the row's time. Null times sort first. The history must have a bounded number of
    entries per key, such as one per day.

    Both inputs are unioned, sorted and forward-filled, which avoids join fan-out. Hot keys are
    salted across tasks, with their history replicated to each salt bucket.
    See :func:`lookup_join` for ``keys_like``.
    """
    value_cols = [name for name in history.columns if name not in (*keys, time_col)]
    hot_keys = find_hot_keys(rows if keys_like is None else keys_like, keys)
    events = union_all(
        [
            hot_keys.scatter(rows).withColumn("_is_row", F.lit(True)),
            hot_keys.replicate(history).withColumn("_is_row", F.lit(False)),
        ]
    )
    window = (
        Window.partitionBy(*keys, SALT)
        .orderBy(time_col, "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = events.withColumns(
        {c: F.last(c, ignorenulls=True).over(window) for c in value_cols}
    )
    return filled.where("_is_row").select(*rows.columns, *value_cols)
