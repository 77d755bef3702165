"""Find the keys and rows that violate primary and foreign key constraints.

Key comparison is exact and null-safe: null and ``''`` are distinct, and each equals itself.
Violating keys are found first, using only the key columns. When there are few of them, the wide
rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import (
    fits_broadcast,
    join_null_safe,
    lookup_join,
    materialize_lookup,
    materialize_lookups,
)
from tillhouse.tasks import small_tasks

# Bloom filter size in 64-bit words, regardless of key count: 32 MB including the word index.
BLOOM_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class KeyScanResult:
    """Duplicate (``repeated``) and orphan (``unknown``) key values, indexed by key columns."""

    repeated: dict[tuple[str, ...], DataFrame]
    unknown: dict[tuple[str, ...], DataFrame]


def scan_keys(
    rows: DataFrame,
    unique: Sequence[Sequence[str]] = (),
    known: DataFrame | None = None,
) -> KeyScanResult:
    """Find duplicates of each ``unique`` key and values missing from ``known`` in a single scan.

    ``known`` must contain only the foreign key columns.
    """
    unique = [tuple(keys) for keys in unique]
    foreign_keys = [] if known is None else [tuple(known.columns)]
    key_sets = sorted({tuple(sorted(keys)) for keys in unique + foreign_keys})
    key_cols = sorted({name for keys in key_sets for name in keys})
    all_keys_df = rows.select(*key_cols, F.lit(False).alias("_is_known"))
    if foreign_keys:
        all_keys_df = union_all(
            [all_keys_df, known.withColumn("_is_known", F.lit(True))]
        )
    if len(key_sets) == 1:
        grouped = all_keys_df.groupBy(*key_cols)
        grouping_id = F.lit(0)
    else:
        grouped = all_keys_df.groupingSets(key_sets, *key_cols)
        grouping_id = F.grouping_id()
    key_counts_df = grouped.agg(
        grouping_id.alias("_left_out"),
        F.count_if(~F.col("_is_known")).alias("_copies"),
        F.bool_or("_is_known").alias("_has_parent"),
    )

    def in_grouping_set(keys: Sequence[str]) -> Column:
        bits = [1 << n for n, name in enumerate(reversed(key_cols)) if name not in keys]
        return F.col("_left_out") == sum(bits)

    checks = [(in_grouping_set(keys) & (F.col("_copies") > 1), keys) for keys in unique]
    checks += [
        (in_grouping_set(keys) & ~F.col("_has_parent"), keys) for keys in foreign_keys
    ]
    with small_tasks(all_keys_df, fan_out=len(key_sets)):
        violations = materialize_lookups(key_counts_df, checks)
    return KeyScanResult(
        dict(zip(unique, violations)),
        dict(zip(foreign_keys, violations[len(unique) :])),
    )


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], key_scan: KeyScanResult | None = None
) -> DataFrame:
    """Return the keys that occur more than once. A ``key_scan`` covering them avoids a rescan."""
    return (key_scan or scan_keys(rows, unique=[keys])).repeated[tuple(keys)]


def find_orphan_keys(
    rows: DataFrame,
    parent_df: DataFrame,
    keys: Sequence[str],
    key_scan: KeyScanResult | None = None,
) -> DataFrame:
    """Return the keys of ``rows`` missing from ``parent_df``, reusing ``key_scan`` if given."""
    return (key_scan or scan_keys(rows, known=parent_df.select(*keys))).unknown[
        tuple(keys)
    ]


def find_common_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys present in both ``rows`` and ``other_df``."""
    left_df = rows.select(*keys, F.lit(1).alias("_sides"))
    right_df = other_df.select(*keys, F.lit(2).alias("_sides"))
    all_keys_df = (
        left_df.unionByName(right_df)
        .groupBy(*keys)
        .agg(F.bit_or("_sides").alias("_sides"))
    )
    with small_tasks(all_keys_df):
        return materialize_lookup(all_keys_df.where(F.col("_sides") == 3).select(*keys))


def find_duplicate_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence."""
    return lookup_join(rows, find_duplicate_keys(rows, keys), keys, "left_semi")


def orphan_rows(
    rows: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is missing from ``parent_df``."""
    known = parent_df.select(*keys)
    if fits_broadcast(known):
        return join_null_safe(rows, F.broadcast(known), keys, "left_anti")
    return lookup_join(rows, find_orphan_keys(rows, known, keys), keys, "left_semi")


def semi_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, which may have duplicates and is read twice."""
    return lookup_join(
        rows, keys_df.distinct(), keys_df.columns, "left_semi", size_like=keys_df
    )


def anti_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``: the complement of :func:`semi_join_keys`."""
    return lookup_join(
        rows, keys_df.distinct(), keys_df.columns, "left_anti", size_like=keys_df
    )


def selective_inner_join(
    rows: DataFrame, side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`lookup_join` for a low match rate; most unmatched rows skip the shuffle."""
    if fits_broadcast(side):
        return join_null_safe(rows, F.broadcast(side), keys, "inner")
    candidates_df = with_bloom_filter_flag(rows, side.select(*keys), "_suspect").where(
        "_suspect"
    )
    return lookup_join(candidates_df.drop("_suspect"), side, keys, "inner")


def drop_few(rows: DataFrame, side: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti join with ``side``, returning the rows that :func:`selective_inner_join` excludes.

    Most rows are not shuffled, but they may be read twice.
    """
    keys_df = side.select(*keys)
    if fits_broadcast(side):
        return join_null_safe(rows, F.broadcast(keys_df.distinct()), keys, "left_anti")
    flagged_df = with_bloom_filter_flag(rows, keys_df, "_listed")
    candidates_df = flagged_df.where("_listed").drop("_listed")
    # Use a flag because Spark would push an anti join down below the Bloom filter.
    verified_df = with_key_flag(
        candidates_df, keys_df.distinct(), "_listed", size_like=side
    )
    return flagged_df.unionByName(verified_df).where(~F.col("_listed")).drop("_listed")


def with_key_flag(
    rows: DataFrame, keys_df: DataFrame, flag_col: str, **hints: DataFrame
) -> DataFrame:
    """Add ``flag_col``, indicating whether the row's key is in ``keys_df``, which must be distinct.

    ``hints`` accepts the ``size_like`` and ``keys_like`` arguments of :func:`lookup_join`.
    """
    flags_df = keys_df.withColumn(flag_col, F.lit(True))
    hints = {"size_like": keys_df} | hints
    return lookup_join(rows, flags_df, keys_df.columns, **hints).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def with_bloom_filter_flag(
    rows: DataFrame, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key might be in ``keys_df``, without shuffling ``rows``.

    Uses a blocked Bloom filter that sets two bits per key in a single word. With ten million keys
    the false positive rate is about 2.5%. With many more the filter saturates, but it never
    produces false negatives.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 12), BLOOM_FILTER_WORDS).alias("_word")
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(hash_bits, 64).cast("int")
        )
        for hash_bits in (key_hash, F.shiftright(key_hash, 6))
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter_df = keys_df.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    probed_df = rows.select("*", word_index).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    might_contain = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.select(*rows.columns, might_contain.alias(flag_col))
