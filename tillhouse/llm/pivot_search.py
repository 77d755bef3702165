"""Hamming distance search over 64-bit fingerprints, using pivot distance tables.

By the triangle inequality, if two fingerprints are within Hamming distance r, their distances to
any third differ by at most r. Each task computes its fingerprints' distances to a set of pivots,
prunes pairs whose distances to any pivot differ by more than r, and verifies the remaining ones.

Pivot distances concentrate around 32, so they are too skewed to partition on. Banding is used
instead: if the bits are split into r + 1 bands, a matching pair agrees on at least one band and
shares that band's bucket. Oversized buckets are split recursively on their unused bits. There are
no false negatives.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import Batches, map_batches, rebatch_by_key
from tillhouse.llm.components import build_star_forest
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    pivots: int = 16,
    bucket_limit: int = 512,
) -> DataFrame:
    """Return edges (``node`` > ``parent``) connecting fingerprints within ``max_distance`` bits.

    The edges have the same connected components as the graph of all matching pairs. Values of
    ``fingerprint`` must be distinct. Each task reduces its pairs to a star forest, so a dense
    cluster yields about one edge per member. ``pivots`` and ``bucket_limit`` affect performance
    only, never the result.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or not 0 < pivots <= FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}, and pivots from 1 to {FINGERPRINT_BITS}"
        )
    buckets = _assign_buckets(
        fingerprints.select("fingerprint"), max_distance + 1, bucket_limit
    )
    search = partial(_search_buckets, pivots=walsh_pivots(pivots), radius=max_distance)
    partitioned = buckets.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(partitioned, search, "node long, parent long")


def walsh_pivots(num_pivots: int) -> np.ndarray:
    """Return pivots with pairwise Hamming distance 32, so distances to them are uncorrelated."""
    bits = (
        np.bitwise_count(np.arange(num_pivots)[:, None] & np.arange(FINGERPRINT_BITS))
        % 2
    )
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def _assign_buckets(fingerprints: DataFrame, num_bands: int, limit: int) -> DataFrame:
    """Replicate each ``fingerprint`` so that every matching pair shares at least one ``bucket``."""
    pending, masks, completed = fingerprints.withColumn("mask_no", F.lit(0)), [0], []
    while True:
        masks = [
            extended for mask in masks for extended in _extend_mask(mask, num_bands)
        ]
        first_mask_no = F.col("mask_no") * num_bands
        mask = F.lit(np.array(masks, np.uint64).view(np.int64))[F.col("mask_no")]
        bucketed = pending.withColumn(
            "mask_no",
            F.explode(F.sequence(first_mask_no, first_mask_no + num_bands - 1)),
        ).withColumn(
            "bucket", F.xxhash64("mask_no", F.col("fingerprint").bitwiseAND(mask))
        )
        unused_bits = FINGERPRINT_BITS - min(mask.bit_count() for mask in masks)
        if unused_bits < num_bands:
            break
        bucket_sizes = bucketed.groupBy("bucket").count()
        oversized, (num_oversized,) = materialize_with_metrics(
            bucket_sizes.where(F.col("count") > limit).select("bucket"), F.count("*")
        )
        if not num_oversized:
            break
        completed.append(lookup_join(bucketed, oversized, ["bucket"], "left_anti"))
        pending = materialize(lookup_join(bucketed, oversized, ["bucket"], "left_semi"))
    return union_all([*completed, bucketed]).select("bucket", "fingerprint")


def _extend_mask(mask: int, num_bands: int) -> list[int]:
    """Split the mask's unset bits into disjoint bands and return one extended mask per band."""
    unused = [1 << bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    return [mask | sum(unused[band::num_bands]) for band in range(num_bands)]


def _search_buckets(batches: Batches, pivots: np.ndarray, radius: int) -> Batches:
    for batch in rebatch_by_key(batches, "bucket"):
        fingerprints = batch["fingerprint"].to_numpy()
        pairs = find_close_pairs(
            batch["bucket"].to_numpy(), fingerprints.view(np.uint64), pivots, radius
        )
        yield pa.record_batch(
            list(build_star_forest(*fingerprints[pairs])), names=["node", "parent"]
        )


def find_close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, pivots: np.ndarray, radius: int
) -> np.ndarray:
    """Return a 2 x N array of index pairs in the same bucket within Hamming distance ``radius``.

    Each bucket is scanned in order of distance to the first pivot, so pairs pruned by that pivot
    are never generated.
    """
    distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort((distances[:, 0], buckets))
    buckets = buckets[order]
    fingerprints = fingerprints[order]
    distances = distances[order]
    left, pairs = np.arange(len(order)), []
    for offset in count(1):
        left = left[left + offset < len(order)]
        within_radius = distances[left + offset, 0] - distances[left, 0] <= radius
        left = left[within_radius & (buckets[left] == buckets[left + offset])]
        candidates = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1) <= radius
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= radius
        ]
        pairs.append(order[np.stack([matches, matches + offset])])
        if not left.size:
            return np.hstack(pairs)
