"""Suffix array construction for one shard's bytes, using two-stage sort (Itoh and Tanaka, 1999).

Only S-type suffixes (those smaller than the next suffix) are sorted by comparison. Each remaining
L-type suffix is a byte followed by a smaller suffix, so their order is induced in a single scan
over the first-byte buckets.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.batches import lengths_to_offsets, ragged_range, find_run_starts

_PAIRS_PER_BATCH = 4096


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array. Suffixes with the same first ``depth`` bytes may be in any order."""
    if not len(data):
        return np.empty(0, np.int64)
    run_starts = find_run_starts(data)
    run_lengths = np.diff(run_starts, append=len(data))
    is_s_type = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    s_suffixes = _sort_directly(
        data, np.flatnonzero(np.repeat(is_s_type, run_lengths)), depth
    )
    return _induced_sort(data, s_suffixes, equal_before=ragged_range(0, run_lengths))


def _sort_directly(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    # Presorting on the first eight bytes as a uint64 is cheap and speeds up the string sort.
    starts = starts[
        np.argsort(_prefix_view(data, 8)[starts].view(">u8").ravel().astype(np.uint64))
    ]
    keys = _prefix_view(data, depth)[starts].view(f"S{depth}").ravel()
    return starts[np.argsort(keys, kind="stable")]


def _induced_sort(
    data: np.ndarray, s_suffixes: np.ndarray, equal_before: np.ndarray
) -> np.ndarray:
    """Induce the full suffix order from the sorted S-type suffixes at the end of each bucket."""
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_offsets = lengths_to_offsets(np.bincount(data[s_suffixes], minlength=256))
    order = np.empty(len(data), np.int64)
    next_free = bucket_offsets[:-1].copy()

    def append_to_buckets(starts: np.ndarray) -> None:
        first_bytes = data[starts]
        counts = np.bincount(first_bytes, minlength=256)
        order[ragged_range(next_free, counts)] = starts[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    append_to_buckets(np.array([len(data) - 1]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Each suffix already in the bucket ends a run of this byte. A sequential scan would walk
        # those runs backwards, round-robin, one byte at a time; sorting by step vectorizes that.
        run_ends = order[bucket_offsets[byte] : next_free[byte]]
        lengths = equal_before[run_ends] + 1
        steps = ragged_range(0, lengths)
        l_suffixes = (np.repeat(run_ends, lengths) - steps)[
            np.argsort(steps, kind="stable")
        ]
        bucket = np.concatenate(
            [l_suffixes, s_suffixes[s_offsets[byte] : s_offsets[byte + 1]]]
        )
        order[bucket_offsets[byte] : bucket_offsets[byte + 1]] = bucket
        predecessors = bucket - 1
        append_to_buckets(
            predecessors[(predecessors >= 0) & (data[predecessors] > byte)]
        )
    return order


def adjacent_common_prefixes(
    data: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``order``, capped at ``depth``."""
    prefixes = _prefix_view(data, depth + 1)
    lcp = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _PAIRS_PER_BATCH):
        rows = prefixes[order[start - 1 : start + _PAIRS_PER_BATCH]]
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _PAIRS_PER_BATCH] = mismatches.argmax(axis=1)
    lcp[1:] = np.minimum(lcp[1:], len(data) - np.maximum(order[1:], order[:-1]))
    return lcp


def _prefix_view(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view whose row i is the first ``width`` bytes of suffix i, zero-padded."""
    return sliding_window_view(np.pad(data, (0, width)), width)
