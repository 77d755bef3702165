"""Anchors (minimizers): hashes always shared by equal byte windows, and usually by adjacent ones.

A window's anchor is the minimum hash of its fixed-length substrings, as in winnowing (Schleimer et
al., 2003). It depends only on the window's bytes. A window range is a run of consecutive windows
with the same anchor, so one row per range is enough to partition all of a text's windows by anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import bounded_slices, ragged_range

# Ranges are split at every multiple of this many windows, which bounds their size in long texts.
BLOCK_SIZE = 16 * 1024

_BYTES_PER_BATCH = 32 * 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowRanges(NamedTuple):
    """Ranges of windows with start offsets in ``[start, end)``, within the text at index ``text``.

    A range can contain duplicate windows only if its anchor repeats within it (``recurs``).
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_window_ranges(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[WindowRanges]:
    """Group all windows of the texts at ``offsets`` in ``data`` into ranges that share an anchor."""
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    block_counts = -(-window_counts // BLOCK_SIZE)
    block_text_ids = np.repeat(np.arange(len(window_counts)), block_counts)
    block_starts = offsets[block_text_ids] + ragged_range(0, block_counts) * BLOCK_SIZE
    block_ends = np.minimum(
        block_starts + BLOCK_SIZE, (offsets[:-1] + window_counts)[block_text_ids]
    )

    for batch in bounded_slices(np.diff(block_ends, prepend=0), _BYTES_PER_BATCH):
        low, high = block_starts[batch][0], block_ends[batch][-1]
        hashes = _hash_substrings(data[low : high + window - 1], anchor_bytes)
        anchors = _sliding_minimum(hashes, window - anchor_bytes + 1)

        is_boundary = np.zeros(high - low + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[block_starts[batch] - low] = is_boundary[
            block_ends[batch] - low
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        # The anchor repeats if it is unchanged after its substring slides out of the window.
        repeat_positions = np.flatnonzero(
            (hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
        )
        recurs = np.diff(np.searchsorted(repeat_positions, boundaries)) > 0

        block_ids = (
            np.searchsorted(block_starts[batch], low + boundaries[:-1], "right") - 1
        )
        valid = np.flatnonzero(low + boundaries[:-1] < block_ends[batch][block_ids])
        text_ids = block_text_ids[batch][block_ids[valid]]
        start, end = (
            low + boundaries[valid + side] - offsets[text_ids] for side in (0, 1)
        )
        yield WindowRanges(
            text_ids,
            start,
            end,
            anchors[boundaries[valid]].view(np.int64),
            recurs[valid],
        )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, starting from 64-bit words and doubling the span."""
    span = min(length, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) - span + 1, "<u8", padded, strides=1)
    hashes = words << np.uint64(64 - 8 * span)
    while span < length:
        step = min(span, length - span)
        hashes = _mix_bits(hashes[:-step]) + hashes[step:]
        span += step
    return _mix_bits(hashes)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
