"""Exact substring deduplication using suffix arrays.

A window is a substring of ``min_bytes`` bytes within one document. A corpus is too large for a
single suffix array, so windows are first partitioned such that equal windows always share a shard:

1. Every window has an anchor that depends only on its content. If the anchor is unique in the
   corpus, so is the window, and it needs no sorting.
2. All windows of a repeated anchor are routed to the shard of one document that contains it.
   Duplicated text is thus co-located with its original as long passages rather than as many
   overlapping fragments.
3. Identical passages are deduplicated, keeping the earliest. A shard that is still oversized, for
   example due to a common phrase, is split using longer anchors and finally whole windows.
4. Each shard's suffix array makes equal windows adjacent, which identifies their first occurrence.

Any candidate window that is not a first occurrence is a duplicate. Hashes are used only for
routing, and equality is checked on the bytes. The result is therefore exact and independent of
partitioning and shard size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.anchors import BLOCK_SIZE, find_window_ranges
from tillhouse.llm.batches import (
    Batches,
    to_binary_array,
    bounded_slices,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    ragged_range,
    rebatch_by_key,
)
from tillhouse.llm.columns import to_utf8_bytes, column, bind_once
from tillhouse.llm.suffix_array import adjacent_common_prefixes, build_suffix_array
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import LONG
from tillhouse.sources.scratch import materialize, materialize_with_metrics

# The document id, plus a text hash to distinguish rows with the same id.
DOC_KEY = ("doc", "variant")
# Anchor lengths as fractions of the window size, for initial sharding and for resharding.
INITIAL_ANCHOR_FRACTION = 0.4
RESHARD_ANCHOR_FRACTIONS = (0.64, 0.88, 1.0)
# Anchors seen at least HOT_SAMPLE_COUNT times in a sample of the documents are hot keys. They are
# treated as repeated without shuffling all their rows to one partition.
HOT_SAMPLE_FRACTION = 0.01
HOT_SAMPLE_COUNT = 20
MAX_HOT_ANCHORS = 65_536
# Each step materializes its result, so its shuffle files can be deleted immediately. Without this
# session setting they remain until the next garbage collection and may accumulate across steps.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_BYTES_PER_ARRAY = 128 * 1024
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = 100,
    shard_bytes: int = 256 * 1024,
) -> DataFrame:
    """Return each row's integer id, ``n_bytes``, ``removed`` spans and remaining bytes (``kept``).

    A byte is removed if it is in a substring of ``min_bytes`` bytes that also occurs earlier: in a
    document with a smaller id, or at a lower offset in the same one. Spans are maximal, sorted and
    exclusive of ``end``. They may split a multi-byte character, which is why ``kept`` is binary.

    Nothing is removed from null or short texts. Rows with the same id and text are treated as one
    document and get the same result. Other rows sharing an id are ordered by a hash of their text,
    and null ids sort last.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    row_id = column(id_column)
    content = to_utf8_bytes(text_column)
    sort_key = F.coalesce(row_id.cast(LONG), F.lit(np.iinfo(np.int64).max))
    texts = docs.select(row_id, sort_key, F.xxhash64(content), content).toDF(
        "id", *DOC_KEY, "bytes"
    )

    passages = materialize(
        _extract_passages(texts, _find_candidate_ranges(texts, min_bytes), min_bytes)
    )
    shards = _split_oversized_shards(passages, min_bytes, shard_bytes)
    first_occurrences = map_batches(
        shards.repartition("shard").sortWithinPartitions("shard"),
        partial(_find_first_occurrences, window=min_bytes),
        "doc long, variant long, start long, end long",
    )
    spans = _find_repeated_spans(
        passages.select(*first_occurrences.columns).distinct(),
        first_occurrences,
        min_bytes,
    )
    removed = F.coalesce("removed", F.array().cast(_SPANS_TYPE))
    return texts.join(spans, list(DOC_KEY), "left").select(
        F.col("id").alias(id_column),
        F.octet_length("bytes").cast(LONG).alias("n_bytes"),
        removed.alias("removed"),
        bind_once(F.col("bytes"), partial(_remove_spans, removed)).alias("kept"),
    )


def _find_candidate_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return the window ranges whose anchor occurs more than once, with the anchor's ``shard``."""
    sampled = _compute_window_ranges(texts.sample(HOT_SAMPLE_FRACTION, seed=0), window)
    counts = sampled.groupBy("anchor").count().where(F.col("count") >= HOT_SAMPLE_COUNT)
    top_anchors = counts.orderBy(F.desc("count"), "anchor").limit(MAX_HOT_ANCHORS)
    hot_anchors = materialize(top_anchors.select("anchor", F.lit(True).alias("hot")))

    is_hot = F.isnotnull("hot")
    block_hash = F.xxhash64(*DOC_KEY, F.floor(F.col("start") / BLOCK_SIZE))
    by_anchor = Window.partitionBy("anchor", F.when(is_hot, block_hash))
    return (
        _compute_window_ranges(texts, window)
        .join(F.broadcast(hot_anchors), "anchor", "left")
        .withColumns(
            {
                "shard": F.when(is_hot, F.col("anchor")).otherwise(
                    F.min(block_hash).over(by_anchor)
                ),
                "suspect": is_hot
                | F.col("recurs")
                | (F.count("*").over(by_anchor) > 1),
            }
        )
        .where("suspect")
    )


def _compute_window_ranges(texts: DataFrame, window: int) -> DataFrame:
    def compute_ranges(batches: Batches) -> Batches:
        anchor_bytes = _anchor_bytes(window, INITIAL_ANCHOR_FRACTION)
        for batch in batches:
            if ranges := list(
                find_window_ranges(*flatten_bytes(batch["bytes"]), window, anchor_bytes)
            ):
                row_indices, *fields = map(np.concatenate, zip(*ranges))
                names = [*DOC_KEY, "start", "end", "anchor", "recurs"]
                yield pa.record_batch(
                    [*batch.select(DOC_KEY).take(row_indices).columns, *fields],
                    names=names,
                )

    schema = "doc long, variant long, start long, end long, anchor long, recurs boolean"
    return map_batches(texts.select(*DOC_KEY, "bytes"), compute_ranges, schema)


def _anchor_bytes(window: int, fraction: float) -> int:
    return max(1, round(window * fraction))


def _extract_passages(texts: DataFrame, ranges: DataFrame, window: int) -> DataFrame:
    """Merge adjacent ranges in the same shard into passages and extract their ``bytes``."""
    sorted_ranges = F.sort_array(F.collect_set(F.struct("start", "end", "shard")))
    ranges_by_doc = ranges.groupBy(*DOC_KEY).agg(sorted_ranges.alias("stretches"))

    def is_boundary(left: Column, right: Column) -> Column:
        is_contiguous = (left["end"] == right["start"]) & (
            left["shard"] == right["shard"]
        )
        return ~F.coalesce(
            is_contiguous & (right["start"] % BLOCK_SIZE != 0), F.lit(False)
        )

    def build_passage(text: Column, first: Column, last: Column) -> Column:
        start = first["start"].alias("start")
        end = last["end"].alias("end")
        content = _slice_bytes(text, first["start"], last["end"] + window - 1)
        return F.struct(
            first["shard"].alias("shard"), start, end, content.alias("bytes")
        )

    first_ranges = F.filter(
        "stretches", lambda x, i: is_boundary(F.get("stretches", i - 1), x)
    )
    last_ranges = F.filter(
        "stretches", lambda x, i: is_boundary(x, F.get("stretches", i + 1))
    )
    passages = bind_once(
        F.col("bytes"),
        lambda text: F.zip_with(
            first_ranges, last_ranges, lambda a, b: build_passage(text, a, b)
        ),
    )
    return texts.join(ranges_by_doc, list(DOC_KEY)).select(*DOC_KEY, F.inline(passages))


def _split_oversized_shards(passages: DataFrame, window: int, limit: int) -> DataFrame:
    """Deduplicate passages, keeping the earliest, and split shards larger than ``limit`` bytes."""
    completed = []
    for fraction in RESHARD_ANCHOR_FRACTIONS:
        distinct = materialize(_deduplicate_passages(passages))
        size = F.sum(F.col("end") - F.col("start") + window - 1)
        shard_sizes = distinct.groupBy("shard").agg(size.alias("size"))
        oversized, (num_oversized,) = materialize_with_metrics(
            shard_sizes.where(F.col("size") > limit).select("shard"), F.count("*")
        )
        if not num_oversized:
            return union_all([*completed, distinct])
        completed.append(lookup_join(distinct, oversized, ["shard"], "left_anti"))
        passages = map_batches(
            lookup_join(distinct, oversized, ["shard"], "left_semi"),
            partial(
                _split_passages,
                window=window,
                anchor_bytes=_anchor_bytes(window, fraction),
            ),
            "doc long, variant long, shard long, start long, end long, bytes binary",
        )
    return union_all([*completed, _deduplicate_passages(passages)])


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    first_position = F.min(F.struct(*DOC_KEY, "start", "end")).alias("place")
    return (
        passages.groupBy("shard", "bytes")
        .agg(first_position)
        .select("shard", "bytes", "place.*")
    )


def _split_passages(batches: Batches, window: int, anchor_bytes: int) -> Batches:
    """Split passages into one passage per window range, sharded by anchor.

    Periodic text yields many identical fragments, so only the earliest of each is emitted.
    """
    for batch in map(_sort_by_corpus_order, batches):
        data, offsets = flatten_bytes(batch["bytes"])
        for ranges in find_window_ranges(data, offsets, window, anchor_bytes):
            shift = batch["start"].to_numpy()[ranges.text]
            sizes = ranges.end - ranges.start + window - 1
            content = data[ragged_range(offsets[ranges.text] + ranges.start, sizes)]
            fragments = pa.record_batch(
                {
                    **{name: batch[name].take(ranges.text) for name in DOC_KEY},
                    "shard": ranges.anchor,
                    "start": shift + ranges.start,
                    "end": shift + ranges.end,
                    "bytes": to_binary_array(content, lengths_to_offsets(sizes)),
                }
            )
            content_ids = fragments["bytes"].dictionary_encode().indices.to_numpy()
            yield fragments.take(np.unique(content_ids, return_index=True)[1])


def _sort_by_corpus_order(passages: pa.RecordBatch) -> pa.RecordBatch:
    return passages.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])


def _find_first_occurrences(batches: Batches, window: int) -> Batches:
    """Yield the ranges of windows that are first occurrences. Small shards share a suffix array."""
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in bounded_slices(
            np.diff(flatten_bytes(batch["bytes"])[1]), _BYTES_PER_ARRAY
        )
    )
    for shards in rebatch_by_key(chunks, "shard"):
        passages = _sort_by_corpus_order(shards)
        data, offsets = flatten_bytes(passages["bytes"])
        is_window_start = np.zeros(len(data), bool)
        is_window_start[ragged_range(offsets[:-1], np.diff(offsets) - window + 1)] = (
            True
        )

        suffix_array = build_suffix_array(data, window)
        suffix_array = suffix_array[is_window_start[suffix_array]]
        group_starts = np.flatnonzero(
            adjacent_common_prefixes(data, suffix_array, window) < window
        )
        is_first = np.zeros(len(data), bool)
        is_first[np.minimum.reduceat(suffix_array, group_starts)] = True

        starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        passage_indices = np.searchsorted(offsets, starts, "right") - 1
        shift = passages["start"].to_numpy()[passage_indices] - offsets[passage_indices]
        doc_keys = {name: passages[name].take(passage_indices) for name in DOC_KEY}
        yield pa.record_batch(
            {**doc_keys, "start": starts + shift, "end": ends + shift}
        )


def _find_repeated_spans(
    candidates: DataFrame, first_occurrences: DataFrame, window: int
) -> DataFrame:
    """Return each document's ``removed`` spans: candidate windows that aren't first occurrences.

    First-occurrence ranges are contained in candidate ranges, so the duplicate ranges alternately
    start and end at the offsets where an odd number of ranges of either type start or end.
    """
    endpoints = candidates.union(first_occurrences).select(
        *DOC_KEY, F.explode(F.array("start", "end")).alias("edge")
    )
    boundaries = (
        endpoints.groupBy(*DOC_KEY, "edge").count().where(F.col("count") % 2 == 1)
    )
    boundaries_by_doc = boundaries.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list("edge")).alias("edges")
    )

    def has_gap_after(i: Column) -> Column:
        return F.coalesce(
            F.get("edges", i + 1) - F.get("edges", i) >= window, F.lit(True)
        )

    spans = F.zip_with(
        F.filter("edges", lambda _, i: (i % 2 == 0) & has_gap_after(i - 1)),
        F.filter("edges", lambda _, i: (i % 2 == 1) & has_gap_after(i)),
        lambda start, end: F.struct(
            start.alias("start"), (end + window - 1).alias("end")
        ),
    )
    return boundaries_by_doc.select(*DOC_KEY, spans.alias("removed"))


def _remove_spans(spans: Column, text: Column) -> Column:
    # Spark can only concatenate an array in one pass if it holds strings. The casts preserve bytes.
    segments = F.zip_with(
        F.array_prepend(spans["end"], F.lit(0).cast(LONG)),
        F.array_append(spans["start"], F.octet_length(text).cast(LONG)),
        lambda start, end: _slice_bytes(text, start, end).cast("string"),
    )
    return F.concat_ws("", segments).cast("binary")


def _slice_bytes(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))
