"""Count BPE tokens by applying vectorized merges to a batch of pre-tokens.

Text is normalized and pre-tokenized with the tokenizer's own rules, and the pre-tokens are stored
as one ragged array of symbols. In each round, every sequence merges its lowest-ranked pair.
Sequences with no mergeable pair have their length recorded and are dropped from the batch. The
output token ids are never materialized.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from os import PathLike

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    bounded_slices,
    map_column,
    lengths_to_offsets,
    ragged_range,
    find_run_starts,
)
from tillhouse.llm.columns import to_valid_text
from tillhouse.llm.text_chunks import chunk_texts, require_chunkable
from tillhouse.schemas import LONG, columns

NO_MERGE = np.iinfo(np.int32).max

_BATCH_CHARACTERS = 256 * 1024


@dataclass(frozen=True)
class MergeTable:
    """BPE merge lookup: sorted symbol ``pairs``, their ``ranks``, and ``results`` by rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, merges: Sequence[tuple[int, int, int]]) -> MergeTable:
        """Build a table from (left, right, result) tuples in rank order."""
        left, right, results = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(results))
        rank_by_id = dict(zip(results.tolist(), ranks.tolist()))
        if any(
            rank_by_id.get(part, -1) >= n
            for n, merge in enumerate(merges)
            for part in merge[:2]
        ):
            raise ValueError(
                "a merge outranks one that makes its parts, so rounds can't batch it"
            )
        pairs = left << 32 | right
        order = np.argsort(pairs)
        sentinel = np.iinfo(np.int64).max
        return cls(
            np.append(pairs[order], sentinel),
            np.append(ranks[order], NO_MERGE),
            results,
        )

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's symbol count after all merges. Sequences must be non-empty."""
        counts = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        # End each sequence with a negative sentinel so that merges can't span two sequences.
        symbols = np.insert(
            symbols.astype(np.int64), lengths_to_offsets(lengths)[1:], -1
        )
        lengths = lengths + 1
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != NO_MERGE
            counts[active[~can_merge]] = lengths[~can_merge] - 1

            keep_mask = np.repeat(can_merge, lengths)
            merge_idx = _select_non_overlapping(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_idx] = self.results[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False

            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[can_merge]
            keep_idx = np.flatnonzero(keep_mask)
            active = active[can_merge]
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            merge_idx = np.searchsorted(keep_idx, merge_idx)
            changed_idx = np.concatenate([merge_idx - 1, merge_idx])
            ranks[changed_idx] = self._rank(
                symbols[changed_idx], symbols[changed_idx + 1]
            )
        return counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], NO_MERGE)


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaa``, by keeping every other one from the left."""
    run_starts = find_run_starts(positions - np.arange(len(positions)))
    return positions[
        ragged_range(0, np.diff(run_starts, append=len(positions))) % 2 == 0
    ]


class TokenCounter:
    """Token counter for the byte-level BPE in a ``tokenizer.json``. Adds no special tokens."""

    def __init__(self, path: str | PathLike):
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        _require_plain_byte_bpe(config)
        require_chunkable(tokenizer)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )

        model = config["model"]
        ids = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self._merges = MergeTable.of(
            [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]]
        )
        alphabet = [chr(code) for code in range(2 * 256)]
        self._inner_ids = np.array([ids.get(char, -1) for char in alphabet])
        self._final_ids = np.array(
            [ids.get(char + word_suffix, -1) for char in alphabet]
        )

    def count(self, texts: Sequence[str]) -> np.ndarray:
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in bounded_slices(lengths, _BATCH_CHARACTERS):
            pre_tokens, n_added = zip(*map(self._pre_tokenize, texts[batch_slice]))
            merged_counts = self._count_merged(
                [token for tokens in pre_tokens for token in tokens]
            )
            text_offsets = lengths_to_offsets(list(map(len, pre_tokens)))
            counts[batch_slice] = (
                np.diff(lengths_to_offsets(merged_counts)[text_offsets]) + n_added
            )
        return counts

    def _pre_tokenize(self, text: str) -> tuple[list[str], int]:
        """Return the pre-tokens (one character per byte) and the number of added tokens."""
        parts = self._added.split(text)
        if self._normalizer is not None:
            parts = list(map(self._normalizer.normalize_str, parts))
        split = self._pre_tokenizer.pre_tokenize_str
        return [token for part in parts for token, _ in split(part) if token], len(
            parts
        ) - 1

    def _count_merged(self, pre_tokens: list[str]) -> np.ndarray:
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        symbols = self._inner_ids[code_points]
        last_idx = lengths_to_offsets(lengths)[1:] - 1
        symbols[last_idx] = self._final_ids[code_points[last_idx]]
        return self._merges.surviving_symbols(symbols, lengths)


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    if model["type"] != "BPE" or "ByteLevel" not in steps:
        raise ValueError("only byte-level BPE tokenizers can be counted")
    unsupported = list(
        filter(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in config["added_tokens"]:
        unsupported += filter(token.get, ("single_word", "lstrip", "rstrip"))
        unsupported += (
            ["normalized"] if token["normalized"] and config["normalizer"] else []
        )
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_bytes`` and ``n_tokens`` for each row's full text.

    Null text has zero bytes and tokens. A special token in the text counts as one token, as it does
    in the ``tokenizers`` library. Rows are processed independently, without a shuffle.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_file))

    def count_batch(texts: pa.Array) -> Iterator[list[np.ndarray]]:
        for chunks in chunk_texts(texts):
            byte_counts = pc.binary_length(chunks.distinct).to_numpy()
            token_counts = counter.value.count(chunks.distinct.to_pylist())
            yield [chunks.totals(byte_counts), chunks.totals(token_counts)]

    output_schema = columns(n_bytes=LONG, n_tokens=LONG)
    return map_column(
        docs, to_valid_text(text_column), count_batch, output_schema, keep
    )
