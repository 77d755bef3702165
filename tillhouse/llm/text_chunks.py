"""Split a batch of texts into deduplicated chunks so each distinct word is tokenized once.

A chunk is a word plus its leading whitespace. GPT-2-style tokenizers never merge a word with its
trailing whitespace, so a text's tokens are exactly the concatenation of its chunks' tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    to_binary_array,
    bounded_slices,
    flatten_bytes,
    lengths_to_offsets,
)

# Larger slices deduplicate better but use more memory.
SLICE_BYTES = 12 * 1024 * 1024

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = "One. \n\nTwo,  it's\t3 45!\n  (six)\r\n\u00a0 é \u3000x ?\n"


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded chunks: text i is ``distinct.take(uses[offsets[i]:offsets[i + 1]])``."""

    distinct: pa.Array
    uses: np.ndarray
    offsets: np.ndarray

    def totals(self, chunk_values: np.ndarray) -> np.ndarray:
        """Return the sum for each text, given one value per distinct chunk."""
        return np.diff(lengths_to_offsets(chunk_values[self.uses])[self.offsets])


def chunk_texts(texts: pa.Array) -> Iterator[Chunks]:
    """Yield the chunks for each size-bounded slice of ``texts``, which must not contain nulls."""
    for batch_slice in bounded_slices(np.diff(flatten_bytes(texts)[1]), SLICE_BYTES):
        data, offsets = flatten_bytes(texts[batch_slice])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        # Split a whitespace run only at its first or last character, to match token boundaries.
        spaces = np.flatnonzero((data[1:-1] == 0x20) | (data[1:-1] == 0x0A)) + 1
        before, after = data[spaces - 1], data[spaces + 1]
        is_first = (before > 0x20) & (before < 0x7F)
        is_last = (
            (after > 0x20)
            & ~np.isin(after, _UNICODE_SPACE_LEAD_BYTES)
            & ~is_boundary[spaces + 1]
        )
        is_boundary[spaces[is_first | is_last]] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        distinct = encoded.dictionary.cast(pa.string())
        yield Chunks(
            distinct, encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        )


def require_chunkable(tokenizer: Tokenizer) -> None:
    """Raise ``ValueError`` if chunking changes how the probe text is tokenized."""
    (chunks,) = chunk_texts(pa.array([_PROBE_TEXT]))
    chunk_strings = chunks.distinct.take(chunks.uses).to_pylist()
    chunked = tokenizer.encode(
        chunk_strings, is_pretokenized=True, add_special_tokens=False
    )
    if chunked.ids != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids:
        raise ValueError("this tokenizer joins words to the white space after them")


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder, name)
