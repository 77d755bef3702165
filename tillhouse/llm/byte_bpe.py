"""Byte-level BPE encoding (token ids with offsets) and decoding, using the ``tokenizers`` library.

The library's BPE works on characters, so each byte is mapped to one printable character. Decoding
inverts that mapping. A character may be split across tokens, so token bytes are concatenated
before they are decoded as text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tillhouse.llm.batches import (
    to_binary_array,
    bounded_slices,
    flatten_bytes,
    to_list_array,
    map_column,
    lengths_to_offsets,
    ragged_range,
)
from tillhouse.llm.columns import column, to_valid_text
from tillhouse.llm.text_chunks import Chunks, chunk_texts, require_chunkable
from tillhouse.schemas import INT, columns

# GPT-2's pre-tokenization pattern, for use with rank files from the GPT-2 family.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHARACTERS_PER_CALL = 32 * 1024
_TOKENS_PER_BATCH = 256 * 1024
_IDS_SCHEMA = columns(ids=ArrayType(INT))
_OFFSETS_SCHEMA = columns(starts=ArrayType(INT), ends=ArrayType(INT))
_DECODED_SCHEMA = columns(decoded=BinaryType())


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else to the next code point from U+0100."""
    is_visible = [byte != 0x20 and chr(byte).isprintable() for byte in range(256)]
    unused_code_points = iter(range(256, 512))
    return [
        chr(byte if is_visible[byte] else next(unused_code_points))
        for byte in range(256)
    ]


def load_tokenizer(path: str | PathLike, pattern: str = GPT2_PATTERN) -> Tokenizer:
    """Load a byte-level tokenizer from a ``tokenizer.json``, or a rank file and split ``pattern``.

    Rank files list no merges, so they are inferred: two tokens may merge if their concatenation is
    also a token, at that token's rank.
    """
    if Path(path).suffix == ".json":
        pretrained = Tokenizer.from_file(str(path))
        if pretrained.normalizer is not None or pretrained.model.end_of_word_suffix:
            raise ValueError(
                "this tokenizer changes the text, so its ids can't be decoded"
            )
        tokenizer = Tokenizer(pretrained.model)
        tokenizer.pre_tokenizer = pretrained.pre_tokenizer
    else:
        byte_to_char = bytes_to_unicode()
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
            for token, rank in map(
                bytes.split, filter(None, Path(path).read_bytes().splitlines())
            )
        }
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(ranks, key=ranks.get)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
    require_chunkable(tokenizer)
    return tokenizer


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
    offsets: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full text and return the ``keep`` columns and token ``ids``.

    Null text yields no tokens. Special tokens are treated as plain text. No shuffle is needed.
    With ``offsets``, token i spans the characters ``[starts[i], ends[i])``; a character split
    across tokens is included in each of their spans.
    With ``decoded``, the ids are also decoded in the same pass, as in :func:`decode`.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, build_decoding_table(tokenizer))
    )

    def encode_batch(texts: pa.Array) -> Iterator[list[pa.Array]]:
        encoder, decoding_table = broadcast_state.value
        for chunks in chunk_texts(texts):
            for encoded in _encode_chunks(encoder, chunks, offsets):
                yield (
                    [*encoded, _decode_token_lists(decoding_table, encoded[0])]
                    if decoded
                    else encoded
                )

    output_schema = columns(
        *_IDS_SCHEMA,
        *(_OFFSETS_SCHEMA if offsets else ()),
        *(_DECODED_SCHEMA if decoded else ()),
    )
    return map_column(
        docs, to_valid_text(text_column), encode_batch, output_schema, keep
    )


def _encode_chunks(
    tokenizer: Tokenizer, chunks: Chunks, offsets: bool
) -> Iterator[list[pa.Array]]:
    """Encode each distinct chunk once, then assemble each text's tokens in bounded batches."""
    chunk_lengths = pc.utf8_length(chunks.distinct).to_numpy()
    token_counts = np.zeros(len(chunk_lengths), np.int64)
    all_ids = [np.empty(0, np.int32)]
    all_spans = [np.empty((0, 2), np.int32)]
    for chunk_slice in bounded_slices(chunk_lengths, _CHARACTERS_PER_CALL):
        words = chunks.distinct[chunk_slice].to_pylist()
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts[chunk_slice] = np.bincount(encoding.word_ids, minlength=len(words))
        all_ids.append(np.array(encoding.ids, np.int32))
        if offsets:
            all_spans.append(np.array(encoding.offsets, np.int32))
    ids = np.concatenate(all_ids)
    spans = np.concatenate(all_spans)
    token_offsets = lengths_to_offsets(token_counts)

    tokens_per_text = chunks.totals(token_counts)
    for text_slice in bounded_slices(tokens_per_text, _TOKENS_PER_BATCH):
        boundaries = chunks.offsets[text_slice.start : text_slice.stop + 1]
        chunk_ids = chunks.uses[boundaries[0] : boundaries[-1]]
        token_indices = ragged_range(token_offsets[chunk_ids], token_counts[chunk_ids])
        outputs = [ids[token_indices]]
        if offsets:
            char_offsets = lengths_to_offsets(chunk_lengths[chunk_ids])
            text_starts = np.repeat(
                char_offsets[boundaries[:-1] - boundaries[0]], np.diff(boundaries)
            )
            offsets_in_text = (char_offsets[:-1] - text_starts).astype(np.int32)
            outputs.extend(
                spans[token_indices].T
                + np.repeat(offsets_in_text, token_counts[chunk_ids])
            )
        yield [
            to_list_array(values, lengths_to_offsets(tokens_per_text[text_slice]))
            for values in outputs
        ]


def build_decoding_table(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to bytes, with null for unused ids."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    id_to_bytes = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in vocabulary.items()
    }
    return pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary())


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    *,
    ids_column: str = "ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode token ids and return the ``keep`` columns, the exact ``decoded`` bytes and ``text``.

    If the ids start or end mid-character, ``text`` has U+FFFD in its place. A null list is treated
    as empty. A list containing a null or unknown id decodes to null.
    """
    broadcast_table = df.sparkSession.sparkContext.broadcast(
        build_decoding_table(tokenizer)
    )

    def decode_batch(id_lists: pa.Array) -> Iterator[list[pa.Array]]:
        for row_slice in bounded_slices(
            pc.list_value_length(id_lists).to_numpy(), _TOKENS_PER_BATCH
        ):
            yield [_decode_token_lists(broadcast_table.value, id_lists[row_slice])]

    ids = F.coalesce(column(ids_column), F.array().cast(ArrayType(INT)))
    decoded = map_column(df, ids, decode_batch, _DECODED_SCHEMA, keep)
    return decoded.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def _decode_token_lists(decoding_table: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = decoding_table.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(decoding_table)))
    )
    data, token_offsets = flatten_bytes(tokens)
    list_offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
    decoded = to_binary_array(data, token_offsets[list_offsets])
    if not tokens.null_count:
        return decoded
    unknown_counts = np.diff(
        lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[
            list_offsets
        ]
    )
    return pc.if_else(unknown_counts > 0, None, decoded)
