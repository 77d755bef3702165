"""Test inputs and naive reference implementations for the text operators. All texts are synthetic."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.byte_bpe import GPT2_PATTERN
from tillhouse.llm.text_chunks import vocabulary_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "it's they'RE I'll've 'd",
    "line one.\n\nline two \n  indented\r\n",
    "nul\x00byte \x1c\x1d\x85 separators",
    "e\u0301 \u0301 ΟΔΟΣ İstanbul ǅ ß",
    "no\u00a0 break \u00a0 wide\u3000 \u3000x \u2003\n\u2028y",
    "日本語のテキスト、句読点。😀👩\u200d👩\u200d👧 𝔘𝔫𝔦",
    "12345 ½ ٣٤ 3.14",
    "a <|endoftext|> b<|startoftext|><|endoftext|>c <|ENDOFTEXT|>",
    "a" * 301,
    "!?" * 200 + " " * 150 + "end",
]

# Column names that the operators use internally, plus some that are tricky to reference.
CONFLICTING_COLUMN_NAMES = (
    "id key row size score kept keep_id count weight target copy_no document fingerprint ids "
    "content payload bytes start _salt _0 a.b label copies"
).split()


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_document_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(data_dir, "documents")
    }


def prose(rng: Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with common stop words."""
    stop_words = "the of and to in is it a".split()
    syllables = "an er th on ing re st ou ble ea nd ly wh or".split()

    def generate_word() -> str:
        pseudo_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return (
            rng.choice(stop_words) if rng.random() < 0.35 else pseudo_word
        ) + rng.choice([""] * 9 + ["."])

    return " ".join(generate_word() for _ in range(num_words)).capitalize()


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[n : n + shingle_size]).encode(), 42).intdigest()
        for n in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left, right in edges:
        low, high = sorted([find_root(left), find_root(right)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def reference_hamming_pairs(fingerprints: dict, max_distance: int) -> list[tuple]:
    items = list(fingerprints.items())
    return [
        (left_id, right_id)
        for n, (left_id, left_hash) in enumerate(items)
        for right_id, right_hash in items[:n]
        if ((left_hash ^ right_hash) % 2**64).bit_count() <= max_distance
    ]


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
