"""Extract the main text of web pages by classifying blocks with a bidirectional LSTM.

A page is a sequence of leaf blocks, each represented by its path names, hashed words and shape
features. The network processes the sequence in both directions, so every prediction uses the whole
page as context. It is trained on a bounded sample and applied to all pages without a shuffle.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    bounded_slices,
    flatten_bytes,
    map_column,
    lengths_to_offsets,
)
from tillhouse.llm.columns import to_valid_text
from tillhouse.llm.html_blocks import Block, split_blocks
from tillhouse.llm.html_examples import Example, build_training_examples
from tillhouse.llm.lstm import Adam, BiLstm
from tillhouse.schemas import STRING, columns

WORD_BUCKETS = 64
MAX_PATH_NAMES = 384
HIDDEN_SIZE = 24

_SHAPE_FEATURES = 7
_MIN_PAGES_PER_NAME = 3
_PAGES_PER_STEP = 24
_LEARNING_RATE = 0.02
_TRAINING_BLOCKS = 48
_BLOCKS_PER_BATCH = 4096
_HTML_BYTES_PER_BATCH = 4 * 1024 * 1024


@dataclass(frozen=True)
class BlockLabeller:
    """A network and its vocabulary, which maps path names to feature indices."""

    path_names: dict[str, int]
    network: BiLstm

    def main_blocks(self, pages: Sequence[Sequence[Block]]) -> list[list[Block]]:
        """Return the blocks classified as main content for each page."""
        blocks = list(chain.from_iterable(pages))
        lengths = np.fromiter(map(len, pages), np.int64)
        embeddings = np.empty((len(blocks), HIDDEN_SIZE), np.float32)
        for start in range(0, len(blocks), _BLOCKS_PER_BATCH):
            batch = slice(start, start + _BLOCKS_PER_BATCH)
            embeddings[batch] = self.network.embed(
                _extract_features(blocks[batch], self.path_names)
            )
        main_masks = np.split(
            self.network.log_odds(embeddings, lengths) > 0,
            lengths_to_offsets(lengths)[1:],
        )
        return [list(compress(page, mask)) for page, mask in zip(pages, main_masks)]


def _extract_features(
    blocks: Sequence[Block], path_names: dict[str, int]
) -> np.ndarray:
    """Return one row per block: multi-hot path, hashed term frequencies and shape features."""
    texts, paths, *layout_features = zip(*blocks)
    path_indices = {path: i for i, path in enumerate(dict.fromkeys(paths))}
    path_vectors = np.zeros((len(path_indices), len(path_names)), np.float32)
    for path, i in path_indices.items():
        path_vectors[i, [path_names[name] for name in path if name in path_names]] = 1

    word_counts = np.array([text.count(" ") + 1 for text in texts])
    hashes = np.fromiter(
        map(zlib.crc32, " ".join(texts).encode().lower().split(b" ")), np.int64
    )
    flat_indices = (
        np.repeat(np.arange(len(texts)) * WORD_BUCKETS, word_counts)
        + hashes % WORD_BUCKETS
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(texts) * WORD_BUCKETS
    ).reshape(len(texts), -1)

    ends_sentence = [text[-1] in ".!?。" for text in texts]
    shape_features = np.column_stack(
        [np.log(word_counts) / 3, *layout_features, ends_sentence, np.ones(len(texts))]
    )
    feature_groups = [
        path_vectors[list(map(path_indices.get, paths))],
        bucket_counts / (word_counts[:, None] + 4),
        shape_features,
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def fit_block_labeller(
    pages: DataFrame,
    *,
    html_column: str = "html",
    sample_pages: int = 400,
    max_sample_page_bytes: int = 256 * 1024,
    steps: int = 400,
    seed: int = 0,
) -> BlockLabeller:
    """Train on at most ``sample_pages`` pages of at most ``max_sample_page_bytes`` each.

    Pages are sampled by content hash, so the model doesn't depend on partitioning, and duplicate
    pages count once. Labels come from the pages' own markup; see ``html_examples``.
    """
    html_df = pages.select(to_valid_text(html_column).alias("html"))
    sample_key = F.shiftrightunsigned(F.xxhash64("html", F.lit(seed)), 11) / 2.0**53
    eligible_df = html_df.where(F.octet_length("html") <= max_sample_page_bytes)
    sampled_df = eligible_df.where(
        sample_key < 2 * sample_pages / max(pages.count(), 1)
    ).distinct()
    sample = [row.html for row in sampled_df.orderBy(sample_key).take(sample_pages)]
    return train_block_labeller(
        build_training_examples(sample, 4 * steps, seed), steps, seed
    )


def train_block_labeller(
    examples: Sequence[Example], steps: int, seed: int = 0
) -> BlockLabeller:
    """Train on pages with markup-derived or manually assigned block labels."""
    half = _TRAINING_BLOCKS // 2
    # Keep only the start and end of long pages; the middle is repetitive and adds little signal.
    examples = [page[:half] + page[half:][-half:] for page in examples if page]
    doc_freq = Counter(
        name for page in examples for name in {n for b, _ in page for n in b.path}
    )
    ranked_names = sorted(doc_freq, key=lambda name: (-doc_freq[name], name))
    frequent_names = [
        name for name in ranked_names if doc_freq[name] >= _MIN_PAGES_PER_NAME
    ]
    path_names = {name: i for i, name in enumerate(frequent_names[:MAX_PATH_NAMES])}
    features = [
        _extract_features([block for block, _ in page], path_names) for page in examples
    ]
    labels = [np.array([label for _, label in page], np.float32) for page in examples]

    rng = np.random.default_rng(seed)
    network = BiLstm.untrained(
        len(path_names) + WORD_BUCKETS + _SHAPE_FEATURES, HIDDEN_SIZE, rng
    )
    optimiser = Adam(network.weights)
    for step in range(steps):
        batch = rng.integers(len(examples), size=_PAGES_PER_STEP)
        gradients = network.gradients(
            np.concatenate([features[i] for i in batch]),
            np.array([len(labels[i]) for i in batch]),
            np.concatenate([labels[i] for i in batch]),
        )
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return BlockLabeller(path_names, network)


def extract_main_text(
    pages: DataFrame,
    labeller: BlockLabeller,
    *,
    html_column: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
    separator: str = " ",
) -> DataFrame:
    """Return the ``keep`` columns and ``text``, each page's main blocks joined in document order.

    HTML entities are decoded and whitespace within a block is collapsed. Scripts, styles and hidden
    elements are excluded. Null pages and pages without main content produce ``''``.
    """

    def extract(html: pa.Array) -> Iterator[list[pa.Array]]:
        for batch in bounded_slices(
            np.diff(flatten_bytes(html)[1]), _HTML_BYTES_PER_BATCH
        ):
            main_blocks = labeller.main_blocks(
                list(map(split_blocks, html[batch].to_pylist()))
            )
            texts = [
                separator.join(block.text for block in blocks) for blocks in main_blocks
            ]
            yield [pa.array(texts, pa.string())]

    return map_column(
        pages, to_valid_text(html_column), extract, columns(text=STRING), keep
    )
