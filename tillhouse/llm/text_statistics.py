"""Language-agnostic document features that distinguish prose from spam, lists and repetition.

Counts are log-transformed, and ratios use the arcsine square root transform to stabilize their
variance. Each ratio is smoothed toward a prior for ordinary prose, so that very short texts don't
get extreme values from a small sample.
"""

from __future__ import annotations

import operator
import sys
import unicodedata
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import to_list_array

# Prior for each ratio: (value in ordinary prose, weight as a pseudocount).
SHARE_PRIORS = {
    "upper_case_letters": (0.03, 100),
    "symbol_characters": (0.0, 150),
    "repeated_neighbour_words": (0.0, 25),
    "repeated_word_triples": (0.0, 200),
    "most_common_word": (0.06, 25),
    "short_words": (0.35, 25),
}
FEATURE_NAMES = (*SHARE_PRIORS, "log_word_length", "log_words")

SHORT_WORD_LENGTH = 3
# Prose may repeat a phrase once in a summary or pull quote. Only further repeats are counted.
NORMAL_WORD_OCCURRENCES = 2
# Punctuation common in prose, numbers and addresses. All other punctuation counts as symbols.
COMMON_PUNCTUATION = ".,;:'\"()-/@’‘“”–—、。，"

_OTHER, _LOWER, _UPPER, _SYMBOL = range(4)
_USUAL_WORD_LENGTH, _PRIOR_WORDS = 5, 25
# Ratios this small carry no signal, but the square root would exaggerate their differences.
_SHARE_FLOOR = 0.02


def statistics_of(texts: pa.Array) -> pa.Array:
    """Return each text's feature vector in ``FEATURE_NAMES`` order. Values are always finite."""
    counts = np.array(
        [_count_text_features(text.as_py()) for text in texts], float
    ).reshape(len(texts), -1, 2)
    prior_means, prior_weights = np.array(list(SHARE_PRIORS.values())).T
    ratios = (counts[:, :-1, 0] + prior_means * prior_weights) / (
        counts[:, :-1, 1] + prior_weights
    )
    n_chars, n_words = counts[:, -1].T
    features = np.column_stack(
        [
            np.arcsin(np.sqrt((ratios + _SHARE_FLOOR) / (1 + _SHARE_FLOOR))),
            np.log(
                (n_chars + _USUAL_WORD_LENGTH * _PRIOR_WORDS) / (n_words + _PRIOR_WORDS)
            ),
            np.log1p(n_words),
        ]
    )
    return to_list_array(
        features.ravel(), np.arange(len(texts) + 1) * len(FEATURE_NAMES)
    )


def _count_text_features(text: str) -> list[tuple[int, int]]:
    """Return (numerator, denominator) for each ratio, then (total word length, word count)."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    class_counts = np.bincount(
        _build_character_classes().take(code_points), minlength=4
    ).tolist()
    words = text.split()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    trigram_counts = np.fromiter(
        Counter(zip(words, words[1:], words[2:])).values(), np.int64
    )
    return [
        (class_counts[_UPPER], class_counts[_UPPER] + class_counts[_LOWER]),
        (class_counts[_SYMBOL], len(text)),
        (sum(map(operator.eq, words, words[1:])), len(words)),
        (
            np.maximum(trigram_counts - NORMAL_WORD_OCCURRENCES, 0).sum(),
            trigram_counts.sum(),
        ),
        (max(Counter(words).values(), default=0), len(words)),
        (np.count_nonzero(lengths <= SHORT_WORD_LENGTH), len(words)),
        (lengths.sum(), len(words)),
    ]


@cache
def _build_character_classes() -> np.ndarray:
    def classify(category: str) -> int:
        if category[0] == "L":
            return _UPPER if category == "Lu" else _LOWER
        return _SYMBOL if category[0] in "PS" else _OTHER

    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    char_classes = np.fromiter(map(cache(classify), categories), np.uint8)
    char_classes[list(map(ord, COMMON_PUNCTUATION))] = _OTHER
    return char_classes
