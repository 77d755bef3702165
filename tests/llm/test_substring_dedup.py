from __future__ import annotations

import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sha256,
    read_document_texts,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.substring_dedup import remove_repeated_substrings
from tillhouse.llm.suffix_array import adjacent_common_prefixes, build_suffix_array

repetitive_bytes = st.lists(st.sampled_from([0, 1, 97, 98, 255]), max_size=120).map(
    bytes
)


def reference_substring_dedup(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list, bytes]]:
    """Compute each document's removed spans and remaining bytes by tracking every window seen."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if (substring := content[start : start + window]) in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(substring)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
    return results


def collect_dedup_results(deduped_df) -> dict[int, tuple[list, bytes]]:
    return {
        row.doc_id: (list(map(tuple, row.removed)), row.kept)
        for row in deduped_df.collect()
    }


@given(
    st.one_of(repetitive_bytes, st.binary(max_size=200)),
    st.sampled_from([1, 3, 9, 200]),
)
def test_suffix_array_order_and_common_prefix_lengths(content, depth):
    data = np.frombuffer(content, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert sorted(suffix_array) == list(range(len(content)))
    prefixes = [content[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded == sorted(padded)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert adjacent_common_prefixes(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(100, 256 * 1024), (100, 600), (12, 200)]
)
def test_dedup_matches_reference_regardless_of_shard_size(
    scattered, window, shard_bytes
):
    rng = Random(window)
    passage = prose(rng, 60)
    line = prose(rng, 11)
    long_text = prose(rng, 40 * window)
    edited_text = long_text[:17_000] + "é" + long_text[17_000:]
    texts = [*EDGE_CASE_TEXTS, long_text, edited_text, "ab" * 700, "é" * 90, "èé" * 60]
    for _ in range(40):
        fragments = [prose(rng, 15), line, passage[rng.randrange(200) :], prose(rng, 8)]
        texts.append(" ".join(rng.choices(fragments, k=4)))
    texts += texts[-5:]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs_df = documents(scattered, texts_by_id.items())
    deduped_df = remove_repeated_substrings(
        docs_df, min_bytes=window, shard_bytes=shard_bytes
    )
    assert collect_dedup_results(deduped_df) == reference_substring_dedup(
        texts_by_id, window
    )


def test_frequent_passage_is_kept_only_in_first_document(spark):
    rng = Random(1)
    passage = prose(rng, 30)
    texts = {
        doc_id: f"{prose(rng, 6)} {passage} {prose(rng, 6)}" for doc_id in range(4000)
    }
    deduped_df = remove_repeated_substrings(documents(spark, texts.items()))
    assert collect_dedup_results(deduped_df) == reference_substring_dedup(texts, 100)


def test_handles_document_boundaries_split_characters_and_null_or_duplicate_ids(spark):
    rows = [
        (1, "abcdeé"),
        (1, "abcdeé"),
        (2, "abcd"),
        (3, "e-bcdeè"),
        (4, "xxxxxx"),
        (None, "-abcdeabcde"),
    ]
    deduped_df = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows)), min_bytes=5
    )
    assert deduped_df.count() == len(rows)
    assert collect_dedup_results(deduped_df) == {
        1: ([], "abcdeé".encode()),
        2: ([], b"abcd"),
        3: ([(2, 7)], b"e-\xa8"),
        4: ([(1, 6)], b"x"),
        None: ([(1, 11)], b"-"),
    }


def test_repeated_substrings_query_matches_reference(spark, small_data):
    texts = read_document_texts(small_data)
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(remaining),
        )
        for doc_id, (spans, remaining) in reference_substring_dedup(texts, 100).items()
    ]
    assert sorted(queries.repeated_substrings(spark, small_data).collect()) == expected
