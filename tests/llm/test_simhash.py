from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_hamming_pairs,
    documents,
    reference_connected_components,
    reference_simhash,
    prose,
    read_document_texts,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.components import find_connected_components
from tillhouse.llm.pivot_search import find_close_pairs, link_fingerprints, walsh_pivots
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
)


def generate_clustered_fingerprints(rng: Random, count: int) -> list[int]:
    """Generate signed fingerprints: a dense cluster, a group sharing half their bits, and isolated pairs."""

    def flip_bits(value: int, max_flips: int) -> int:
        return value ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips))
        )

    centre = rng.getrandbits(64)
    isolated = [rng.getrandbits(64) for _ in range(count)]
    fingerprints = (
        [flip_bits(centre, 6) for _ in range(count)]
        + isolated
        + [flip_bits(fp, 5) for fp in isolated]
    )
    fingerprints += [rng.getrandbits(64) & 0x5555_5555_5555_5555 for _ in range(count)]
    return sorted({value - 2**63 for value in fingerprints})


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, pytest.param(prose(Random(0), 66_000), id="long")]
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint((text or "").encode(), 3) % 2**64 == reference_simhash(text)


def test_pivot_filtering_keeps_all_close_pairs():
    fingerprints = generate_clustered_fingerprints(Random(1), 150)
    single_bucket = np.zeros(len(fingerprints))
    pairs = find_close_pairs(
        single_bucket, np.array(fingerprints).view(np.uint64), walsh_pivots(16), 3
    )
    expected = reference_hamming_pairs(dict(enumerate(fingerprints)), 3)
    assert sorted(zip(pairs.max(axis=0), pairs.min(axis=0))) == expected


@pytest.mark.parametrize("distance", [1, 3])
def test_splitting_oversized_buckets_preserves_connected_components(
    scattered, distance
):
    fingerprints = generate_clustered_fingerprints(Random(2), 200)
    fingerprints_df = scattered.createDataFrame(zip(fingerprints), "fingerprint long")
    edges = link_fingerprints(fingerprints_df, distance, bucket_limit=12).collect()
    expected = reference_hamming_pairs(dict(zip(fingerprints, fingerprints)), distance)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


def test_finds_connected_components_of_path_and_star_graphs(spark):
    rng = Random(3)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [
        *pairwise(range(60)),
        *pairwise(shuffled_nodes),
        *((999, n) for n in range(500, 900)),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert sorted(find_connected_components(edges_df).collect()) == expected


def test_query_matches_all_pairs_comparison(spark, small_data):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_document_texts(small_data).items()
    }
    roots = reference_connected_components(
        fingerprints, reference_hamming_pairs(fingerprints, 3)
    )
    expected = sorted(
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert sorted(queries.near_duplicates(spark, small_data).collect()) == expected


def test_handles_blank_texts_null_ids_and_duplicate_rows(spark):
    rows = [
        (3, None),
        (2, " \n"),
        (None, ""),
        (7, "a b"),
        (7, "a b"),
        (None, "all alone here"),
    ]
    actual = find_near_duplicates(documents(spark, rows)).drop("fingerprint").collect()
    expected = [(3, 2), (2, 2), (None, 2), (7, 7), (7, 7), (None, None)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_keeps_one_unchanged_row_per_group(spark):
    text = prose(Random(4), 3000)
    other_text = prose(Random(5), 50)
    rows = [
        (4, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text.upper()),
        (4, other_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(deduped_df.select("doc_id", "text").collect()) == [
        (2, text + " more"),
        (4, other_text),
    ]
