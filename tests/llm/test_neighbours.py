from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import read_table_rows, with_conflicting_columns
from tillhouse.llm import queries, vantage_tree
from tillhouse.llm.neighbours import build_index, compute_recall, search_index
from tillhouse.llm.vantage_tree import RegionTree, VantageTree

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    norms = np.sqrt(np.square(matrix).sum(axis=1))
    neighbours = []
    for query_id in sorted(query_ids):
        scores = (matrix * vectors[query_id]).sum(axis=1) / (
            norms * norms[ids == query_id]
        )
        top_k = [n for n in np.lexsort((ids, -scores)) if ids[n] != query_id][:k]
        neighbours += [
            (query_id, rank, ids[n], pytest.approx(scores[n]))
            for rank, n in enumerate(top_k, 1)
        ]
    return neighbours


@pytest.mark.parametrize("dimension", [3, 40])
def test_factor_one_is_exact_with_many_duplicate_vectors(scattered, dimension):
    matrix = np.random.default_rng(1).normal(size=(900, dimension))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -50))
    vectors_df = scattered.createDataFrame(vectors.items(), SCHEMA)
    index_df = build_index(vectors_df, shard_numbers=300 * dimension, leaf_size=8)
    result_df = search_index(
        index_df,
        vectors_df.where("vec_id % 10 = 0"),
        5,
        factor=1,
        block_numbers=40 * dimension,
    )
    assert sorted(result_df.collect()) == brute_force_knn(
        vectors, range(-50, 850, 10), 5
    )


@pytest.mark.parametrize(
    ("k", "component"), [(5, "double"), (90, "double"), (5, "float")]
)
def test_factor_one_is_exact_across_regions(spark, k, component):
    # A third of the vectors are duplicates, some differ in dimension, and k=90 exceeds most region sizes.
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(900, 4)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_4d = dict(enumerate(matrix.tolist()))
    vectors_3d = dict(enumerate(rng.normal(size=(30, 3)).tolist(), 1000))
    vectors_df = spark.createDataFrame(
        (vectors_4d | vectors_3d).items(), SCHEMA.replace("double", component)
    )
    index_df = build_index(
        vectors_df, region_numbers=240, shard_numbers=400, leaf_size=8
    )
    assert index_df.select("region").distinct().count() > 8
    assert dict(index_df.dtypes)["vectors"] == f"array<{component}>"
    result_df = search_index(
        index_df, vectors_df.where("vec_id % 10 = 0"), k, factor=1, block_numbers=80
    )
    assert sorted(result_df.collect()) == [
        *brute_force_knn(vectors_4d, range(0, 900, 10), k),
        *brute_force_knn(vectors_3d, range(1000, 1030, 10), k),
    ]


def test_prunes_most_regions_without_missing_neighbours():
    vectors = np.random.default_rng(5).normal(size=(40_000, 6))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = RegionTree.fit(np.arange(2048), vectors[-2048:], 64)
    region_ids = tree.homes(vectors)
    similarities = unit_vectors[:100] @ unit_vectors.T
    thresholds = np.sort(similarities)[:, -6]
    (is_candidate,) = tree.within_reach(vectors[:100], thresholds, factor=1)
    query_idx, neighbour_idx = np.nonzero(similarities >= thresholds[:, None])
    assert (
        is_candidate[query_idx, region_ids[neighbour_idx]].all()
        and is_candidate.mean() < 0.15
    )
    assert np.bincount(region_ids).max() < 2 * len(vectors) / 64


def test_larger_factor_scans_less_and_respects_approximation_bound(monkeypatch):
    rng, scan_fractions = np.random.default_rng(2), []
    vectors = rng.normal(size=(4000, 6))
    ids = np.arange(4000)
    tree = VantageTree.build(ids, vectors, leaf_size=16)
    original_scan = vantage_tree._NeighborSearch._scan_leaf

    def counting_scan(search, low, high, query_indices):
        scan_fractions[-1] += (high - low) * len(query_indices) / (len(ids) * 100)
        original_scan(search, low, high, query_indices)

    monkeypatch.setattr(vantage_tree._NeighborSearch, "_scan_leaf", counting_scan)
    kth_distances = []
    for factor in (1, 3):
        scan_fractions.append(0)
        kth_distances.append(
            np.sqrt(2 - 2 * tree.search(ids[:100], vectors[:100], 5, factor)[1][:, -1])
        )
    assert scan_fractions[1] < scan_fractions[0] / 2 and scan_fractions[0] < 0.25
    assert (kth_distances[1] <= 3 * kth_distances[0]).all()


@pytest.mark.parametrize("dimension", [2, 8, 64])
def test_default_factor_achieves_90_percent_recall_on_clustered_data(spark, dimension):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, dimension))
    matrix = centres[rng.integers(20, size=3000)] + 0.3 * rng.normal(
        size=(3000, dimension)
    )
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    result_df = search_index(
        build_index(vectors_df), vectors_df.where("vec_id % 20 = 0"), 5
    )
    expected = [
        (query_id, int(n))
        for query_id, _, n, _ in brute_force_knn(vectors, range(0, 3000, 20), 5)
    ]
    assert (
        compute_recall(
            result_df, spark.createDataFrame(expected, "query_id long, vec_id long")
        )
        >= 0.9
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3e200, 4e200]), (3, [-1e-200, 0.0])]
    rows += [(None, [1.0, 0.0]), (4, [1.0, 0.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    actual = search_index(
        build_index(vectors_df), vectors_df.where("vec_id != 2"), 5
    ).collect()
    assert [(*row[:3], round(row.score, 9)) for row in sorted(actual)] == [
        (1, 1, 2, 0.6),
        (1, 2, 3, -1.0),
        (3, 1, 2, -0.6),
        (3, 2, 1, -1.0),
    ]


def test_query_approximates_brute_force_knn(spark, large_data):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(large_data, "embeddings")
    }
    expected = brute_force_knn(vectors, [n for n in vectors if n % 50 == 0], 5)
    actual = sorted(queries.nearest_embeddings(spark, large_data).collect())
    assert len(actual) == len(expected)
    assert sum(
        row == expected_row for row, expected_row in zip(actual, expected)
    ) >= 0.9 * len(expected)
