"""Vantage-point tree for batched nearest-neighbor search over one shard's vectors.

The metric is angular distance. It decreases as cosine similarity increases, and gives tighter
triangle inequality bounds than the Euclidean distance between unit vectors.

Each node splits its vectors at their median distance to a vantage point. A query prunes any subtree
that can't contain a vector ``factor`` times closer than its current k-th nearest neighbor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import ragged_range, find_run_starts

NO_ID = np.iinfo(np.int64).max

# Floating-point tolerances, so that pruning and candidate filtering never drop a tie.
_DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-12
_BATCH_ELEMENTS = 1 << 20
_VANTAGE_CANDIDATES = 12


@dataclass(frozen=True)
class VantageTree:
    """An array-backed complete binary tree: node n has children 2n + 1 (near) and 2n + 2 (far).

    Each node covers a range of ``ids`` and ``vectors``, split evenly between its children. For each
    internal node, ``vantages`` holds the vantage point's index and ``radii`` the median distance.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
        """Build a tree from vectors with unique ids. The result is independent of input order."""
        order = np.argsort(ids)
        units = _ScaledVectors(vectors).units
        depth = ((len(ids) - 1) // leaf_size).bit_length()
        ranges, vantages, radii = [(0, len(ids))], [], []
        for node in range(2**depth - 1):
            low, high = ranges[node]
            members, half = order[low:high], (high - low) // 2
            # Higher distance variance leaves fewer queries near the median (Yianilos, 1993).
            candidates = members[:: math.ceil(len(members) / _VANTAGE_CANDIDATES)]
            candidate_distances = _angular_distance(
                units[candidates] @ units[members].T
            )
            best = candidate_distances.var(axis=1).argmax()
            vantages.append(candidates[best])
            distances = candidate_distances[best]
            distance_order = np.argsort(distances, kind="stable")
            radii.append(distances[distance_order[half]])
            order[low:high] = members[distance_order]
            ranges += [(low, low + half), (low + half, high)]
        positions = np.argsort(order)[np.array(vantages, np.int64)]
        return cls(ids[order], vectors[order], positions, np.array(radii, np.float64))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
        thresholds: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of each query's ``k`` nearest neighbors.

        A query's own id is excluded, and missing neighbors score -inf. Only similarities at or
        above the query's threshold count, so results found elsewhere can prune this search.
        """
        search = _NeighborSearch(self, query_ids, queries, k, factor)
        thresholds = np.reshape(thresholds, (-1, 1))
        search.best_scores[:] = np.nextafter(thresholds, -np.inf)
        search.descend(
            0, 0, len(self.ids), np.arange(len(queries)), np.zeros(len(queries))
        )
        return search.best_ids, np.where(
            search.best_scores >= thresholds, search.best_scores, -np.inf
        )


@dataclass(frozen=True)
class RegionTree:
    """The internal nodes of a routing tree over the shards. Leaves are regions, numbered from 0."""

    vantage_points: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(cls, ids: np.ndarray, sample: np.ndarray, n_regions: int) -> RegionTree:
        """Partition the sample evenly into regions, rounding ``n_regions`` to a power of two."""
        tree = VantageTree.build(ids, sample, math.ceil(len(ids) / n_regions))
        return cls(tree.vectors[tree.vantages], tree.radii)

    @property
    def dimension(self) -> int:
        return self.vantage_points.shape[1]

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the region that contains each vector."""
        units = _ScaledVectors(vectors).units
        vantages = _ScaledVectors(self.vantage_points).units
        nodes = np.zeros(len(units), np.int32)
        for _ in range(len(self.radii).bit_length()):
            is_far = (
                _angular_distance((units * vantages[nodes]).sum(axis=1))
                >= self.radii[nodes]
            )
            nodes = 2 * nodes + 1 + is_far
        return nodes - len(self.radii)

    def within_reach(
        self, queries: np.ndarray, thresholds: np.ndarray, factor: float
    ) -> Iterator[np.ndarray]:
        """Find regions that may hold a vector ``factor`` times closer than the cosine threshold.

        Yields one boolean mask per batch of queries, with a row per query and a column per region.
        """
        units = _ScaledVectors(queries).units
        vantages = _ScaledVectors(self.vantage_points).units
        batch_size = max(1, _BATCH_ELEMENTS // len(self.radii))
        for start in range(0, len(units), batch_size):
            margins = (
                _angular_distance(units[start : start + batch_size] @ vantages.T)
                - self.radii
            )
            radius = _search_radius(
                thresholds[start : start + batch_size, None], factor
            )
            in_range = np.ones((len(margins), 1), bool)
            while (width := in_range.shape[1]) <= len(self.radii):
                level = margins[:, width - 1 : 2 * width - 1]
                child_masks = [
                    in_range & (level <= radius),
                    in_range & (-level <= radius),
                ]
                in_range = np.stack(child_masks, axis=2).reshape(len(margins), -1)
            yield in_range


class _ScaledVectors:
    """Float64 vectors, scaled by a power of two to avoid overflow and underflow when squaring."""

    def __init__(self, vectors: np.ndarray):
        vectors = vectors.astype(np.float64)
        self.scaled = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(np.square(self.scaled).sum(axis=1))
        self.units = self.scaled / self.norms[:, None]


def _angular_distance(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _search_radius(thresholds: np.ndarray, factor: float) -> np.ndarray:
    """Convert cosine thresholds to angular search radii. A threshold of -inf is unbounded."""
    return np.where(
        np.isinf(thresholds),
        np.inf,
        _angular_distance(thresholds) / factor + _DISTANCE_TOLERANCE,
    )


class _NeighborSearch:
    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
    ):
        self.tree = tree
        self.query_ids = query_ids
        self.k = k
        self.factor = factor
        self.queries = _ScaledVectors(queries)
        self.points = _ScaledVectors(tree.vectors)
        self.best_ids = np.full((len(queries), k), NO_ID)
        self.best_scores = np.full((len(queries), k), -np.inf)

    def descend(
        self, node: int, low: int, high: int, query_idx: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Search a subtree for the given queries, pruning by their distance lower ``bounds``."""
        in_range = bounds <= _search_radius(
            self.best_scores[query_idx, -1], self.factor
        )
        query_idx = query_idx[in_range]
        bounds = bounds[in_range]
        if not len(query_idx) or low == high:
            return
        if node >= len(self.tree.radii):
            self._scan_leaf(low, high, query_idx)
            return
        vantage = self.points.units[self.tree.vantages[node]]
        margins = (
            _angular_distance(self.queries.units[query_idx] @ vantage)
            - self.tree.radii[node]
        )
        middle = (low + high) // 2
        children = {
            (2 * node + 1, low, middle): np.maximum(bounds, margins),
            (2 * node + 2, middle, high): np.maximum(bounds, -margins),
        }
        # Visit the child containing the query first, as it gives the tightest bound for the other.
        for contains_query in (True, False):
            for child, child_bounds in children.items():
                mask = (child_bounds == 0) == contains_query
                self.descend(*child, query_idx[mask], child_bounds[mask])

    def _scan_leaf(self, low: int, high: int, query_idx: np.ndarray) -> None:
        """Filter a leaf with one matrix product, then rescore the top-k candidates exactly."""
        approx_scores = self.queries.units[query_idx] @ self.points.units[low:high].T
        not_self = self.query_ids[query_idx, None] != self.tree.ids[low:high]
        thresholds = self.best_scores[query_idx, -1]
        if high - low > self.k and np.isinf(thresholds).any():
            # Use the leaf's top k + 1, since one of them may be the query itself.
            thresholds = np.maximum(
                thresholds,
                np.partition(approx_scores, -self.k - 1, axis=1)[:, -self.k - 1],
            )
        rows, columns = np.nonzero(
            not_self & (approx_scores >= thresholds[:, None] - _COSINE_TOLERANCE)
        )
        batch_size = max(1, _BATCH_ELEMENTS // self.points.units.shape[1])
        for start in range(0, len(rows), batch_size):
            self._offer(
                query_idx[rows[start : start + batch_size]],
                low + columns[start : start + batch_size],
            )

    def _offer(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        # Unlike a matrix product, rounding here is position-independent, so duplicates tie exactly.
        dot_products = (
            self.queries.scaled[query_idx] * self.points.scaled[point_idx]
        ).sum(axis=1)
        scores = dot_products / (
            self.queries.norms[query_idx] * self.points.norms[point_idx]
        )
        updated_idx = np.unique(query_idx)
        query_idx = np.concatenate([query_idx, np.repeat(updated_idx, self.k)])
        scores = np.concatenate([scores, self.best_scores[updated_idx].ravel()])
        ids = np.concatenate(
            [self.tree.ids[point_idx], self.best_ids[updated_idx].ravel()]
        )
        order = np.lexsort((ids, -scores, query_idx))
        ranks = ragged_range(
            0, np.diff(find_run_starts(query_idx[order]), append=len(order))
        )
        top_k = order[ranks < self.k].reshape(-1, self.k)
        self.best_ids[updated_idx], self.best_scores[updated_idx] = (
            ids[top_k],
            scores[top_k],
        )
