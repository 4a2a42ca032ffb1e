"""An M-tree (Ciaccia et al., VLDB 1997) for maximum inner product search over a block of vectors.

An extra coordinate maps all vectors onto a sphere, so that a smaller distance to a query means a
larger inner product (Bachrach et al., RecSys 2014). Distances are used only for pruning; scores are
exact integers.
"""

import heapq
from dataclasses import dataclass, field
from itertools import count

import numpy as np

LEAST_SCORE, GREATEST_SCORE = -(2**63), 2**63 - 1
# Relative to the vector norms, and well above the rounding error of a distance.
_PRUNING_TOLERANCE = 1e-5


@dataclass
class Page:
    """A tree node whose entries are points. In an internal node, each routes to a child page."""

    points: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list["Page"] = field(default_factory=list)


class MetricTree:
    """An index of integer `vectors` with unique `ids`, with at most `page_size` entries per page.

    `computed` counts distance computations across all searches.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> None:
        order = np.argsort(ids)
        self.ids = ids[order]
        self.vectors = vectors[order]
        squared_norms = (self.vectors.astype(float) ** 2).sum(axis=1)
        self.square = squared_norms.max()
        self._points = np.column_stack(
            [self.vectors, np.sqrt(self.square - squared_norms)]
        )
        self._page_size = page_size
        self._random = np.random.default_rng(0)
        all_points = np.arange(len(ids))
        self._root = self._load(all_points, self._between(all_points, [0])[:, 0])
        self.computed = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> dict[str, np.ndarray]:
        """Return the top `k` vectors for each query, excluding the vector with the query's id.

        All queries share one priority queue of pages, nearest first. Each query first descends
        greedily to a leaf through its nearest entries, to get a tight pruning bound early.
        """
        top_k = _Ranking(self, ids, queries, k)
        tiebreaker = count()
        all_query_idx = np.arange(len(ids))
        root_distances = self._from_queries(top_k, all_query_idx, np.array([0]))[:, 0]
        queue = [
            (
                -np.inf,
                next(tiebreaker),
                self._root,
                np.inf,
                all_query_idx,
                root_distances,
            )
        ]
        while queue:
            priority, _, page, radius, query_idx, parent_distances = heapq.heappop(
                queue
            )
            page_in_range = parent_distances - radius <= top_k.limits[query_idx]
            query_idx = query_idx[page_in_range]
            parent_distances = parent_distances[page_in_range]
            # Prune entries by the triangle inequality, without computing any new distances.
            lower_bounds = (
                np.abs(parent_distances[:, None] - page.parent_distances) - page.radii
            )
            is_candidate = lower_bounds <= top_k.limits[query_idx, None]
            query_idx = query_idx[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            if not len(entries):
                continue

            distances = self._from_queries(top_k, query_idx, page.points[entries])
            in_range = distances - page.radii[entries] <= top_k.limits[query_idx, None]
            if not page.children:
                top_k.offer(query_idx, page.points[entries], in_range)
                continue
            nearest = distances.argmin(axis=1) if priority == -np.inf else -1
            for column, entry in enumerate(entries):
                child = page.children[entry]
                radius = page.radii[entry]
                for is_greedy_descent in (True, False):
                    query_mask = in_range[:, column] & (
                        (nearest == column) == is_greedy_descent
                    )
                    if query_mask.any():
                        child_distances = distances[query_mask, column]
                        child_priority = (
                            -np.inf
                            if is_greedy_descent
                            else child_distances.min() - radius
                        )
                        item = (
                            child_priority,
                            next(tiebreaker),
                            child,
                            radius,
                            query_idx[query_mask],
                            child_distances,
                        )
                        heapq.heappush(queue, item)
        return top_k.results()

    def _load(self, points: np.ndarray, parent_distances: np.ndarray) -> Page:
        """Bulk-load a subtree by sampling pivots and assigning each point to the nearest one."""
        if len(points) <= self._page_size:
            return Page(points, parent_distances, np.zeros(len(points)))
        fanout = min(self._page_size, 2 * len(points) // self._page_size)
        pivots = self._random.choice(len(points), fanout, replace=False)
        distances = self._between(points, points[pivots])
        assignments = distances.argmin(axis=1)
        if np.bincount(assignments).max() > 0.9 * len(points):
            # Duplicate points cannot be split by distance, so fall back to round-robin.
            assignments = np.arange(len(points)) % fanout
        cluster_ids = np.unique(assignments)
        clusters = [
            (points[assignments == i], distances[assignments == i, i])
            for i in cluster_ids
        ]
        radii = np.array([pivot_distances.max() for _, pivot_distances in clusters])
        children = [self._load(*cluster) for cluster in clusters]
        return Page(
            points[pivots[cluster_ids]],
            parent_distances[pivots[cluster_ids]],
            radii,
            children,
        )

    def _between(self, points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
        products = self._points[points] @ self._points[other_points].T
        return np.sqrt(np.maximum(2 * (self.square - products), 0))

    def _from_queries(
        self, top_k: "_Ranking", query_idx: np.ndarray, points: np.ndarray
    ) -> np.ndarray:
        self.computed += len(query_idx) * len(points)
        products = top_k.floats[query_idx] @ self._points[points, :-1].T
        return np.sqrt(np.maximum(top_k.squares[query_idx, None] - 2 * products, 0))


class _Ranking:
    """The running top-k points per query, and the distance bounds (`limits`) used for pruning."""

    def __init__(
        self, tree: MetricTree, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> None:
        self._tree = tree
        self._ids = ids
        self._queries = queries
        self._k = k
        self._nothing = len(tree.ids)
        self._points = np.full((len(ids), k), self._nothing)
        self._scores = np.full((len(ids), k), LEAST_SCORE)
        self.floats = queries.astype(float)
        self.squares = (self.floats**2).sum(axis=1) + tree.square
        self.limits = np.full(len(ids), np.inf)

    def offer(
        self, query_idx: np.ndarray, points: np.ndarray, mask: np.ndarray
    ) -> None:
        """Score the query-point pairs selected by `mask`, then update the top k and the bounds."""
        mask = mask & (self._ids[query_idx, None] != self._tree.ids[points])
        has_candidates = mask.any(axis=1)
        query_idx = query_idx[has_candidates]
        mask = mask[has_candidates]
        rows, columns = np.nonzero(mask)
        scores = np.full(mask.shape, LEAST_SCORE)
        scores[rows, columns] = self._exact(query_idx[rows], points[columns])
        scores = np.hstack([self._scores[query_idx], scores])
        points = np.hstack(
            [self._points[query_idx], np.where(mask, points, self._nothing)]
        )
        top_k_idx = np.lexsort((points, ~scores))[:, : self._k]
        self._scores[query_idx] = np.take_along_axis(scores, top_k_idx, axis=1)
        self._points[query_idx] = np.take_along_axis(points, top_k_idx, axis=1)

        kth_scores = self._scores[query_idx, -1]
        sum_squares = self.squares[query_idx]
        limits = np.sqrt(
            np.maximum(sum_squares - 2.0 * kth_scores, 0)
        ) + _PRUNING_TOLERANCE * np.sqrt(sum_squares)
        self.limits[query_idx] = np.where(kth_scores > LEAST_SCORE, limits, np.inf)

    def results(self) -> dict[str, np.ndarray]:
        """Return the `query_id`, `vec_id` and `score` of all top-k pairs."""
        rows, columns = np.nonzero(self._points != self._nothing)
        return {
            "query_id": self._ids[rows],
            "vec_id": self._tree.ids[self._points[rows, columns]],
            "score": self._scores[rows, columns],
        }

    def _exact(self, query_idx: np.ndarray, points: np.ndarray) -> np.ndarray:
        queries = self._queries[query_idx]
        vectors = self._tree.vectors[points]
        if self.squares[query_idx].max(initial=0) < GREATEST_SCORE:
            return np.einsum("ij,ij->i", queries, vectors)
        products = (queries.astype(object) * vectors.astype(object)).sum(axis=1)
        return products.clip(LEAST_SCORE, GREATEST_SCORE).astype(np.int64)
