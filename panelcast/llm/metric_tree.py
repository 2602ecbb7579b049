"""An M-tree over Euclidean points with best-first search (Ciaccia, Patella and Zezula, 1997).

Each node is a page of entries. An entry stores an object, its distance to the parent routing
object, and the covering radius of its subtree. The triangle inequality gives two lower bounds on
the distance from a query to any point in that subtree:

- ``|d(query, parent) - d(entry, parent)| - radius``, which needs no new distance computation.
- ``d(query, entry) - radius``, which orders the priority queue of pages.

Queries traverse the tree as a batch, so each page is visited once for all queries that need it.
"""

import heapq
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np

PAGE_ENTRIES = 128

# Distances are computed from dot products, so rounding error is about sqrt(machine epsilon).
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _Page:
    objects: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list["_Page"]


class MetricTree:
    """An M-tree bulk-loaded from the rows of ``points``, which must be non-empty."""

    def __init__(self, points: np.ndarray, page_entries: int = PAGE_ENTRIES):
        if page_entries < 2:
            raise ValueError("A page must hold at least two entries")
        self._points = points
        self._page_entries = page_entries
        self._random = np.random.default_rng(0)
        self._root = self._load(
            np.arange(len(points)), distances(points, points[:1])[:, 0]
        )

    def search(
        self,
        queries: np.ndarray,
        on_candidates: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> int:
        """Pass every point within each query's search radius to ``on_candidates``.

        Search radii start at infinity. The callback receives query indices and point indices,
        records any matches among those pairs, and returns the updated radii for those queries.

        Returns the number of distance computations.
        """
        tolerance = _TOLERANCE * sum(
            np.linalg.norm(p, axis=1).max() for p in (self._points, queries)
        )
        radii = np.full(len(queries), np.inf)
        n_distances = len(queries)
        tiebreaker = count()
        root_dists = distances(queries, self._points[:1])[:, 0]
        queue = [
            (
                0.0,
                next(tiebreaker),
                self._root,
                np.inf,
                np.arange(len(queries)),
                root_dists,
            )
        ]
        while queue:
            _, _, page, covering_radius, query_idx, parent_dists = heapq.heappop(queue)
            in_range = parent_dists - covering_radius <= radii[query_idx]
            query_idx = query_idx[in_range]
            parent_dists = parent_dists[in_range]
            parent_bounds = (
                np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
            )
            is_candidate = parent_bounds <= radii[query_idx, None]
            query_idx = query_idx[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            n_distances += len(query_idx) * len(entries)
            if not page.children:
                if len(query_idx):
                    radii[query_idx] = (
                        on_candidates(query_idx, page.objects[entries]) + tolerance
                    )
                continue
            dist_matrix = distances(
                self._points[page.objects[entries]], queries[query_idx]
            )
            for entry, entry_dists in zip(entries.tolist(), dist_matrix):
                lower_bounds = entry_dists - page.radii[entry]
                if (in_range := lower_bounds <= radii[query_idx]).any():
                    child = (
                        page.children[entry],
                        page.radii[entry],
                        query_idx[in_range],
                        entry_dists[in_range],
                    )
                    heapq.heappush(
                        queue, (lower_bounds[in_range].min(), next(tiebreaker), *child)
                    )
        return n_distances

    def _load(self, point_idx: np.ndarray, parent_dists: np.ndarray) -> _Page:
        """Recursively cluster points around sampled pivots until each cluster fits on a page."""
        if len(point_idx) <= self._page_entries:
            return _Page(point_idx, parent_dists, np.zeros(len(point_idx)), [])
        n_pivots = min(self._page_entries, -(-2 * len(point_idx) // self._page_entries))
        pivots = self._random.choice(len(point_idx), n_pivots, replace=False)
        pivot_dists = distances(
            self._points[point_idx], self._points[point_idx[pivots]]
        )
        labels = pivot_dists.argmin(axis=1)
        if np.bincount(labels).max() > 0.9 * len(point_idx):
            # Duplicate points cannot be separated by distance, so assign them round-robin.
            labels = np.arange(len(point_idx)) % n_pivots
        nonempty = np.unique(labels)
        clusters = [
            (point_idx[labels == n], pivot_dists[labels == n, n]) for n in nonempty
        ]
        radii = np.array([dists.max() for _, dists in clusters])
        children = [self._load(*cluster) for cluster in clusters]
        return _Page(
            point_idx[pivots[nonempty]], parent_dists[pivots[nonempty]], radii, children
        )


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix between two sets of points."""
    squared_dists = (
        squared_norms(left)[:, None] + squared_norms(right) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_dists, 0))
