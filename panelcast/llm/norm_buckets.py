"""Sparse maximum inner product search using LEMP (Teflioudi, Gemulla and Mykytiuk, 2015).

Vectors are sorted by descending norm and split into buckets. Since ``dot(q, v) <= |q| |v|``, a
query can prune a bucket whose largest norm cannot reach its current k-th best score, along with all
later buckets.

Within a bucket, a query scans the posting lists of its highest-weight (*focus*) coordinates. The
contribution of the remaining coordinates is bounded both by the bucket's per-coordinate maxima and
by the product of the two residual norms. Only vectors that pass this bound are scored exactly,
using integer arithmetic.
"""

from typing import NamedTuple

import numpy as np

from panelcast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    iter_batch_slices,
)

BUCKET_ROWS = 512

# Bounds are doubles, so each is widened by far more than its rounding error.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-6
# Focus coordinates are chosen so that the rest add at most this fraction of the score threshold.
_RESIDUAL_FRACTION = 0.5
_QUERY_VALUE_BATCH_SIZE = 1 << 12
_LOOKUP_BATCH_SIZE = 1 << 20


class SparseVectors(NamedTuple):
    """Vectors in CSR format, each with positive integer ``values`` at distinct ``coordinates``."""

    offsets: np.ndarray
    coordinates: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseVectors":
        """Select rows by index, in the given order."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], sizes)
        return SparseVectors(
            lengths_to_offsets(sizes), self.coordinates[indices], self.values[indices]
        )

    def where(self, mask: np.ndarray) -> "SparseVectors":
        """Filter values with a boolean mask, preserving all rows."""
        offsets = lengths_to_offsets(mask)[self.offsets]
        return SparseVectors(offsets, self.coordinates[mask], self.values[mask])

    def squared_lengths(self) -> np.ndarray:
        """Return the squared L2 norm of each row."""
        squares = np.square(self.values, dtype=float)
        return np.bincount(
            offsets_to_row_indices(self.offsets), squares, len(self.offsets) - 1
        )


class NormBucketSearch:
    """Track each query's top ``k`` positive scores across all vectors passed to ``offer``.

    Ties go to the smaller id. ``bounded`` counts the query-vector pairs that passed norm-based
    pruning, and ``scored`` counts those that also passed coordinate-based pruning.
    """

    def __init__(self, queries: SparseVectors, k: int, bucket_rows: int = BUCKET_ROWS):
        weight_order = np.lexsort(
            (-queries.values, offsets_to_row_indices(queries.offsets))
        )
        self._queries = SparseVectors(
            queries.offsets,
            queries.coordinates[weight_order],
            queries.values[weight_order],
        )
        self._lengths = np.sqrt(queries.squared_lengths())
        self._sizes = np.diff(queries.offsets)
        self._k, self._bucket_rows = k, bucket_rows
        self._ids, self._scores = np.zeros((2, len(self._sizes), k), np.int64)
        self.bounded = self.scored = 0

    def offer(self, ids: np.ndarray, vectors: SparseVectors) -> None:
        """Search a batch of vectors, using results from earlier batches for pruning."""
        norms = np.sqrt(vectors.squared_lengths())
        norm_order = np.argsort(-norms, kind="stable")
        for start in range(0, len(ids), self._bucket_rows):
            rows = norm_order[start : start + self._bucket_rows]
            query_idx = np.flatnonzero(
                self._lengths * norms[rows[0]] * _BOUND_TOLERANCE_FACTOR
                >= self._needed()
            )
            if not len(query_idx):
                return
            bucket = _Bucket(vectors.take(rows))
            for batch in iter_batch_slices(
                lengths_to_offsets(self._sizes[query_idx]), _QUERY_VALUE_BATCH_SIZE
            ):
                self._search(bucket, ids[rows], query_idx[batch])

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, vector id and score of each current top-k match."""
        is_match = self._scores > 0
        return np.nonzero(is_match)[0], self._ids[is_match], self._scores[is_match]

    def _needed(self) -> np.ndarray:
        return np.maximum(self._scores[:, -1], 1)

    def _search(
        self, bucket: "_Bucket", ids: np.ndarray, query_idx: np.ndarray
    ) -> None:
        queries = bucket.renumber(self._queries.take(query_idx))
        thresholds = self._needed()[query_idx]
        lower, upper = bucket.bounds(queries, thresholds * _RESIDUAL_FRACTION)
        if len(ids) >= self._k:
            thresholds = np.maximum(
                thresholds, np.partition(lower, -self._k)[:, -self._k]
            )
        query_rows, rows = np.nonzero(
            upper * _BOUND_TOLERANCE_FACTOR >= thresholds[:, None]
        )
        self.bounded, self.scored = self.bounded + upper.size, self.scored + len(rows)
        for batch in iter_batch_slices(
            lengths_to_offsets(np.diff(queries.offsets)[query_rows]), _LOOKUP_BATCH_SIZE
        ):
            scores = bucket.scores(queries.take(query_rows[batch]), rows[batch])
            self._keep(query_idx[query_rows[batch]], ids[rows[batch]], scores)

    def _keep(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_idx = np.unique(query_idx)
        query_idx = np.append(query_idx, updated_idx.repeat(self._k))
        ids = np.append(ids, self._ids[updated_idx])
        scores = np.append(scores, self._scores[updated_idx])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[run_offsets(query_idx[order])[:-1, None] + np.arange(self._k)]
        self._ids[updated_idx], self._scores[updated_idx] = ids[top_k], scores[top_k]


class _Bucket:
    """An inverted index over vectors of similar norm, with one posting list per used coordinate."""

    def __init__(self, vectors: SparseVectors):
        order = np.argsort(vectors.coordinates, kind="stable")
        self._squares = vectors.squared_lengths()
        self._offsets = run_offsets(vectors.coordinates[order])
        self._coordinates = vectors.coordinates[order[self._offsets[:-1]]]
        self._rows = offsets_to_row_indices(vectors.offsets)[order]
        self._values = vectors.values[order]
        self._cells = (
            offsets_to_row_indices(self._offsets) * len(self._squares) + self._rows
        )
        self._peaks = np.maximum.reduceat(self._values, self._offsets[:-1])

    def renumber(self, queries: SparseVectors) -> SparseVectors:
        """Map query coordinates to posting list indices, dropping those not in this bucket."""
        list_idx = np.searchsorted(self._coordinates, queries.coordinates)
        in_bucket = self._coordinates.take(list_idx, mode="clip") == queries.coordinates
        return queries._replace(coordinates=list_idx).where(in_bucket)

    def bounds(
        self, queries: SparseVectors, max_gap: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds per query and row, at most ``max_gap`` apart."""
        query_idx = offsets_to_row_indices(queries.offsets)
        n_rows = len(self._squares)
        max_scores = queries.values * self._peaks[queries.coordinates]
        prefix_sums = lengths_to_offsets(max_scores)
        in_focus = (
            prefix_sums[queries.offsets[query_idx + 1]] - prefix_sums[:-1]
            > max_gap[query_idx]
        )

        focus = queries.where(in_focus)
        list_sizes = np.diff(self._offsets)[focus.coordinates]
        indices = concat_ranges(self._offsets[focus.coordinates], list_sizes)
        pair_keys = (offsets_to_row_indices(focus.offsets) * n_rows).repeat(
            list_sizes
        ) + self._rows[indices]
        values = self._values[indices].astype(float)
        partial_scores, focus_sq_norms = (
            np.bincount(pair_keys, values * factors, len(max_gap) * n_rows).reshape(
                -1, n_rows
            )
            for factors in (focus.values.repeat(list_sizes), values)
        )
        residual_sq_norms = self._squares * _BOUND_TOLERANCE_FACTOR - focus_sq_norms
        norm_bound = np.sqrt(
            queries.where(~in_focus).squared_lengths()[:, None] * residual_sq_norms
        )
        max_score_bound = np.bincount(query_idx, max_scores * ~in_focus, len(max_gap))[
            :, None
        ]
        return partial_scores, partial_scores + np.minimum(norm_bound, max_score_bound)

    def scores(self, queries: SparseVectors, rows: np.ndarray) -> np.ndarray:
        """Return the exact inner product of each query ``i`` with bucket row ``rows[i]``."""
        keys = (
            queries.coordinates * len(self._squares)
            + rows[offsets_to_row_indices(queries.offsets)]
        )
        indices = np.minimum(np.searchsorted(self._cells, keys), len(self._cells) - 1)
        products = (
            queries.values * self._values[indices] * (self._cells[indices] == keys)
        )
        return np.diff(lengths_to_offsets(products)[queries.offsets])
