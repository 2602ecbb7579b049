"""An R-tree over count vectors, used to generate candidates for set similarity search.

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket token
counts. The sum of the element-wise minima of two vectors is an upper bound on the overlap of their
sets. Using the upper corner of a bounding box gives a bound for every set in that box.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from panelcast.llm.arrays import offsets_to_row_indices

NODE_CAPACITY = 16

# With more than a few tokens per bucket, unrelated sets get similar count vectors.
_TOKENS_PER_GROUP = 2


def count_vectors(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a count vector per set of token hashes. The bucket count grows with mean set size."""
    num_sets = len(offsets) - 1
    num_buckets = max(8, len(tokens) // (num_sets * _TOKENS_PER_GROUP))
    flat_indices = offsets_to_row_indices(offsets) * num_buckets + (
        tokens % np.uint64(num_buckets)
    ).astype(np.int64)
    return (
        np.bincount(flat_indices, minlength=num_sets * num_buckets)
        .astype(np.int32)
        .reshape(num_sets, num_buckets)
    )


class _BoundingBoxes(NamedTuple):
    """The nodes of one tree level. Node ``n`` covers the ``n``-th chunk of the level below."""

    lower: np.ndarray
    upper: np.ndarray
    least_size: np.ndarray
    most_overlap: np.ndarray


class CountTree:
    """A packed R-tree, bulk-loaded top-down by splitting on the highest-variance dimension.

    ``max_overlaps`` holds, for each point, an upper bound on its set's overlap with any other set.
    """

    def __init__(self, points: np.ndarray, max_overlaps: np.ndarray):
        self._order = _spatial_order(points, np.arange(len(points)))
        points = points[self._order]
        self._levels = [
            _BoundingBoxes(
                points, points, points.sum(axis=1), max_overlaps[self._order]
            )
        ]
        while len((children := self._levels[0]).lower) > NODE_CAPACITY:
            starts = np.arange(0, len(children.lower), NODE_CAPACITY)
            boxes = _BoundingBoxes(
                np.minimum.reduceat(children.lower, starts),
                np.maximum.reduceat(children.upper, starts),
                np.minimum.reduceat(children.least_size, starts),
                np.maximum.reduceat(children.most_overlap, starts),
            )
            self._levels.insert(0, boxes)

    def search(
        self, query: np.ndarray, max_overlap: int, threshold: Fraction
    ) -> np.ndarray:
        """Return the indices of all sets that may meet the Jaccard threshold, best margin first."""
        nodes = np.zeros(1, np.int64)
        query_size = query.sum()
        for boxes in self._levels:
            nodes = (nodes[:, None] * NODE_CAPACITY + np.arange(NODE_CAPACITY)).ravel()
            nodes = nodes[nodes < len(boxes.lower)]
            overlap_bound = np.minimum(boxes.upper[nodes], query).sum(axis=1)
            overlap_bound = np.minimum(
                overlap_bound, np.minimum(boxes.most_overlap[nodes], max_overlap)
            )
            union_bound = np.maximum(boxes.lower[nodes], query).sum(axis=1)
            union_bound = np.maximum(
                union_bound, query_size + boxes.least_size[nodes] - overlap_bound
            )
            margin = (
                overlap_bound * threshold.denominator
                - union_bound * threshold.numerator
            )
            nodes = nodes[margin >= 0]
            margin = margin[margin >= 0]
        return self._order[nodes[np.argsort(-margin, kind="stable")]]


def _spatial_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    if len(indices) <= NODE_CAPACITY:
        return indices
    axis = points[indices].var(axis=0).argmax()
    indices = indices[np.argsort(points[indices, axis], kind="stable")]
    halves = np.split(indices, [1 << (len(indices) - 1).bit_length() - 1])
    return np.concatenate([_spatial_order(points, half) for half in halves])
