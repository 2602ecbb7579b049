"""Aggregate statistics for every candidate split when rows form a category-by-day grid.

Each feature varies along one axis: it describes either the day (e.g. weekday) or the row category
(e.g. brand). A tree node is therefore the cross product of a set of categories and a set of days.
Its membership mask (``members``) has one flag per day followed by one per category, and its sums
are computed with two matrix multiplications.

If some categories occur only on certain days (e.g. a brand's Monday mean), the grid can be split
into equal-sized *strata* of consecutive categories and days. The tables then omit the empty blocks.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd

# Gains within this factor of the maximum differ from it only by rounding error.
_AS_GOOD = 1 - 1e-9
# Reserved codes: one that is never assigned, and one that pads the axis with fewer bundles.
_EMPTY, _PADDING = 0, 1


class SplitGrid:
    """The candidate splits of a grid, indexed by feature and then by threshold.

    The last candidate is a "no split" sentinel that sends all rows to the left child.
    """

    def __init__(
        self,
        bins: Sequence[np.ndarray],
        sizes: Sequence[int],
        is_daily: Sequence[bool],
        shape: tuple[int, int],
        max_bundle_codes: int,
        num_strata: int = 1,
    ):
        """Per feature, ``bins`` holds each day's or category's bin and ``sizes`` the bin count."""
        self._days, mask_size = shape[1], sum(shape)
        self._strata, self._level_codes = num_strata, {}
        self.features = np.arange(len(sizes)).repeat(sizes)
        offsets = np.cumsum(sizes) - sizes
        self._sides, self._earlier = np.where(is_daily, 0, 1), self.features.astype(
            float
        )
        self._across = np.stack(
            [np.arange(mask_size) >= self._days, np.arange(mask_size) < self._days]
        )
        self._own = np.zeros((len(sizes), mask_size), np.min_scalar_type(sum(sizes)))

        codes = {}
        candidates = []
        source_codes = []
        self._size = _PADDING + 1
        for axis, span in enumerate([slice(self._days), slice(self._days, None)]):
            axis_bins = {
                feature: bins[feature]
                for feature in np.flatnonzero(self._sides == axis)
            }
            for bundle_idx, (joint_codes, features) in enumerate(
                _bundle_features(axis_bins, max_bundle_codes)
            ):
                codes.setdefault(bundle_idx, np.full(mask_size, _PADDING))[span] = (
                    joint_codes + self._size
                )
                representatives = representative_indices(joint_codes)
                for feature in features:
                    self._own[feature, span] = bins[feature] + offsets[feature]
                    candidates.append(bins[feature][representatives] + offsets[feature])
                    source_codes.append(np.arange(len(representatives)) + self._size)
                self._size += len(representatives)
        self._codes = np.stack([*codes.values()]).astype(np.min_scalar_type(self._size))
        candidates = np.concatenate(candidates)
        sorted_codes = np.concatenate(source_codes)[candidates.argsort(kind="stable")]
        self._by_candidate = np.append(_EMPTY, sorted_codes)
        self._ends = np.bincount(candidates, minlength=len(self.features)).cumsum()

    def root(self) -> np.ndarray:
        """Return the membership mask of the root node."""
        return np.ones((1, self._own.shape[1]), bool)

    def children(self, members: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Apply each node's selected split and return the membership masks of the next level."""
        children = np.empty((len(members), 2, members.shape[1]), bool)
        for parent_mask, candidate, child_masks in zip(
            members, splits.tolist(), children, strict=True
        ):
            np.logical_and(parent_mask, self.halves(candidate), out=child_masks)
        return children.reshape(-1, members.shape[1])

    def halves(self, candidate: int) -> np.ndarray:
        """Return the left and right child masks from splitting the root on ``candidate``."""
        feature = self.features[candidate]
        goes_right = self._own[feature] > candidate
        return np.array([~goes_right, goes_right | self._across[self._sides[feature]]])

    def spread(self, members: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Map each (stratum, category, day) cell to the value of its node in this tree level."""
        day_masks, category_masks = self._by_stratum(members.astype(values.dtype))
        return (category_masks.mT * values) @ day_masks

    def nodes_by_kind(self, members: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each day's node index in a level, per category. Faster than ``spread`` on many days."""
        node_ids = np.arange(len(members), dtype=np.min_scalar_type(len(members)))
        day_node_ids = members[:, : self._days].view(np.uint8) * node_ids[:, None]
        return (
            day_node_ids[node_mask].max(axis=0)
            for node_mask in members[:, self._days :].T
        )

    def left_totals(self, members: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return left-child sums indexed by table, node and candidate split.

        Each input table is indexed by stratum, category and day.
        """
        num_nodes = len(members)
        member_indices = members.ravel().nonzero()[0]
        if num_nodes not in self._level_codes:
            offsets = np.arange(num_nodes)[:, None] * self._size
            self._level_codes[num_nodes] = (self._codes[:, None] + offsets).reshape(
                -1, members.size
            )
        sums, codes = (
            np.empty((len(tables), *members.shape)),
            self._level_codes[num_nodes],
        )
        day_masks, category_masks = self._by_stratum(members.astype(float))
        day_sums, category_sums = self._by_stratum(sums)
        np.matmul(category_masks, tables, out=day_sums)
        np.matmul(day_masks, tables.mT, out=category_sums)
        sums = sums.reshape(len(tables), 1, -1)
        if len(member_indices) < members.size:
            sums, codes = sums.take(member_indices, 2, mode="wrap"), codes.take(
                member_indices, 1, mode="wrap"
            )
        weights, codes = (
            sums.repeat(len(codes), 1).reshape(len(tables), -1),
            codes.ravel(),
        )
        totals = np.array(
            [np.bincount(codes, w, num_nodes * self._size) for w in weights], float
        )
        return self._left_of(totals.reshape(-1, num_nodes, self._size))

    def gathered_totals(
        self, members: np.ndarray, tables: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Like ``left_totals``, but read only each node's cells of large category-by-day tables."""
        totals = np.zeros((len(tables), len(members), self._size))
        for node, mask in enumerate(members):
            member_indices = mask.nonzero()[0]
            days, categories = np.split(
                member_indices, [member_indices.searchsorted(self._days)]
            )
            bundles = self._codes.take(member_indices, 1, mode="wrap").astype(int)
            for table, histogram in zip(tables, totals[:, node]):
                sums = _marginal_sums(table, categories - self._days, days)
                for codes in bundles:
                    histogram += np.bincount(codes, sums, self._size)
        return self._left_of(totals)

    def _left_of(self, totals: np.ndarray) -> np.ndarray:
        """Convert histograms indexed by table, node and code to left-child sums per candidate."""
        prefix_sums = totals.take(self._by_candidate, 2, mode="wrap").cumsum(2)
        left = prefix_sums.take(self._ends, 2, mode="wrap")
        # The prefix sum includes the node's full total once for each preceding feature.
        left -= self._earlier * (prefix_sums[:, :, -1:] / len(self._own))
        return left

    def _by_stratum(self, node_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split mask-shaped values into day and category views, indexed by stratum and node."""
        shape = *node_values.shape[:-1], self._strata, -1
        days = node_values[..., : self._days]
        categories = node_values[..., self._days :]
        return days.reshape(shape).swapaxes(-3, -2), categories.reshape(shape).swapaxes(
            -3, -2
        )


def compute_child_totals(
    left: np.ndarray, splits: np.ndarray, compute_totals: Callable
) -> np.ndarray:
    """Compute the next level's left sums and counts using histogram subtraction.

    ``compute_totals`` runs only for the smaller sibling. The larger is the parent minus the smaller.
    """
    row_count = left[1].item
    node_splits = enumerate(splits.tolist())
    smaller_nodes = np.array(
        [
            2 * n + (2 * row_count(n, split) > row_count(n, -1))
            for n, split in node_splits
        ]
    )
    smaller_totals = compute_totals(smaller_nodes)
    left = (left - smaller_totals).repeat(2, axis=1)
    left[:, smaller_nodes] = smaller_totals
    return left


def find_best_splits(gain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's first best split ("no split" if no gain is positive) and its gain."""
    max_gain = gain.max(axis=1)
    best_splits = (gain >= _AS_GOOD * max_gain[:, None]).argmax(axis=1)
    return np.where(max_gain > 0, best_splits, gain.shape[1] - 1), max_gain


def representative_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each code. Codes must be consecutive from 0."""
    indices = np.empty(codes.max() + 1, int)
    indices[codes] = np.arange(len(codes))
    return indices


def _marginal_sums(
    table: np.ndarray, categories: np.ndarray, days: np.ndarray
) -> np.ndarray:
    """Return per-day sums followed by per-category sums over the given categories and days."""
    sums = np.zeros(len(days) + len(categories))
    for i, category in enumerate(categories, start=len(days)):
        row = (
            table[category].take(days, mode="wrap")
            if len(days) < table.shape[1]
            else table[category]
        )
        row = row.astype(float, copy=False)
        sums[: len(days)] += row
        sums[i] = row.sum()
    return sums


def _bundle_features(
    bins: Mapping[int, np.ndarray], max_codes: int
) -> list[tuple[np.ndarray, list[int]]]:
    """Bundle features with low joint cardinality into one encoding to aggregate them in one pass."""
    bundles = []
    for feature, feature_bins in sorted(
        bins.items(), key=lambda entry: -entry[1].max()
    ):
        joint_codes = [
            pd.factorize(codes * (feature_bins.max() + 1) + feature_bins)[0]
            for codes, _ in bundles
        ]
        if eligible := [
            i for i, codes in enumerate(joint_codes) if codes.max() < max_codes
        ]:
            best = min(
                eligible, key=lambda i: joint_codes[i].max() - bundles[i][0].max()
            )
            bundles[best] = joint_codes[best], [*bundles[best][1], feature]
        else:
            bundles.append((pd.factorize(feature_bins)[0], [feature]))
    return bundles
