"""Gradient boosting on one office's rows within a single Spark task.

Trees are complete and stored in level order: node k has children 2k + 1 and 2k + 2.
"""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from panelcast.models.split_grid import (
    SplitGrid,
    find_best_splits,
    compute_child_totals,
    representative_indices,
)

# L2 regularization: a pseudo-count of zero-residual rows per leaf, which shrinks small leaves.
_PHANTOM_ROWS = 1
_BUNDLE_CODES = 64
# A grid with more positions per row than this is too sparse to save any work.
_PLACES_PER_ROW = 8
# LRU cache size for split results, since trees often reuse the same splits.
_RECENT_SPLITS = 512

Columns = pd.DataFrame | Mapping[str, np.ndarray]


def boost(
    rows: Columns,
    names: list[str],
    options: dict,
    slots: Mapping[str, Sequence] | None = None,
) -> dict:
    """Fit gradient-boosted trees, using every distinct feature value as a candidate split.

    As in Spark ML, the first tree has weight 1 and later trees use the learning rate. Rows are
    sampled per tree and features per level. Sampling is independent of the total number of trees,
    so truncating a model is equivalent to fitting one with fewer trees.

    Rows with the same ``day_number`` are aggregated for speed, which can only affect splits whose
    gain is entirely rounding error. Input may also be pivoted to one row per day, with ``cnt``
    indexed by (day, slot). In that case ``slots`` holds the features that vary by slot. If days
    have a zero-based ``stratum``, those features are indexed by (stratum, slot).
    """
    layout = (
        _layout_from_days(rows, names, slots)
        if slots
        else _layout_from_rows(rows, names)
    )
    residuals = np.array(rows["cnt"], float).ravel()
    splits = _CandidateSplits(layout)
    rng = np.random.default_rng(options["seed"])
    is_sampled = min(options["row_share"], options["feature_share"]) < 1
    features_per_level = max(int(options["feature_share"] * len(names)), 1)
    base_masks = np.tile(
        np.arange(len(names)) < features_per_level, (options["max_depth"], 1)
    )

    n_trees = options["trees"]
    n_leaves = 2 ** options["max_depth"]
    best = np.empty((n_trees, n_leaves - 1), int)
    gains = np.empty((n_trees, n_leaves - 1))
    leaf_values = np.empty((n_trees, n_leaves))
    leaf_counts = np.empty((n_trees, n_leaves), int)
    for tree in range(n_trees):
        row_mask = (
            (rng.random(len(residuals)) < options["row_share"]) * 1.0
            if is_sampled
            else None
        )
        feature_masks = rng.permuted(base_masks, axis=1) if is_sampled else base_masks
        best[tree], gains[tree], leaf, counts = splits.grow(
            residuals, row_mask, feature_masks
        )
        sums = np.bincount(
            leaf, residuals * row_mask if is_sampled else residuals, n_leaves
        )
        leaf_counts[tree] = (
            np.bincount(leaf, minlength=n_leaves) if is_sampled else counts
        )
        regularized = options["learning_rate"] * sums / (counts + _PHANTOM_ROWS)
        leaf_values[tree] = regularized if tree else sums / np.maximum(counts, 1)
        residuals -= leaf_values[tree].take(leaf, mode="wrap")
    return {
        "split_features": splits.features[best].tolist(),
        "thresholds": splits.thresholds[best].tolist(),
        "leaves": leaf_values.tolist(),
        "leaf_rows": leaf_counts.tolist(),
        "gains": np.bincount(
            splits.features[best].ravel(), gains.ravel(), len(names)
        ).tolist(),
    }


def predict(rows: Columns, names: list[str], model: Mapping) -> np.ndarray:
    """Return predictions from a model fitted by ``boost``."""
    return deque(staged_predictions(rows, names, model), 1).pop()


def staged_predictions(
    rows: Columns, names: list[str], model: Mapping
) -> Iterator[np.ndarray]:
    """Yield the initial zero predictions, then the cumulative predictions after each tree."""
    inputs = _feature_matrix(rows, names)
    leaf_indices = iter_leaf_indices(
        inputs, model["split_features"], model["thresholds"]
    )
    predictions = np.zeros(inputs.shape[1])
    yield predictions
    for leaf_values, leaf in zip(model["leaves"], leaf_indices, strict=True):
        predictions = predictions + np.asarray(leaf_values).take(leaf, mode="wrap")
        yield predictions


def iter_leaf_indices(
    inputs: np.ndarray, split_features: Sequence, thresholds: Sequence
) -> Iterator[np.ndarray]:
    """Yield every row's leaf index for each tree. ``inputs`` has shape (features, rows).

    Splits are evaluated on whole columns and cached for reuse by later trees.
    """
    goes_right = lru_cache(_RECENT_SPLITS)(
        lambda feature, threshold: inputs[feature] > threshold
    )
    for tree_features, tree_thresholds in zip(split_features, thresholds, strict=True):
        right = np.array([*map(goes_right, tree_features, tree_thresholds)]).view(
            np.uint8
        )
        leaf = np.arange(len(right) + 1, dtype=np.min_scalar_type(len(right)))[:, None]
        # Work bottom-up: each node takes the leaf index of the child the row is routed to.
        while n_nodes := len(leaf) // 2:
            leaf = leaf[::2] + right[n_nodes - 1 : 2 * n_nodes - 1] * (
                leaf[1::2] - leaf[::2]
            )
        yield leaf[0]


def table_to_arrays(table: pa.Table) -> dict[str, np.ndarray]:
    """Convert columns to NumPy arrays by name. Equal-length lists become (row, slot) arrays."""
    return {
        name: _to_numpy(table[name].combine_chunks()) for name in table.column_names
    }


def extract_trees(models: pa.Table) -> dict[str, list]:
    """Extract the fields required by ``predict`` from the first model in the table."""
    names = "split_features", "thresholds", "leaves"
    return {name: _to_numpy(models[name][0].values).tolist() for name in names}


def _to_numpy(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type) and len(values):
        return _to_numpy(values.flatten()).reshape(len(values), -1)
    return values.to_numpy(zero_copy_only=False)


def _feature_matrix(rows: Columns, names: list[str]) -> np.ndarray:
    """Return a (features, rows) matrix, raising if a feature is missing or contains NaN."""
    values = [np.asarray(rows.get(name, np.nan), float) for name in names]
    if missing := [
        name for name, col in zip(names, values, strict=True) if np.isnan(col).any()
    ]:
        raise ValueError(f"The rows lack these features: {', '.join(missing)}")
    return np.array(values)


class _GridLayout(NamedTuple):
    """A grid with ``shape`` (strata, kinds, days), where ``place`` holds each row's flat index.

    ``columns`` holds each feature's values, indexed by day if ``is_daily`` and otherwise by kind.
    """

    columns: list[np.ndarray]
    is_daily: Sequence[bool]
    shape: tuple[int, int, int]
    place: np.ndarray


class _CandidateSplits:
    """Candidate splits for a training set, ordered by feature and then by threshold."""

    def __init__(self, layout: _GridLayout):
        values, bins = zip(
            *(np.unique(column, return_inverse=True) for column in layout.columns)
        )
        (n_strata, n_kinds, n_days), sizes = layout.shape, [*map(len, values)]
        grid_shape = n_strata * n_kinds, n_strata * n_days
        self._grid = SplitGrid(
            bins, sizes, layout.is_daily, grid_shape, _BUNDLE_CODES, n_strata
        )
        self.features = self._grid.features
        self.thresholds = np.concatenate(values)
        # The last candidate is a no-split sentinel. It sends all rows left, even unseen values.
        self.thresholds[-1] = np.inf
        self._root, self._halves = self._grid.root(), lru_cache(_RECENT_SPLITS)(
            self._grid.halves
        )
        self._place = layout.place
        self._is_shared = np.bincount(layout.place).max() > 1
        self._tables = np.zeros((2, *layout.shape))
        self._fill(1, np.ones(len(self._place)))
        self._root_totals = self._grid.left_totals(self._root, self._tables)

    def grow(
        self, residuals: np.ndarray, drawn: np.ndarray | None, feature_masks: np.ndarray
    ) -> tuple:
        """Grow one tree and return its splits, gains, leaf indices and sampled row count per leaf.

        ``drawn`` is the row sampling mask. If it is None, all rows and features are used.
        """
        grid, tables, members = self._grid, self._tables, self._root
        centred = residuals - residuals.sum() / len(residuals)
        splits = []
        gains = []
        if drawn is None:
            self._fill(0, centred)
            left = np.concatenate(
                [grid.left_totals(members, tables[:1]), self._root_totals[1:]]
            )
        else:
            self._fill(0, centred * drawn)
            self._fill(1, drawn)
            left = grid.left_totals(members, tables)
        for feature_mask in feature_masks:
            if splits:
                left = compute_child_totals(
                    left, splits[-1], lambda n: grid.left_totals(members[n], tables)
                )
            right = left[:, :, -1:] - left
            score = left[0] ** 2 / (left[1] + _PHANTOM_ROWS)
            score += right[0] ** 2 / (right[1] + _PHANTOM_ROWS)
            valid = left[1] * right[1] > 0
            if drawn is not None:
                valid &= feature_mask[self.features]
            best, gain = find_best_splits((score - score[:, -1:]) * valid)
            members = members.repeat(2, axis=0)
            members &= np.concatenate([*map(self._halves, best.tolist())])
            splits.append(best)
            gains.append(gain)
        leaf_ids = np.arange(len(members), dtype=np.float32)
        leaf = grid.spread(members, leaf_ids).take(self._place, mode="wrap").astype(int)
        last_splits = enumerate(best.tolist())
        counts = np.array(
            [side.item(1, *split) for split in last_splits for side in (left, right)]
        )
        return np.concatenate(splits), np.concatenate(gains), leaf, counts

    def _fill(self, number: int, weights: np.ndarray) -> None:
        table = self._tables[number].ravel()
        if self._is_shared:
            table[:] = np.bincount(self._place, weights, len(table))
        else:
            table[self._place] = weights


def _layout_from_days(
    days: Columns, names: list[str], slots: Mapping[str, Sequence]
) -> _GridLayout:
    """Build the grid layout for input pivoted to one row per day, with one kind per slot."""
    is_daily, (n_days, n_kinds) = [name not in slots for name in names], days[
        "cnt"
    ].shape
    stratum = days.get("stratum", np.zeros(n_days, int))
    day_idx, day_rows = _reindex_within_strata(stratum, np.arange(n_days))
    n_strata, width = day_rows.shape
    daily = (
        col[day_rows]
        for col in _feature_matrix(days, [name for name in names if name not in slots])
    )
    by_kind = iter(_feature_matrix(slots, [name for name in names if name in slots]))
    columns = [next(by_kind if name in slots else daily).ravel() for name in names]
    flat_idx = (stratum[:, None] * n_kinds + np.arange(n_kinds)) * width + day_idx[
        :, None
    ]
    return _GridLayout(columns, is_daily, (n_strata, n_kinds, width), flat_idx.ravel())


def _layout_from_rows(rows: Columns, names: list[str]) -> _GridLayout:
    """Build the grid for long-format rows, stratifying days by kind set if that halves its size."""
    inputs = _feature_matrix(rows, names)
    day, kind, is_daily = _grid_coordinates(
        inputs, rows.get("day_number", np.arange(inputs.shape[1]))
    )
    # Hash collisions between days are harmless: they only widen the stratum.
    stratum = pd.factorize(np.bincount(day, np.sqrt(kind + 2)))[0][day]
    (day_idx, days), (kind_idx, kinds) = _reindex_within_strata(
        stratum, day
    ), _reindex_within_strata(stratum, kind)
    if 2 * kinds.size * days.shape[1] > (day.max() + 1) * (kind.max() + 1):
        stratum, day_idx, kind_idx = 0, day, kind
        days, kinds = (
            representative_indices(day)[None],
            representative_indices(kind)[None],
        )
    columns = [
        column[days if daily else kinds].ravel()
        for column, daily in zip(inputs, is_daily)
    ]
    shape = *kinds.shape, days.shape[1]
    flat_idx = np.ravel_multi_index((stratum, kind_idx, day_idx), shape)
    return _GridLayout(columns, is_daily, shape, flat_idx)


def _reindex_within_strata(
    stratum: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return codes renumbered within each stratum and a representative row per (stratum, code).

    Smaller strata are padded with row 0.
    """
    pair_ids = pd.factorize(stratum * len(codes) + codes, sort=True)[0]
    rows = representative_indices(pair_ids)
    strata = stratum[rows]
    local_codes = np.arange(len(rows)) - np.searchsorted(strata, strata)
    representatives = np.zeros((strata[-1] + 1, local_codes.max() + 1), int)
    representatives[strata, local_codes] = rows
    return local_codes[pair_ids], representatives


def _grid_coordinates(
    inputs: np.ndarray, dates: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's day and kind codes, and a mask of the features constant within each day.

    A kind is a distinct combination of the other features. If the grid would be too sparse, each
    row is treated as a separate day.
    """
    day = pd.factorize(dates)[0]
    kind = np.zeros(len(dates), int)
    is_daily = (inputs.take(representative_indices(day)[day], axis=1) == inputs).all(
        axis=1
    )
    for column in inputs[~is_daily]:
        kind = pd.factorize(kind * len(day) + pd.factorize(column)[0])[0]
    if (day.max() + 1) * (kind.max() + 1) > _PLACES_PER_ROW * len(day):
        return _grid_coordinates(inputs, np.arange(len(day)))
    return day, kind, is_daily
