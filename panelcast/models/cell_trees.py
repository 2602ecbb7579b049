"""Histogram-based gradient boosting on cells: groups of rows that share all feature bins.

Under squared error, a cell's row count and residual sum are sufficient statistics for fitting a
tree. Trees are complete and stored in level order: node k has children 2k + 1 and 2k + 2.
"""

from collections.abc import Callable, Iterable, Sequence
from math import ceil

import numpy as np

from panelcast.models.split_grid import (
    SplitGrid,
    find_best_splits,
    compute_child_totals,
)

# Large enough to aggregate ten years of all calendar features in one bundle.
_BUNDLE_CODES = 4096
# Tolerance relative to the label scale. Smaller differences between means are rounding error.
_ROUNDING = 1e-10

# One boosting step: a tree's split candidate indices and its leaf values.
Step = tuple[np.ndarray, np.ndarray]


def build_block(
    number: int,
    feature_values: Sequence[np.ndarray],
    is_daily: Sequence[bool],
    thresholds: Sequence[np.ndarray],
    counts: np.ndarray,
    label_sums: np.ndarray,
    sum_squares: np.ndarray,
) -> dict:
    """Build one partition's cells from counts and sums by (kind, day) and daily sums of squares."""
    bins = [
        np.searchsorted(edges, x)
        for edges, x in zip(thresholds, feature_values, strict=True)
    ]
    sizes = [len(edges) + 1 for edges in thresholds]
    within_cell_sse = sum_squares - (label_sums**2 / np.maximum(counts, 1)).sum(axis=0)
    return {
        "number": number,
        "grid": SplitGrid(bins, sizes, is_daily, counts.shape, _BUNDLE_CODES),
        "counts": np.ascontiguousarray(counts, np.min_scalar_type(counts.max())),
        "residuals": np.ascontiguousarray(label_sums),
        "squares_within": np.maximum(within_cell_sse, 0).sum(),
        "trees": 0,
    }


def after(block: dict, steps: Sequence[Step]) -> dict:
    """Return a copy of the block with its residuals updated by the given boosting steps."""
    grid = block["grid"]
    residuals = block["residuals"].copy() if steps else block["residuals"]
    for splits, leaf_values in steps:
        for kind, nodes in enumerate(grid.nodes_by_kind(_members(grid, splits))):
            residuals[kind] -= leaf_values.take(nodes) * block["counts"][kind]
    return block | {"residuals": residuals, "trees": block["trees"] + len(steps)}


def left_totals(
    block: dict, splits: np.ndarray, nodes: np.ndarray, options: dict
) -> np.ndarray:
    """Return each candidate's left residual sum and count for the ``nodes`` below ``splits``."""
    grid = block["grid"]
    return grid.gathered_totals(_members(grid, splits)[nodes], _drawn(block, options))


def squared_errors(block: dict, steps: Sequence[Step]) -> np.ndarray:
    """Return the block's sum of squared errors after each boosting step."""
    errors = []
    row_counts = np.maximum(block["counts"], 1.0)
    for step in steps:
        block = after(block, [step])
        errors.append(
            block["squares_within"] + (block["residuals"] ** 2 / row_counts).sum()
        )
    return np.array(errors)


def boost(
    totals_fn: Callable, sizes: Sequence[int], used: Sequence[int], options: dict
) -> list:
    """Fit boosted trees on the ``used`` feature indices. ``sizes`` holds every feature's bin count.

    ``totals_fn(steps, splits, nodes)`` returns ``left_totals`` over all cells after those steps. As
    in Spark ML, the first tree has weight 1, features are sampled per node, and ties go to the
    first feature in ``used``.
    """
    features = np.arange(len(sizes)).repeat(sizes)
    candidates = np.concatenate(
        [*(np.flatnonzero(features == f) for f in used), [sum(sizes) - 1]]
    )
    feature_pos = np.append(np.arange(len(used)).repeat(np.take(sizes, used)), 0)
    mask = np.arange(len(used)) < ceil(options["feature_share"] * len(used))
    rng = np.random.default_rng(options["seed"] % 2**64)
    trees = []
    steps = []
    scale = 0.0
    for _ in range(options["trees"]):
        splits, gains, is_active = np.zeros(0, int), np.zeros(0), np.ones(1, bool)
        left = totals_fn(steps, splits, np.zeros(1, int))
        totals, best = [left[:, :, -1]], splits
        for level in range(options["max_depth"]):
            if level:
                left = compute_child_totals(
                    left, best, lambda nodes: totals_fn(steps, splits, nodes)
                )
            sides = np.stack([left, left[:, :, -1:] - left], axis=1)
            sums, counts = sides.take(candidates, axis=3)
            means = sums / np.maximum(counts, 1)
            n_pairs = counts[0] * counts[1]
            scale = max(scale, np.abs(means).max())
            mean_diff = np.abs(means[0] - means[1])
            sampled = (
                rng.permuted(np.tile(mask, (len(is_active), 1)), axis=1)
                & is_active[:, None]
            )
            valid = sampled[:, feature_pos] & (mean_diff > _ROUNDING * scale)
            best, gain = find_best_splits(
                valid * mean_diff**2 * n_pairs / np.maximum(counts.sum(0), 1)
            )
            best = candidates[best]
            is_active = (gain > 0).repeat(2)
            totals.append(
                sides[:, :, np.arange(len(best)), best].swapaxes(1, 2).reshape(2, -1)
            )
            splits, gains = np.append(splits, best), np.append(gains, gain)
        rate = options["learning_rate"] if steps else 1
        steps.append((splits, rate * totals[-1][0] / np.maximum(totals[-1][1], 1)))
        trees.append({"step": steps[-1], "gains": gains, "totals": np.hstack(totals)})
    return trees


def boost_blocks(
    blocks: Iterable[dict], sizes: Sequence[int], used: Sequence[int], options: dict
) -> list:
    """Run ``boost`` in a single task, reusing samples and node membership across tree levels."""
    blocks = sorted(blocks, key=lambda block: block["number"])

    def sum_left_totals(
        steps: list[Step], splits: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        totals = 0
        for block in blocks:
            grid = block["grid"]
            if len(splits):
                block["members"] = grid.children(
                    block["members"], splits[len(splits) // 2 :]
                )
            else:
                block |= after(block, steps[block["trees"] :])
                block |= {"members": grid.root(), "drawn": _drawn(block, options)}
            totals += grid.gathered_totals(block["members"][nodes], block["drawn"])
        return totals

    return boost(sum_left_totals, sizes, used, options)


def _drawn(block: dict, options: dict) -> Sequence[np.ndarray]:
    """Return the subsampled residuals and counts for the next tree.

    Each tree samples whole cells, so all rows are equally likely and a cell's rows stay together.
    """
    tables = block["residuals"], block["counts"]
    if options["row_share"] == 1:
        return tables
    rng = np.random.default_rng(
        (options["seed"] % 2**64, block["trees"] + 1, block["number"])
    )
    sample_mask = rng.random(tables[0].shape, np.float32) < options["row_share"]
    return [table * sample_mask for table in tables]


def _members(grid: SplitGrid, splits: np.ndarray) -> np.ndarray:
    members = grid.root()
    while len(members) <= len(splits):
        members = grid.children(
            members, splits[len(members) - 1 : 2 * len(members) - 1]
        )
    return members
