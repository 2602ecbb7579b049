"""Bounded subset-sum solver that finds the total closest to a budget (based on Pisinger, 1999).

Any selection can be turned into an optimal one by *balanced* steps: adding a document while at or
under the budget, and removing one while over it. Every intermediate sum stays within the maximum
document length of the budget. The dynamic programming (DP) table therefore only needs to span twice
that length, regardless of the budget and the counts.
"""

import numpy as np

from panelcast.llm.arrays import lengths_to_offsets


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to select so their total is closest to the budget.

    Lengths must be positive, and ties go to the smaller total. The search starts from a seeded
    proportional allocation, so it preserves the length distribution as far as the budget allows.
    """
    rng = np.random.default_rng(seed)
    quotas = np.zeros_like(counts)
    remaining_length = int(lengths @ counts)
    remaining_budget = min(budget, remaining_length)
    for idx in np.argsort(-lengths).tolist():
        length = int(lengths[idx])
        count = int(counts[idx])
        quotas[idx] = min(
            int(count * remaining_budget / remaining_length + rng.random()),
            remaining_budget // length,
            count,
        )
        remaining_budget -= int(quotas[idx]) * length
        remaining_length -= count * length
    if remaining_budget:
        order = rng.permutation(len(lengths))
        quotas[order] += _BalancedSubsetSum(
            lengths[order], quotas[order], remaining_budget
        ).changes(counts[order])
    return quotas


class _BalancedSubsetSum:
    """Tracks the sums reachable by balanced steps from a selection ``shortfall`` below the budget.

    The initially selected documents can only be removed in a fixed order. For each sum, the DP
    table stores the length of the shortest prefix of that order that must be scanned to reach it,
    which leaves the most documents available for removal.
    """

    def __init__(self, lengths: np.ndarray, quotas: np.ndarray, shortfall: int):
        self._lengths = lengths
        self._taken = quotas
        self._line = lengths_to_offsets(quotas)
        self._budget, self._unreached = (
            max(int(lengths.max()), shortfall),
            self._line[-1] + 1,
        )
        self._passed = np.full(2 * self._budget + 1, self._unreached)
        self._tried_from = self._passed.copy()
        self._passed[self._budget - shortfall] = 0
        # Record each improvement as a numbered step with a backpointer to its predecessor.
        self._last_step = np.full(len(self._passed), -1)
        self._steps = []
        self._step_count = 0
        gcd = int(np.gcd.reduce(lengths))
        self._ideal = (
            self._budget - shortfall % gcd + gcd * (2 * (shortfall % gcd) > gcd)
        )

    def changes(self, counts: np.ndarray) -> np.ndarray:
        """Return the per-length count adjustments that bring the total closest to the budget."""
        for idx, available in enumerate((counts - self._taken).tolist()):
            sums = np.flatnonzero(self._passed < self._unreached)
            while (
                available
                and len(sums := sums[sums <= self._budget])
                and not self._is_done()
            ):
                sums = self._give_back(self._step(sums, idx, 1, self._passed[sums]))
                available -= 1
            if self._is_done():
                break
        sums = np.flatnonzero(self._passed < self._unreached)
        deltas = np.zeros_like(counts)
        step = self._last_step[sums[np.abs(sums - self._budget).argmin()]]
        for first_step, predecessors, idx, sign in reversed(self._steps):
            if step >= first_step:
                deltas[idx] += sign
                step = predecessors[step - first_step]
        return deltas

    def _is_done(self) -> bool:
        return self._passed[self._ideal] < self._unreached

    def _give_back(self, improved_sums: np.ndarray) -> np.ndarray:
        """Apply removal steps to the improved sums over the budget and return all improved sums."""
        is_improved = np.zeros(len(self._passed), bool)
        is_improved[improved_sums] = True
        for idx in np.flatnonzero(self._taken):
            sums = self._budget + 1 + np.flatnonzero(is_improved[self._budget + 1 :])
            sums = sums[self._tried_from[sums] > self._line[idx]]
            if not len(sums) or self._is_done():
                break
            while len(sums := sums[self._passed[sums] < self._line[idx + 1]]):
                prefix_lengths = np.maximum(self._passed[sums], self._line[idx]) + 1
                sums = self._step(sums, idx, -1, prefix_lengths)
                is_improved[sums] = True
                sums = sums[sums > self._budget]
        improved_sums = np.flatnonzero(is_improved)
        self._tried_from[improved_sums] = self._passed[improved_sums]
        return improved_sums

    def _step(
        self, sums: np.ndarray, idx: int, sign: int, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """Add or remove one document of the length at ``idx`` and return the improved sums."""
        new_sums = sums + sign * self._lengths[idx]
        is_improved = prefix_lengths < self._passed[new_sums]
        if len(new_sums := new_sums[is_improved]):
            self._steps.append(
                (self._step_count, self._last_step[sums[is_improved]], idx, sign)
            )
            self._passed[new_sums] = prefix_lengths[is_improved]
            self._last_step[new_sums] = self._step_count + np.arange(len(new_sums))
            self._step_count += len(new_sums)
        return new_sums
