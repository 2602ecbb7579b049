"""Longest previous factor (LPF) array for a set of suffixes (Crochemore and Ilie, 2008).

Among the suffixes that start earlier in the corpus, the one with the longest common prefix (LCP)
with a given suffix is the previous or next smaller value in the suffix array.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARISON_BATCH_SIZE = 1 << 13


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any earlier suffix, capped at ``depth`` bytes.

    ``starts`` holds the suffix offsets into ``data`` in corpus order. Each suffix must be at least
    ``depth`` bytes long.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"V{depth}").ravel())
    lcp = _lcp_array(prefixes, suffix_array)
    prev_lcp = _lcp_with_previous_smaller(suffix_array, np.append(0, lcp))
    next_lcp = _lcp_with_previous_smaller(suffix_array[::-1], np.append(0, lcp[::-1]))[
        ::-1
    ]
    factors = np.empty(len(starts), np.int64)
    factors[suffix_array] = np.maximum(prev_lcp, next_lcp)
    return factors


def _lcp_array(prefixes: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length, in bytes, of each adjacent pair in the suffix array."""
    lcp = np.empty(len(suffix_array) - 1, np.int64)
    for start in range(0, len(lcp), _COMPARISON_BATCH_SIZE):
        batch = prefixes[suffix_array[start : start + _COMPARISON_BATCH_SIZE + 1]]
        mismatches = batch[1:] != batch[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        first_mismatch[(first_mismatch == 0) & ~mismatches[:, 0]] = prefixes.shape[1]
        lcp[start : start + len(first_mismatch)] = first_mismatch
    return lcp


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Convert adjacent LCP lengths, in place, to LCP lengths with the nearest preceding suffix
    that has a smaller position.

    Uses vectorized pointer jumping, tracking the minimum LCP along each path.
    """
    pointers = np.arange(-1, len(positions) - 1)
    active = np.flatnonzero(lcp)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        pointers[active] = pointers[skipped]
        active = active[lcp[active] > 0]
    return lcp
