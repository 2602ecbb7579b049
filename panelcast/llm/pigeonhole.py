"""Bucket probe planning using the generalised pigeonhole principle (Qin et al., 2018).

Split the 64 bits into ``m`` parts and assign thresholds of at least -1 that sum to
``distance - m + 1``. Any fingerprint within that Hamming distance is then within the threshold in
at least one part. Every such allocation is valid, so each fingerprint uses its cheapest one: -1
skips a part where its value is frequent, and higher thresholds go to more selective parts.

Correlated bits are grouped together, which concentrates skew in a few parts that can be skipped.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np

BITS = 64
PIECE_BITS = 11

# Approximate cost of shuffling one probe row, measured in comparisons within a task.
_PROBE_COST = 32
_PROBE_BATCH_SIZE = 1 << 18

Part = tuple[int, ...]
Entries = tuple[int, np.ndarray, np.ndarray, bool]


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of bits, least significant bit first."""
    octets = np.ascontiguousarray(fingerprints).view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little")


def choose_part_count(n_fingerprints: int, distance: int) -> int:
    """Return the part count with the lowest cost for uniformly distributed fingerprints.

    Wider parts need more probes but yield fewer false positives, so larger corpora use fewer parts.
    """

    def estimate_cost(n_parts: int) -> float:
        width = BITS // n_parts
        part_steps = np.array_split(np.arange(distance + 1), n_parts)
        n_probes = sum(
            comb(width, radius) for steps in part_steps for radius in range(len(steps))
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def group_bits(moments: np.ndarray, n_parts: int) -> list[Part]:
    """Greedily group the most correlated bits into parts of nearly equal width.

    With bits encoded as -1 and 1, ``moments`` holds each bit's mean on the diagonal and the mean
    pairwise products elsewhere. Values are not mean-centred, as near-constant bits also cause skew.
    """
    affinity = np.abs(moments)
    unassigned = list(range(BITS))
    groups = []
    for width in map(len, np.array_split(np.arange(BITS), n_parts)):
        group = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(affinity[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(tuple(group))
    return groups


def split_into_pieces(part: Part) -> list[np.ndarray]:
    """Split a part into pieces of at most ``PIECE_BITS`` bits to keep their histograms small."""
    return np.array_split(np.array(part), ceil(len(part) / PIECE_BITS))


def piece_values(fingerprints: np.ndarray, parts: Sequence[Part]) -> np.ndarray:
    """Return piece values indexed by (piece, fingerprint), with pieces in part order."""
    bits = bit_matrix(fingerprints)
    pieces = (piece for part in parts for piece in split_into_pieces(part))
    return np.stack([bits[:, piece] @ (1 << np.arange(len(piece))) for piece in pieces])


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitioning and per-piece value frequencies for a corpus of size ``fingerprints``."""

    parts: Sequence[Part]
    distance: int
    fingerprints: int
    # shares[piece, d, value] is the fraction of fingerprints at Hamming distance d from the value.
    shares: np.ndarray

    @classmethod
    def of(
        cls, parts: Sequence[Part], distance: int, histograms: np.ndarray
    ) -> "ProbePlan":
        """Build a plan from the corpus's per-piece value histograms."""
        total = int(histograms[0].sum())
        freqs = np.zeros((len(histograms), distance + 1, 1 << PIECE_BITS))
        freqs[:, 0] = histograms / max(total, 1)
        for bit in range(PIECE_BITS):
            freqs[:, 1:] += freqs[:, :-1, np.arange(1 << PIECE_BITS) ^ (1 << bit)]
        return cls(parts, distance, total, freqs)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probe plus candidate costs, indexed by (part, threshold + 1, fingerprint).

        Assumes that the pieces of a part are independent.
        """
        by_piece = zip(self.shares, piece_values(fingerprints, self.parts))
        costs = np.zeros((len(self.parts), self.distance + 2, len(fingerprints)))
        for cost, part in zip(costs, self.parts):
            part_pmf = np.eye(self.distance + 1, 1)
            for _, (freqs, values) in zip(split_into_pieces(part), by_piece):
                pmf = freqs[:, values]
                convolved = (
                    (part_pmf[: d + 1] * pmf[d::-1]).sum(axis=0)
                    for d in range(len(pmf))
                )
                part_pmf = np.stack(list(convolved))
            n_probes = np.array(
                [[comb(len(part), radius)] for radius in range(self.distance + 1)]
            )
            cost[1:] = (self.fingerprints * part_pmf + _PROBE_COST * n_probes).cumsum(
                axis=0
            )
        return costs

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Find minimum-cost thresholds by dynamic programming, indexed by (part, fingerprint)."""
        best, *other_costs = self.costs(fingerprints)
        choices = []
        for cost in other_costs:
            # ``best[n]`` is the minimum cost of n threshold increments (from -1) over prior parts.
            options = [
                cost[: steps + 1] + best[steps::-1] for steps in range(len(best))
            ]
            choices.append(np.stack([option.argmin(axis=0) for option in options]))
            best = np.stack([option.min(axis=0) for option in options])
        remaining = np.full(len(fingerprints), self.distance + 1)
        steps = []
        for choice in reversed(choices):
            steps.append(choice[remaining, np.arange(len(remaining))])
            remaining = remaining - steps[-1]
        return np.stack([remaining, *reversed(steps)]) - 1

    def entries(self, fingerprints: np.ndarray) -> Iterator[Entries]:
        """Yield batches of entries as (part index, bucket keys, fingerprints, is_probe).

        Every fingerprint is indexed once per part, keyed by its value in that part.
        """
        for part_idx, thresholds in enumerate(self.thresholds(fingerprints)):
            bits = [1 << bit for bit in self.parts[part_idx]]
            mask = np.uint64(sum(bits))
            yield part_idx, fingerprints & mask, fingerprints, False
            for radius in range(min(thresholds.max(initial=-1), len(bits)) + 1):
                flips = np.array(
                    [sum(subset) for subset in combinations(bits, radius)], np.uint64
                )
                probes = fingerprints[thresholds >= radius]
                for batch in np.array_split(
                    probes, ceil(len(probes) * len(flips) / _PROBE_BATCH_SIZE)
                ):
                    bucket_keys = (batch[:, None] & mask) ^ flips
                    yield part_idx, bucket_keys.ravel(), batch.repeat(len(flips)), True
