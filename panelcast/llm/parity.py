"""Parity bitmap filter that prunes most set pairs using a few bits per token.

If a hash bucket has an odd count in one set and an even count in the other, it contains a token
found in only one of them. The Hamming distance between signatures is therefore a lower bound on
the size of the symmetric difference (Sandes, Teodoro and Melo, 2020). The bucket count is a power
of two, so a wider signature can be XOR-folded to the width of a narrower one.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.text import text_bytes

_MIN_GROUPS_PER_TOKEN = 2
_PAIR_BATCH_SIZE = 1 << 16


def parity_signature(tokens: np.ndarray) -> bytes:
    """Bucket a set of token hashes and return a bitmap of the buckets with odd counts."""
    n_buckets = max(64, 1 << (_MIN_GROUPS_PER_TOKEN * len(tokens) - 1).bit_length())
    counts = np.bincount(
        (tokens % np.uint64(n_buckets)).astype(np.int64), minlength=n_buckets
    )
    return np.packbits(counts & 1).tobytes()


def iter_candidate_pairs(
    signatures: pa.ChunkedArray,
    sizes: np.ndarray,
    is_probe: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs whose Jaccard similarity may reach ``threshold``.

    Each pair consists of a probe row and a later indexed (non-probe) row.
    """
    widths = pc.binary_length(signatures).to_numpy() // 8
    # Each set's contribution to a pair's maximum symmetric difference, rounded up.
    diff_ratio = (1 - threshold) / (1 + threshold)
    diff_budgets = (-(-sizes * diff_ratio.numerator // diff_ratio.denominator)).astype(
        np.int32
    )

    def group_by_width(mask: np.ndarray) -> list[np.ndarray]:
        return [
            np.flatnonzero(mask & (widths == width))
            for width in np.unique(widths[mask])
        ]

    def xor_fold(rows: np.ndarray, width: int) -> np.ndarray:
        words = (
            text_bytes(signatures.take(rows))[0]
            .view(np.uint64)
            .reshape(len(rows), -1, width)
        )
        return np.bitwise_xor.reduce(words, axis=1).T.copy()

    for probes, indexed in product(group_by_width(is_probe), group_by_width(~is_probe)):
        narrow, wide = sorted([probes, indexed], key=lambda rows: widths[rows[0]])
        if int(sizes[narrow].max()) < threshold * int(sizes[wide].min()):
            continue
        probe_sigs, index_sigs = (
            xor_fold(rows, widths[narrow[0]]) for rows in (probes, indexed)
        )
        step = max(_PAIR_BATCH_SIZE // len(indexed), 1)
        for start in range(0, len(probes), step):
            batch = probes[start : start + step]
            offset = np.searchsorted(indexed, probes[start])
            slack = diff_budgets[batch, None] + diff_budgets[indexed[offset:]]
            for left, right in zip(
                probe_sigs[:, start : start + step], index_sigs[:, offset:]
            ):
                slack -= np.bitwise_count(left[:, None] ^ right)
            rows, columns = np.nonzero(
                (slack >= 0) & (batch[:, None] < indexed[offset:])
            )
            yield batch[rows], indexed[offset + columns]
