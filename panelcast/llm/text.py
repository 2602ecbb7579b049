"""Vectorized byte access, tokenization, hashing and shingling for Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Null texts are treated as empty.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    iter_batch_slices,
)

Texts = pa.Array | pa.ChunkedArray

BATCH_BYTES = 1 << 19
SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_batches(
    texts: Texts, max_bytes: int = BATCH_BYTES, max_rows: int | None = None
) -> Iterator[Texts]:
    """Split a column into batches of whole texts to keep intermediate arrays small.

    An empty column yields one empty batch.
    """
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    if not len(lengths):
        yield texts
    for batch_slice in iter_batch_slices(
        lengths_to_offsets(lengths), max_bytes, max_rows
    ):
        yield texts[batch_slice]


def text_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and each text's offset into them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end positions of all words, and each text's offset into those arrays."""
    return marked_spans((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def marked_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``word_spans``, for runs of true values in ``mask``. Spans never cross text boundaries."""
    continues_span = np.zeros(len(mask) + 1, bool)
    continues_span[1:-1] = mask[1:] & mask[:-1]
    continues_span[offsets] = False
    starts = np.flatnonzero(mask & ~continues_span[:-1])
    ends = np.flatnonzero(mask & ~continues_span[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every bit affects all others."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    chunks = uint64_windows(data)
    lengths = ends - starts
    heads = chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) >> 3
        span_ids = np.repeat(long_spans, counts)
        chunk_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        tails = (
            chunks[starts[span_ids] + chunk_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - chunk_offsets, 8)]
        )
        tails = mix64(mix64(tails) + chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_spans] += np.add.reduceat(tails, lengths_to_offsets(counts)[:-1])
    return hashes


def shingle_sets(
    texts: Texts, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, with offsets.

    A-Z are lowercased. A text with fewer words has one shingle, and a text with no words has none.
    """
    hashes, sizes = zip(
        *(_shingle_batch(batch, width) for batch in iter_text_batches(texts))
    )
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(sizes))


def _shingle_batch(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, ends, word_offsets = word_spans(data, offsets)
    word_counts = np.diff(word_offsets)

    # Zero-pad each text so that one with fewer than ``width`` words still forms a full shingle.
    padded_starts = word_offsets[:-1] + np.arange(len(texts)) * (width - 1)
    length = len(starts) + len(texts) * (width - 1)
    word_hashes = np.zeros(length + width, np.uint64)
    word_hashes[concat_ranges(padded_starts, word_counts)] = hash_spans(
        data, starts, ends
    )
    rolling_hashes = word_hashes[:length].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += word_hashes[step : length + step]
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = mix64(rolling_hashes[concat_ranges(padded_starts, counts)])
    bounds = lengths_to_offsets(counts)

    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[bounds[:-1][counts > 0]] = True
    return hashes[is_first], np.bincount(
        offsets_to_row_indices(bounds)[is_first], minlength=len(texts)
    )


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 if it is null."""

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = [
            np.diff(word_spans(*text_bytes(batch))[2])
            for batch in iter_text_batches(texts)
        ]
        return pa.array(np.concatenate(counts), pa.int64())

    return count_words(text)
