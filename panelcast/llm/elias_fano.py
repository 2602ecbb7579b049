"""Elias-Fano encoding of a non-decreasing sequence, with random access (Vigna, 2013).

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits are bit-packed. The
high bits are unary-coded: value ``i`` sets bit ``high + i`` of a bit vector and is decoded by
selecting the ``i``-th set bit. The position of every 256th set bit is stored as a skip pointer.
"""

import struct
from dataclasses import dataclass

import numpy as np

_SAMPLE_STEP = 256
# Value count, low bits per value, and the lengths of the low and high arrays in 64-bit words.
_HEADER = "<IIII"


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of fewer than 2**30 unsigned 64-bit integers."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a sorted sequence, which may be empty or contain duplicates."""
        values = np.asarray(values, np.uint64)
        if len(values) >= 1 << 30 or np.any(values[1:] < values[:-1]):
            raise ValueError("Expected fewer than 2**30 values in ascending order")
        mean_gap = int(values[-1]) // len(values) if len(values) else 0
        low_width = max(mean_gap.bit_length() - 1, 0)
        low = np.empty((len(values), low_width), bool)
        for bit in range(low_width):
            low[:, bit] = (values >> np.uint64(bit)) & np.uint64(1)
        bit_positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(
            len(values)
        )
        high = np.zeros(bit_positions.max(initial=0) + 1, bool)
        high[bit_positions] = True
        samples = bit_positions[::_SAMPLE_STEP].astype("<u4")
        return cls(
            len(values), low_width, _pack_words(low.ravel()), _pack_words(high), samples
        )

    @classmethod
    def from_bytes(cls, data: bytes, offset: int = 0) -> tuple["EliasFano", int]:
        """Return the sequence stored at ``offset`` and its end offset, without decoding values."""
        count, low_width, low_words, high_words = struct.unpack_from(
            _HEADER, data, offset
        )
        offset += struct.calcsize(_HEADER)
        arrays = []
        num_samples = -(-count // _SAMPLE_STEP)
        for dtype, size in (
            ("<u8", low_words),
            ("<u8", high_words),
            ("<u4", num_samples),
        ):
            arrays.append(np.frombuffer(data, dtype, size, offset))
            offset += arrays[-1].nbytes
        return cls(count, low_width, *arrays), offset

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, high bits and samples, all little-endian."""
        header = struct.pack(
            _HEADER, self.count, self.low_width, len(self.low), len(self.high)
        )
        return b"".join(
            [header, self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]
        )

    def select(self, positions: np.ndarray) -> np.ndarray:
        """Decode only the values at the given positions."""
        positions = np.asarray(positions, np.int64)
        if np.any((positions < 0) | (positions >= self.count)):
            raise IndexError(f"Positions must lie between 0 and {self.count - 1}")
        high = self._set_bit(positions) - positions.astype(np.uint64)
        return high << np.uint64(self.low_width) | self._low_bits(positions)

    def _set_bit(self, positions: np.ndarray) -> np.ndarray:
        word_idx, bit_offset = np.divmod(
            self.samples[positions // _SAMPLE_STEP].astype(np.uint64), 64
        )
        bits = self.high[word_idx] >> bit_offset << bit_offset
        to_skip = positions % _SAMPLE_STEP
        active = np.arange(len(positions))
        while len(active := active[np.bitwise_count(bits[active]) <= to_skip[active]]):
            to_skip[active] -= np.bitwise_count(bits[active])
            word_idx[active] += 1
            bits[active] = self.high[word_idx[active]]
        bit_positions = word_idx * 64
        for shift in 32, 16, 8, 4, 2, 1:
            lower_popcount = np.bitwise_count(bits & np.uint64((1 << shift) - 1))
            in_upper_half = lower_popcount <= to_skip
            to_skip[in_upper_half] -= lower_popcount[in_upper_half]
            bits[in_upper_half] >>= shift
            bit_positions[in_upper_half] += shift
        return bit_positions

    def _low_bits(self, positions: np.ndarray) -> np.ndarray:
        word_idx, bit_offset = np.divmod(positions * self.low_width, 64)
        bit_offset = bit_offset.astype(np.uint64)
        next_word_bits = (
            self.low.take(word_idx + 1, mode="clip") << (63 - bit_offset) << 1
        )
        return (self.low[word_idx] >> bit_offset | next_word_bits) & np.uint64(
            (1 << self.low_width) - 1
        )


def _pack_words(bits: np.ndarray) -> np.ndarray:
    padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
    return np.packbits(padded, bitorder="little").view("<u8")
