"""Elias-Fano encoding of a non-decreasing sequence, with random access and search on the compressed data.

The low bits of each value are bit-packed. The high bits are encoded in unary: element `i` sets
bit `high + i + 1` of a bitmap. Together they take about `2 + log2(universe / length)` bits per value.
"""

from typing import NamedTuple

import numpy as np

from casebook.llm.arrays import lengths_to_offsets

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_NTH_SET_BIT = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable").ravel()


def _nth_set_bit(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given zero-based rank in each 64-bit word, counting from the LSB."""
    ranks = ranks.astype(np.uint64)
    prefix_counts = (
        np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
    )
    msb_mask = _BYTE_LSB_MASK << np.uint64(7)
    shift = (
        np.bitwise_count(
            ((ranks * _BYTE_LSB_MASK | msb_mask) - prefix_counts) & msb_mask
        ).astype(np.uint64)
        << 3
    )
    rank_in_byte = ranks - (prefix_counts << 8 >> shift & 255)
    return (
        shift.view(np.int64)
        + _NTH_SET_BIT[((words >> shift & 255) << 3 | rank_in_byte).view(np.int64)]
    )


class EliasFano(NamedTuple):
    """An Elias-Fano encoded sequence.

    `shape` holds the length and the low-bit width. `ones` and `zeros` count the set and unset bits before each
    word of `highs`.
    """

    shape: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    def _low(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.shape[1])
        unaligned_words = np.ndarray(len(self.lows) - 7, "<i8", self.lows, strides=1)
        bit_offsets = indices * width
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << width) - 1
        )

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        prefix_counts = self.ones if bit else self.zeros
        word = (
            np.searchsorted(prefix_counts, ranks.astype(prefix_counts.dtype), "right")
            - 1
        )
        return word * 64 + _nth_set_bit(
            self.highs[word] if bit else ~self.highs[word], ranks - prefix_counts[word]
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return (self._select(indices, 1) - indices - 1) << int(
            self.shape[1]
        ) | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        width = int(self.shape[1])
        # Each bucket of equal high bits is delimited by two zeros, including the empty one after the last value.
        bucket = np.minimum(targets >> width, int(self.zeros[-1]) - 2)
        start = self._select(bucket, 0) - bucket
        end = self._select(bucket + 1, 0) - bucket - 1
        target_lows = targets & ((1 << width) - 1)
        active = np.flatnonzero(start < end)
        low = start[active]
        high = end[active]
        key = target_lows[active]
        while len(active):
            mid = (low + high) >> 1
            is_less = self._low(mid) < key
            low = low + is_less * (mid + 1 - low)
            high = mid + is_less * (high - mid)
            start[active], remaining = low, np.flatnonzero(low < high)
            active = active[remaining]
            low = low[remaining]
            high = high[remaining]
            key = key[remaining]
        return start, (start < end) & (self._low(start) == target_lows)


def encode(values: np.ndarray) -> EliasFano:
    """Encode `values`, which must be non-empty, non-negative and non-decreasing."""
    length, max_value = len(values), int(values[-1])
    width = min(max((max_value // length).bit_length() - 1, 0), 56)
    value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
    lows = np.packbits(
        np.unpackbits(value_bytes, axis=1, count=width, bitorder="little"),
        bitorder="little",
    )
    bitmap = np.zeros(((max_value >> width) + length + 2) // 64 * 64 + 64, bool)
    bitmap[(values >> width) + np.arange(length) + 1] = True
    highs = np.packbits(bitmap, bitorder="little").view("<u8")
    ones = lengths_to_offsets(np.bitwise_count(highs))
    zeros = 64 * np.arange(len(ones)) - ones
    return EliasFano(
        np.array([length, width]),
        np.pad(lows, (0, 8)),
        highs,
        ones.astype("u4"),
        zeros.astype("u4"),
    )
