"""Elias-Fano encoding of sorted integers, with vectorised random access and search."""

from typing import NamedTuple

import numpy as np

from tallyweir.llm.kernels.arrays import lengths_to_offsets

# Lookup table of bit positions for each byte value, with the set bits listed first.
_SET_BITS = np.argsort(
    1 - ((np.arange(256)[:, None] >> np.arange(8)) & 1), axis=1, kind="stable"
)


def _select_in_words(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with zero-based `rank` in each 64-bit word."""
    rank = rank.astype(np.uint8)
    bit_offset = np.zeros(len(words), np.uint8)
    for width in (32, 16, 8):
        low_popcount = np.bitwise_count(words & (2**width - 1))
        in_upper_half = (rank >= low_popcount).view(np.uint8)
        rank -= low_popcount * in_upper_half
        bit_offset += in_upper_half * np.uint8(width)
        words = words >> (in_upper_half * np.uint8(width))
    return bit_offset + _SET_BITS[words.astype(np.uint8), rank]


class EliasFano(NamedTuple):
    """A sequence stored in about 2 + log2(range / length) bits per value, plus 2 for a rank index.

    The low bits of the values are bit-packed. In `high`, the value at index i sets bit
    `i + 1 + (value >> width)`, so values with the same high bits lie between two zeros.
    The arrays may be memory-mapped: a query reads only a few words of each.
    """

    width: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing array of non-negative integers."""
        width = min(max((int(values[-1]) // len(values)).bit_length() - 1, 0), 56)
        value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        low_bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        low = np.append(np.packbits(low_bits, bitorder="little"), np.zeros(8, np.uint8))

        set_bits = np.arange(1, len(values) + 1) + (values >> width)
        bits = np.zeros(64 * (set_bits[-1] // 64 + 2), bool)
        bits[set_bits] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones = lengths_to_offsets(np.bitwise_count(high))
        zeros = 64 * np.arange(len(ones)) - ones
        return cls(
            np.array([width]),
            low,
            high,
            ones.astype(np.uint32),
            zeros.astype(np.uint32),
        )

    def _low_bits(self, index: np.ndarray) -> np.ndarray:
        width = int(self.width[0])
        unaligned_words = np.ndarray(
            (len(self.low) - 7,), "<i8", self.low, strides=(1,)
        )
        bit_offset = index * width
        return (unaligned_words[bit_offset >> 3] >> (bit_offset & 7)) & (2**width - 1)

    def _select(self, rank: np.ndarray, bit: int) -> np.ndarray:
        """Return the position in `high` of the occurrence of `bit` with zero-based `rank`."""
        rank_index = self.ones_before if bit else self.zeros_before
        word_index = (
            np.searchsorted(rank_index, rank.astype(np.uint32), side="right") - 1
        )
        words = self.high[word_index] if bit else ~self.high[word_index]
        return 64 * word_index + _select_in_words(words, rank - rank_index[word_index])

    def at(self, index: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return (
            (self._select(index, 1) - index - 1) << int(self.width[0])
        ) | self._low_bits(index)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each query, and whether it is an exact match."""
        width = int(self.width[0])
        high = np.minimum(queries >> width, int(self.zeros_before[-1]) - 2)
        low = queries & (2**width - 1)
        start = self._select(high, 0) - high
        end = self._select(high + 1, 0) - high - 1
        # Binary search among values with the same high bits. Sort the longest searches first so
        # that each step operates on a prefix of the queries.
        steps = np.frexp(end - start)[1].astype(np.uint8)
        order = np.argsort(steps, kind="stable")[::-1]
        positions = start[order]
        size = (end - start)[order]
        target = low[order]
        for num_active in len(steps) - np.cumsum(np.bincount(steps))[:-1]:
            half = size[:num_active] >> 1
            is_below = (
                self._low_bits(positions[:num_active] + half) < target[:num_active]
            )
            positions[:num_active] += is_below * (size[:num_active] - half)
            size = half
        start[order] = positions
        return start, (start < end) & (self._low_bits(start) == low)
