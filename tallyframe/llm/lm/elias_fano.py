"""Elias-Fano encoding of a non-decreasing sequence, searchable without decoding its values.

The low bits of each value are stored verbatim. The high bits are stored in unary: the value at index i sets bit
``high + i + 1``. This takes under ``2 + log2(max_value / count)`` bits per value. All queries are vectorised.
"""

from functools import cached_property

import numpy as np

from tallyframe.llm.arrays import lengths_to_offsets

_HEADER_WORDS = 3


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty, non-decreasing sequence of non-negative integers as 64-bit words."""
    count, max_value = len(values), int(values[-1])
    low_bits = max((max_value // count).bit_length() - 1, 0)
    indices = np.arange(count)
    high = np.zeros((count + (max_value >> low_bits) + 2) // 64 * 64 + 64, bool)
    high[(values >> low_bits) + indices + 1] = True

    lows = (values & (1 << low_bits) - 1).astype(np.uint64)
    bit_offsets = indices * low_bits
    shifts = (bit_offsets & 63).astype(np.uint64)
    low = np.zeros(count * low_bits // 64 + 2, np.uint64)
    np.add.at(low, bit_offsets >> 6, lows << shifts)
    np.add.at(low, (bit_offsets >> 6) + 1, lows >> 1 >> 63 - shifts)
    header = np.array([low_bits, max_value >> low_bits, len(high) // 64], np.uint64)
    return np.concatenate(
        [header, np.packbits(high, bitorder="little").view(np.uint64), low]
    )


class EliasFano:
    """A view over the output of ``encode``. Low bits are read in place; high bits are indexed lazily."""

    def __init__(self, words: np.ndarray):
        self._low_bits, self._highest, num_high_words = words[:_HEADER_WORDS].tolist()
        self._high, self._low = np.split(words[_HEADER_WORDS:], [num_high_words])

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return self._zeros_before_one.take(indices).astype(
            np.int64
        ) - 1 << self._low_bits | self._lows(indices)

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether that value is an exact match.

        Zeros in the high bit vector delimit the bucket sharing the target's high bits, which is then binary searched.
        """
        highs = np.minimum(targets >> self._low_bits, self._highest + 1)
        lows = targets & (1 << self._low_bits) - 1
        starts, ends = (
            self._ones_before_zero.take(zero_ranks).astype(np.int64)
            for zero_ranks in (highs, highs + 1)
        )
        indices = self._bisect(starts, ends, lows)
        return indices, (indices < ends) & (self._lows(indices) == lows)

    def _bisect(
        self, starts: np.ndarray, ends: np.ndarray, lows: np.ndarray
    ) -> np.ndarray:
        """Return the first index in each range whose low bits are >= ``lows``, or the range end if there is none.

        Searches are sorted by the number of steps they need, so each step operates on a contiguous slice.
        """
        steps = np.frexp(ends - starts)[1].astype(np.uint8)
        sort_order = np.argsort(steps, kind="stable")
        offsets = lengths_to_offsets(np.bincount(steps))[1:-1]
        indices = starts.take(sort_order)
        last_indices = ends.take(sort_order) - 1
        lows = lows.take(sort_order)
        for step, offset in reversed(list(enumerate(offsets))):
            probes = np.minimum(
                indices[offset:] + ((1 << step) - 1), last_indices[offset:]
            )
            indices[offset:] += (self._lows(probes) < lows[offset:]).astype(
                np.int64
            ) << step
        result = np.empty_like(indices)
        result[sort_order] = indices
        return np.minimum(result, ends)

    def _lows(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._low_bits
        word_indices = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        combined = (
            self._low.take(word_indices) >> shifts
            | self._low.take(word_indices + 1) << 1 << 63 - shifts
        )
        return combined.view(np.int64) & (1 << self._low_bits) - 1

    @cached_property
    def _zeros_before_one(self) -> np.ndarray:
        return _count_preceding_zeros(self._high)

    @cached_property
    def _ones_before_zero(self) -> np.ndarray:
        return _count_preceding_zeros(~self._high)


def _count_preceding_zeros(words: np.ndarray) -> np.ndarray:
    """Count the zero bits before each set bit, using the smallest dtype that can hold the total bit count."""
    positions = np.flatnonzero(
        np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
    )
    positions -= np.arange(len(positions))
    return positions.astype(np.min_scalar_type(64 * len(words)))
