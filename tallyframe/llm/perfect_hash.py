"""Minimal perfect hashing of 32-byte digests using cascaded bitmaps (Limasset et al., 2017).

Each level hashes the remaining digests into a bitmap and keeps those that do not collide; the rest move to the next
level. A digest's slot is the rank of its bit among all set bits, so n digests get exactly the slots 0 to n - 1, at
about 3.3 bits each.
"""

from collections.abc import Sequence

import numpy as np

from tallyframe.llm.arrays import mix, lengths_to_offsets

NO_SLOT = -1

_BITS_PER_KEY = 2

# Each level resolves about 60% of its digests, so only duplicates can remain after this many levels.
_MAX_LEVELS = 100


class PerfectHash:
    """A minimal perfect hash function over digests, each given as a row of four unsigned 64-bit integers."""

    def __init__(self, level_bits: Sequence[int], words: np.ndarray):
        self.level_bits = list(level_bits)
        self.words = words
        self._ranks = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, digests: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from distinct digests."""
        bitmaps = []
        while len(digests):
            if len(bitmaps) == _MAX_LEVELS:
                raise ValueError("the digests are not distinct")
            num_bits = -(-_BITS_PER_KEY * len(digests) // 64) * 64
            positions = _hash_positions(digests, len(bitmaps), num_bits)
            bitmaps.append(np.bincount(positions, minlength=num_bits) == 1)
            digests = digests[~bitmaps[-1][positions]]
        bits = np.concatenate([*bitmaps, np.zeros(0, bool)])
        return cls(map(len, bitmaps), np.packbits(bits, bitorder="little").view("<u8"))

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each member's unique slot. A non-member gets ``NO_SLOT`` or a member's slot (a false positive)."""
        slots = np.full(len(digests), NO_SLOT)
        pending, bit_offset = np.arange(len(digests)), 0
        for level, num_bits in enumerate(self.level_bits):
            positions = bit_offset + _hash_positions(digests[pending], level, num_bits)
            prefix_bits = self.words[positions >> 6] << (63 - positions % 64).astype(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._ranks[positions >> 6] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            bit_offset = bit_offset + num_bits
        return slots


def _hash_positions(digests: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = np.full(len(digests), level, np.uint64)
    for word in digests.T:
        hashes = mix(hashes) ^ word
    return (mix(hashes) % np.uint64(num_bits)).astype(np.int64)
