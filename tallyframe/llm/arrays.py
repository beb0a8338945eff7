"""Array routines that the operators use inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The two multipliers of the SplitMix64 finaliser, and the odd 64-bit number nearest to 2^64 / golden ratio.
_MIX_FIRST, _MIX_SECOND, _GOLDEN = map(
    np.uint64, (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15)
)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble integers into unsigned 64-bit hashes. Different values give different hashes."""
    mixed = values.astype(np.uint64) + _GOLDEN
    mixed = (mixed ^ (mixed >> 30)) * _MIX_FIRST
    mixed = (mixed ^ (mixed >> 27)) * _MIX_SECOND
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted. For long integer arrays this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[changes(values)]


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into stretches of similar total size. Only its last element takes one beyond ``limit``."""
    offsets = lengths_to_offsets(sizes)
    total = max(int(offsets[-1]), 1)
    parts = -(-total // limit)
    starts = np.flatnonzero(
        changes(np.minimum(offsets[:-1] * parts // total, parts - 1))
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each list; 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """``values`` as consecutive lists of the given lengths, by default as a single list."""
    offsets = [0, len(values)] if lengths is None else lengths_to_offsets(lengths)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class KeySet:
    """Sorted, distinct, evenly spread 64-bit keys, behind a bitmap that turns most other keys away at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = min(len(keys).bit_length() + 5, 24)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[keys >> self._shift] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the queries that are keys, and their places among the keys."""
        likely = np.flatnonzero(
            self._occupied.take((queries >> self._shift).view(np.int64))
        )
        wanted = queries[likely]
        places = np.searchsorted(self.keys, wanted)
        found = self.keys.take(places, mode="clip") == wanted
        return likely[found], places[found]
