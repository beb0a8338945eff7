"""One shard of the n-gram trie (based on Pibiri and Venturini, 2017).

Level n stores the n-grams in sorted order. ``pointers`` holds the start offset of each context's successors. ``words``
holds their ids, each offset by the last value before its context, so the whole level is monotonically increasing. Both
are Elias-Fano encoded, and each n-gram adds one byte for its probability and one for its back-off weight.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from tallyframe.llm.arrays import changes, lengths_to_offsets
from tallyframe.llm.lm.elias_fano import EliasFano, encode

# Quantisation codes for 1 and 0. A missing n-gram has probability 0 and back-off weight 1, so it backs off entirely.
CERTAIN, IMPOSSIBLE = 0, 255

# The other codes are evenly spaced in sqrt(-log10(p)), down to p = 1e-16. Resolution is highest near 1, where the
# back-off weights lie: the error is under 0.004 in log10 at p = 0.9, and under 0.04 at p = 1e-6.
_CODES_PER_ROOT = (IMPOSSIBLE - 1) / 4
CODEBOOK = np.append(10 ** -((np.arange(IMPOSSIBLE) / _CODES_PER_ROOT) ** 2), 0.0)

_MISSING = -1


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to the nearest 8-bit code."""
    return np.rint(
        np.sqrt(-np.log10(probabilities.clip(1e-16, 1))) * _CODES_PER_ROOT
    ).astype(np.uint8)


def encode_level(
    depth: int,
    successor_counts: np.ndarray,
    word_ids: np.ndarray,
    probabilities: np.ndarray,
    backoffs: np.ndarray,
) -> dict[str, np.ndarray]:
    """Encode one trie level from per-context successor counts and per-n-gram word ids, probabilities and back-offs.

    The deepest level needs no back-off weights, and the first level needs no probabilities.
    """
    pointers = lengths_to_offsets(successor_counts)
    spans = np.where(successor_counts > 0, np.append(0, word_ids + 1)[pointers[1:]], 0)
    monotonic_ids = (
        np.repeat(lengths_to_offsets(spans)[:-1], successor_counts) + word_ids + 1
    )
    return {
        f"pointers{depth}": encode(pointers),
        f"words{depth}": encode(np.append(0, monotonic_ids)),
        f"probabilities{depth}": np.append(
            quantise(probabilities), np.uint8(IMPOSSIBLE)
        ),
        f"backoffs{depth}": np.append(quantise(backoffs), np.uint8(CERTAIN)),
    }


class Trie:
    """A read-only view over the encoded arrays of all trie levels."""

    def __init__(self, arrays: Mapping[str, np.ndarray], order: int):
        self._arrays = arrays
        self._pointers = {
            depth: EliasFano(arrays[f"pointers{depth}"])
            for depth in range(1, order + 1)
        }
        self._words = {
            depth: EliasFano(arrays[f"words{depth}"]) for depth in range(1, order + 1)
        }

    def look_up(self, windows: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Traverse the trie for each window, given as one array per word position.

        For each level after the first, yield the codes of the contexts' back-off weights, then the codes of the
        n-grams' probabilities. Adjacent windows share the lookups for their common prefix.
        """
        nodes = np.zeros(len(windows[0]), np.int64)
        is_new = np.zeros(len(windows[0]), bool)
        for depth, word_ids in enumerate(windows, start=1):
            is_new |= changes(word_ids)
            contexts = nodes
            nodes = self._children(depth, nodes[is_new], word_ids[is_new]).take(
                np.cumsum(is_new) - 1
            )
            if depth > 1:
                yield self._arrays[f"backoffs{depth - 1}"].take(contexts)
                yield self._arrays[f"probabilities{depth}"].take(nodes)

    def _children(
        self, depth: int, contexts: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        pointers = self._pointers[depth]
        monotonic_ids = self._words[depth]
        valid_rows = np.flatnonzero(contexts != _MISSING)
        is_new = changes(contexts[valid_rows])
        distinct = contexts[valid_rows][is_new]
        inverse = np.cumsum(is_new) - 1
        bases = monotonic_ids.at(pointers.at(distinct))
        ends = pointers.at(distinct + 1)
        positions, is_match = monotonic_ids.successors(
            bases[inverse] + word_ids[valid_rows] + 1
        )
        children = np.full(len(contexts), _MISSING)
        children[valid_rows] = np.where(
            is_match & (positions <= ends[inverse]), positions - 1, _MISSING
        )
        return children
