"""Approximate passage search, filtered by the q-gram lemma (Jokinen and Ukkonen, 1991; Rasmussen et al., 2006).

A passage of m characters that matches with at most k edits shares at least ``m + 1 - q(k + 1)`` of its q-grams with
the matched text, all within k + 1 adjacent diagonals. Shared q-grams are counted in a sliding window along overlapping
bands of diagonals, and only passages that reach this threshold are aligned. The filter has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyframe.llm.arrays import (
    KeySet,
    changes,
    balanced_slices,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from tallyframe.llm.texts import NormalizedTexts, normalize_texts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HITS_AT_ONCE = 1 << 20
_POSITION_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class MatchRule:
    """Match criteria, applied after case, punctuation and whitespace have been normalised.

    A passage is any substring of an item with length ``passage_chars`` or ``excerpt_chars``; an item shorter than
    ``passage_chars`` is itself a passage. Short passages detect brief quotations, and long ones detect quotations with
    clustered edits. A passage allows up to ``edit_share`` of its length in edits, capped so that at least one q-gram
    stays intact. Items shorter than ``min_chars`` are skipped, because matching them would not be meaningful.
    """

    passage_chars: int = 100
    excerpt_chars: int = 60
    edit_share: float = 0.1
    q: int = 8
    min_chars: int = 20

    def __post_init__(self):
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars
            and self.q <= self.excerpt_chars
        ):
            raise ValueError(
                "1 <= q <= min_chars <= passage_chars and q <= excerpt_chars must hold"
            )
        if not 0 <= self.edit_share < 0.5:
            raise ValueError("edit_share must be at least 0 and below 0.5")

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a passage of this length."""
        return np.minimum(
            np.floor(self.edit_share * length + 1e-9).astype(np.int64),
            length // self.q - 1,
        )

    def surviving_grams(self, length: np.ndarray, q: int) -> np.ndarray:
        """Return the minimum number of q-grams that the allowed edits leave intact in a passage of this length."""
        return length + 1 - q * (self.edit_budget(length) + 1)


class Matches(NamedTuple):
    """Parallel arrays with the text index, passage index and minimum edit distance of each match."""

    texts: np.ndarray
    passages: np.ndarray
    edits: np.ndarray


class PassageIndex:
    """An inverted q-gram index over the concatenated items.

    Each item has two series of passages, long followed by short, each numbered by start position.
    """

    def __init__(self, items: pa.Array, rule: MatchRule):
        self.rule = rule
        self._most_edits = int(rule.edit_budget(rule.passage_chars))
        # A band covers one cell of diagonals plus the next k, so any k + 1 adjacent diagonals lie within one band.
        self._cell_bits = max(self._most_edits - 1, 1).bit_length()
        self._width = (1 << self._cell_bits) + self._most_edits
        self._gap = self._width + self._most_edits
        normalized = normalize_texts(items, "\1" * self._gap)
        self._codes = normalized.codes
        self._place_bits = (len(normalized.codes) + rule.passage_chars).bit_length()

        self._starts = normalized.starts + 1
        lengths = np.where(
            normalized.lengths > rule.min_chars, normalized.lengths - 1, 0
        )
        long_lengths = np.minimum(lengths, rule.passage_chars)
        self._lengths = np.column_stack(
            [
                long_lengths,
                np.where(long_lengths > rule.excerpt_chars, rule.excerpt_chars, 0),
            ]
        ).ravel()
        self._counts = np.where(
            self._lengths > 0, np.repeat(lengths, 2) - self._lengths + 1, 0
        )
        self._first_passages = lengths_to_offsets(self._counts)
        self._bounds = rule.surviving_grams(self._lengths, rule.q)
        self.passage_counts = np.diff(self._first_passages[::2])

        gram_counts = np.maximum(lengths - rule.q + 1, 0)
        positions = concat_ranges(self._starts, gram_counts)
        hashes = _hash_qgrams(normalized.codes, rule.q)[positions]
        order = np.argsort(hashes)
        posting_starts = np.flatnonzero(changes(hashes[order]))
        self._grams = KeySet(hashes[order][posting_starts])
        self._postings = positions[order]
        self._posting_bounds = np.append(posting_starts, len(order))
        min_thresholds = (
            np.where(self._counts > 0, self._bounds, rule.passage_chars)
            .reshape(-1, 2)
            .min(axis=1)
        )
        self._least_bounds = np.zeros(len(normalized.codes), np.int32)
        self._least_bounds[positions] = np.repeat(min_thresholds, gram_counts)

    def items_of(self, passages: np.ndarray) -> np.ndarray:
        """Return the index of the item that each passage belongs to."""
        return np.searchsorted(self._first_passages[::2], passages, side="right") - 1

    def search(self, texts: pa.Array) -> Matches:
        """Return the distinct matching (text, passage) pairs, sorted by text and passage."""
        normalized = normalize_texts(texts, "\0" * self._gap)
        matches = [np.zeros((3, 0), np.int64)]
        for hits in self._hits(normalized.codes):
            runs = self._runs_at_bound(hits)
            for batch in balanced_slices(
                runs[1] + self._lengths[runs[2]] + self._width, _POSITION_BATCH_SIZE
            ):
                matches.append(
                    _select_best_matches(self._occurrences(normalized, *runs[:, batch]))
                )
        return Matches(*_select_best_matches(np.hstack(matches)))

    def _hits(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted batches of q-gram hits, each bit-packed as (band, position in the concatenated items).

        Batches overlap by more than the length of a match, so repetitive text costs time but no extra memory.
        """
        positions, grams = self._grams.find(_hash_qgrams(codes, self.rule.q))
        posting_starts = self._posting_bounds[grams]
        counts = self._posting_bounds[grams + 1] - posting_starts
        for batch in balanced_slices(counts, _HITS_AT_ONCE):
            batch = slice(
                np.searchsorted(
                    positions,
                    positions[batch.start] - self.rule.passage_chars - self._gap,
                ),
                batch.stop,
            )
            item_positions = self._postings.take(
                concat_ranges(posting_starts[batch], counts[batch])
            )
            diagonals = (
                np.repeat(positions[batch] + (1 << self._place_bits), counts[batch])
                - item_positions
            )
            hits = diagonals >> self._cell_bits << self._place_bits | item_positions
            in_two_bands = diagonals & (1 << self._cell_bits) - 1 < self._most_edits
            yield np.sort(
                np.concatenate([hits, hits[in_two_bands] - (1 << self._place_bits)])
            )

    def _runs_at_bound(self, hits: np.ndarray) -> np.ndarray:
        """Find runs of consecutive passages that reach the shared q-gram threshold within a band.

        The result has three rows: the first passage's start (bit-packed like a hit), the passage count and the series.
        """
        mask = (1 << self._place_bits) - 1
        # Prefilter: few hits are followed by enough nearby hits to reach even the lower threshold.
        ends = np.arange(len(hits)) + self._least_bounds.take(hits & mask) - 1
        seeds = np.flatnonzero(
            hits.take(ends, mode="clip") - hits < self.rule.passage_chars
        )
        items = np.searchsorted(self._starts, hits[seeds] & mask, side="right") - 1
        item_starts = hits[seeds] & ~mask | self._starts[items]
        runs = []
        for series in (2 * items, 2 * items + 1):
            ends = seeds + self._bounds[series] - 1
            starts = np.maximum(
                hits.take(ends, mode="clip") + self.rule.q - self._lengths[series],
                item_starts,
            )
            stops = np.minimum(hits[seeds] + 1, item_starts + self._counts[series])
            starts, stops, series = np.stack([starts, stops, series])[
                :, (starts < stops) & (ends < len(hits))
            ]
            is_new = np.ones(len(starts), bool)
            is_new[1:] = starts[1:] > stops[:-1]
            runs.append(
                np.stack(
                    [
                        starts[is_new],
                        stops[np.roll(is_new, -1)] - starts[is_new],
                        series[is_new],
                    ]
                )
            )
        return np.hstack(runs)

    def _occurrences(
        self,
        normalized: NormalizedTexts,
        packed_starts: np.ndarray,
        counts: np.ndarray,
        series: np.ndarray,
    ) -> np.ndarray:
        """Align the candidate passages of each run within their band, and return the matches as ``Matches`` rows."""
        starts = packed_starts & (1 << self._place_bits) - 1
        region_starts = (
            (packed_starts >> self._place_bits << self._cell_bits)
            - (1 << self._place_bits)
            + starts
        )
        sizes = counts + self._lengths[series] + self._width
        positions = concat_ranges(region_starts, sizes)
        region = np.where(
            positions >= 0, normalized.codes.take(positions, mode="clip"), 0
        )
        masks = _diagonal_match_masks(
            self._codes.take(concat_ranges(starts, sizes), mode="clip"),
            region,
            self._width,
        )

        # The lemma also holds for shorter q-grams. Many more of them stay intact, which rules out most false positives.
        q = (self.rule.q + 1) // 2
        runs = segment_ids(counts)
        rows = concat_ranges(lengths_to_offsets(sizes)[:-1], counts)
        cumulative_hits = lengths_to_offsets(
            reduce(
                np.bitwise_and, (masks[n : len(masks) - q + 1 + n] for n in range(q))
            )
            != 0
        )
        lengths = self._lengths[series][runs]
        thresholds = self.rule.surviving_grams(self._lengths[series], q)[runs]
        candidates = np.flatnonzero(
            cumulative_hits[rows + lengths - q + 1] - cumulative_hits[rows]
            >= thresholds
        )
        runs = runs[candidates]
        rows = rows[candidates]
        lengths = lengths[candidates]

        passage_offsets = (
            self._first_passages[series]
            + starts
            - self._starts[series // 2]
            - lengths_to_offsets(sizes)[:-1]
        )
        edits = np.zeros(len(rows), np.int64)
        for length in np.unique(lengths).tolist():
            has_length = lengths == length
            edits[has_length] = _banded_edit_distance(
                masks,
                rows[has_length],
                length,
                int(self.rule.edit_budget(length)),
                self._width,
            )
        # The gap between texts exceeds the band width, so a band's last diagonal cannot reach the next text.
        texts = normalized.text_at(positions[rows] + lengths // 2 + self._width - 1)
        return np.stack([texts, passage_offsets[runs] + rows, edits])[
            :, edits <= self.rule.edit_budget(lengths)
        ]


def _select_best_matches(rows: np.ndarray) -> np.ndarray:
    """Sort and deduplicate matches by (text, passage), keeping the lowest edit distance."""
    rows = rows[:, np.lexsort(rows[::-1])]
    return rows[:, changes(rows[0]) | changes(rows[1])]


def _diagonal_match_masks(
    pattern: np.ndarray, region: np.ndarray, width: int
) -> np.ndarray:
    """Return a bitmask per pattern character, marking which of the next ``width`` positions of ``region`` match it."""
    count = len(region) - width
    masks = np.zeros(count, np.min_scalar_type((1 << width) - 1))
    for diagonal in reversed(range(width)):
        masks += masks
        masks += region[diagonal : diagonal + count] == pattern[:count]
    return masks


def _banded_edit_distance(
    masks: np.ndarray, rows: np.ndarray, length: int, max_edits: int, width: int
) -> np.ndarray:
    """Return each passage's minimum edit distance to a substring within its band, capped at ``max_edits + 1``.

    The passages start at ``rows``, and all alignments advance together, one character at a time. Row e of ``state``
    has a bit set for each diagonal that is reachable with at most e edits (Wu and Manber, 1992).
    """
    band_mask = (1 << width) - 1
    state = np.full((max_edits + 1, len(rows)), band_mask, masks.dtype)
    for offset in range(length):
        previous_state = state[:-1]
        state = state & masks[offset:].take(rows)
        state[1:] |= previous_state | previous_state >> 1
        for edits in range(max_edits):
            state[edits + 1] |= state[edits] << 1
        state &= band_mask
    return (state == 0).sum(axis=0)


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash every q-gram. A collision only adds a false hit, which the alignment step rejects."""
    codes_u64 = codes.astype(np.uint64)
    count = max(len(codes) - q + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(q):
        hashes += codes_u64[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    return hashes
