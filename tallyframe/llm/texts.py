"""Utilities for passing texts to Python in size-bounded batches and normalising them."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.llm.arrays import balanced_slices, lengths_to_offsets, concat_ranges

# Small enough for a batch's working arrays to fit in the CPU cache.
TEXT_BATCH_BYTES = 1 << 18

SPACE = ord(" ")


def sanitize_text(column: str = "text") -> Column:
    """Make a text column safe for Python: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def text_slices(texts: pa.Array, max_bytes: int = TEXT_BATCH_BYTES) -> Iterator[slice]:
    """Return slices of ``texts`` of about ``max_bytes`` each, without splitting any text."""
    return balanced_slices(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def pieces(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds at most about ``max_bytes`` of ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], max_bytes)
    )


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to size-bounded batches of texts in an Arrow UDF, returning a column of ``return_type``."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in text_slices(texts)])

    return apply_in_batches(sanitize_text(column))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase A-Z and split each text on ASCII whitespace. Return null for texts without words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


class NormalizedTexts(NamedTuple):
    """The concatenated code points of a batch of texts, with each text's start offset and length."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.starts, positions, side="right") - 1


def normalize_texts(
    texts: pa.Array, separator: str, categories: str = "LMN"
) -> NormalizedTexts:
    """Reduce texts to their case-folded words, with one space before each word and ``separator`` after each text.

    A word is a run of characters in the given Unicode ``categories``: by default letters, marks and numbers.
    """
    padded = [f" {text.casefold()}{' ' * len(separator)}" for text in texts.to_pylist()]
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64, len(padded)))
    raw_codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    counts = np.bincount(raw_codes)
    translation_table = np.full(len(counts), SPACE, np.uint32)
    word_codes = [
        code
        for code in np.flatnonzero(counts).tolist()
        if unicodedata.category(chr(code))[0] in categories
    ]
    translation_table[word_codes] = word_codes
    codes = translation_table.take(raw_codes)

    keep_mask = codes != SPACE
    keep_mask[:-1] |= keep_mask[1:]
    separator_positions = concat_ranges(
        offsets[1:] - len(separator), np.full(len(padded), len(separator))
    )
    keep_mask[separator_positions] = True
    codes[separator_positions] = np.tile(list(map(ord, separator)), len(padded))
    keep_positions = np.flatnonzero(keep_mask)
    offsets = np.searchsorted(keep_positions, offsets)
    return NormalizedTexts(
        codes.take(keep_positions), offsets[:-1], np.diff(offsets) - len(separator)
    )
