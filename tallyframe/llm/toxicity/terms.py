"""Term extraction and selection for the lexicons and the classifier. A term is a hashed word or word prefix.

Prefixes act as language-independent stems, so inflected and compound forms of a word share terms.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import KeySet, mix, concat_ranges
from tallyframe.llm.texts import SPACE, normalize_texts, pieces
from tallyframe.sources.folders import stored

STEM_LENGTHS = (4, 5, 6, 7)

# Term frequency cap per text. Repeats count because abuse is repetitive, but no single text should dominate.
MAX_REPEATS = 3

# A word's hash is the position-weighted sum of its characters, so one cumulative sum yields all prefix hashes.
_POSITION_MULTIPLIERS = mix(np.arange(64)) | np.uint64(1)

# Limits the candidates that toxic examples select from to the most significant terms of a bounded sample.
_MAX_CANDIDATES = 50_000


class TermOccurrences(NamedTuple):
    """The hash and word index of each term occurrence, and the text index of each word."""

    hashes: np.ndarray
    words: np.ndarray
    text_of_word: np.ndarray

    def among(self, keys: KeySet) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and key index of each occurrence that matches ``keys``."""
        matches, key_indices = keys.find(self.hashes)
        return self.text_of_word[self.words[matches]], key_indices


def extract_terms(texts: pa.Array) -> TermOccurrences:
    """Extract terms from ``texts``, ignoring case and punctuation. Whole words are listed before prefixes."""
    normalized = normalize_texts(texts, " ")
    spaces = np.flatnonzero(normalized.codes == SPACE)
    spans = np.diff(spaces, append=len(normalized.codes))
    sums = np.cumsum(
        normalized.codes
        * _POSITION_MULTIPLIERS.take(concat_ranges(np.zeros_like(spans), spans) & 63)
    )
    starts = spaces[spans > 1]
    lengths = spans[spans > 1] - 1
    # Hash the trailing space too, to distinguish a whole word from the same prefix of a longer word.
    words = [np.arange(len(starts))]
    ends = [starts + lengths + 1]
    for length in STEM_LENGTHS:
        words.append(np.flatnonzero(lengths >= length))
        ends.append(starts.take(words[-1]) + length)
    words = np.concatenate(words)
    return TermOccurrences(
        sums.take(np.concatenate(ends)) - sums.take(starts).take(words),
        words,
        normalized.text_at(starts),
    )


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return the sorted, distinct whole-word hashes of ``words``."""
    terms = extract_terms(pa.array([" ".join(words)]))
    return np.unique(terms.hashes[: len(terms.text_of_word)])


def select_discriminative_terms(
    examples: DataFrame, min_lift: float, min_evidence: float, picks: int, limit: int
) -> np.ndarray:
    """Select up to ``limit`` terms that best predict the ``toxic`` score (0 to 1), most useful first.

    A candidate must be at least ``min_lift`` times as frequent in toxic text as in clean text, with a log-likelihood
    ratio of at least ``min_evidence``. Duplicates of one toxic document would make all its words candidates, so each
    toxic example contributes only its top ``picks`` words by term significance.
    """
    counts = examples.mapInArrow(_count_terms, "term long, toxic double, clean double")
    counts = stored(
        counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        ),
        "terms",
    )
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (total_toxic and total_clean):
        return np.zeros(0, np.uint64)
    toxic = F.col("toxic")
    clean = F.col("clean")
    prior = total_toxic / (total_toxic + total_clean)
    llr = _log_likelihood_term(toxic, (toxic + clean) * prior) + _log_likelihood_term(
        clean, (toxic + clean) * (1 - prior)
    )
    meets_min_lift = toxic / total_toxic >= min_lift * clean / total_clean
    candidates = counts.filter((toxic > 1.5) & meets_min_lift & (llr >= min_evidence))
    ranked_terms = (
        candidates.orderBy(llr.desc(), "term")
        .limit(_MAX_CANDIDATES)
        .toArrow()["term"]
        .to_numpy()
    )
    ranks = np.argsort(ranked_terms.view(np.uint64))
    keys = ranked_terms.view(np.uint64)[ranks]

    def select_top_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_set = KeySet(keys)
        for chunk in pieces(batches):
            terms = extract_terms(chunk["text"])
            matches, key_indices = key_set.find(terms.hashes)
            best_ranks = np.full(len(terms.text_of_word), len(keys))
            np.minimum.at(best_ranks, terms.words[matches], ranks[key_indices])
            packed_ranks = np.sort(
                (terms.text_of_word << 32 | best_ranks)[best_ranks < len(keys)]
            )
            rank_in_text = np.arange(len(packed_ranks)) - np.searchsorted(
                packed_ranks, packed_ranks >> 32 << 32
            )
            yield pa.record_batch(
                {"rank": packed_ranks[rank_in_text < picks] & 0xFFFFFFFF}
            )

    votes = (
        examples.filter(F.col("toxic") >= 0.5)
        .mapInArrow(select_top_terms, "rank long")
        .groupBy("rank")
        .count()
    )
    selected_ranks = (
        votes.orderBy(F.desc("count"), "rank").limit(limit).toArrow()["rank"].to_numpy()
    )
    return ranked_terms[selected_ranks].view(np.uint64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's weighted toxic and clean counts, per chunk."""
    for chunk in pieces(batches, max_bytes=1 << 21):
        terms = extract_terms(chunk["text"])
        hashes, term_ids = np.unique(terms.hashes, return_inverse=True)
        pairs, counts = np.unique(
            term_ids << 32 | terms.text_of_word[terms.words], return_counts=True
        )
        toxic, counts = chunk["toxic"].to_numpy()[pairs & 0xFFFFFFFF], np.minimum(
            counts, MAX_REPEATS
        )
        sums = [
            np.bincount(pairs >> 32, counts * weight).astype(float)
            for weight in (toxic, 1 - toxic)
        ]
        yield pa.record_batch(
            [hashes.view(np.int64), *sums], ["term", "toxic", "clean"]
        )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    """Return one contingency table cell's contribution to the log-likelihood ratio (Dunning, 1993)."""
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
