"""Language identification with a string kernel.

The similarity of two passages is the normalised blended-spectrum presence kernel: the fraction of character n-grams,
of all lengths up to ``MAX_NGRAM``, that occur in both. A one-vs-rest kernel ridge regression is fitted for each
language on the similarities to a small set of landmark passages (the Nystroem method).

Texts are split into equal-length passages, so a long text cannot saturate the n-gram feature space and each
passage contributes proportionally.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import to_list_array, segment_ids, concat_ranges
from tallyframe.llm.corpus import balanced_sample
from tallyframe.llm.texts import (
    normalize_texts,
    map_text_batches,
    pieces,
    sanitize_text,
)

UNDETERMINED = "und"
MAX_NGRAM = 4
PASSAGE_CHARS = 2048

_LETTER_PATTERN = r"\p{L}"
_HASH_BITS = 15
_DIMENSIONS = 1 << _HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PASSAGE_BATCH_SIZE = 32

# Regression targets are 1 for the correct language and 0 otherwise. A margin of 0.3 gives softmax odds of about 10:1.
_INVERSE_TEMPERATURE = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose ``weights`` have one row per hashed n-gram and one column per language.

    The weights are the product of the landmark matrix and the ridge coefficients. Precomputing this product gives
    the same decision values as evaluating the kernel for every text.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def prediction(self, column: str = "text") -> Column:
        """Return a struct column of ``lang_pred`` and its ``score`` in [0, 1]. Ties are broken alphabetically.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        """
        return map_text_batches(self._predict, "lang_pred string, score double", column)

    def _predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            decisions = np.zeros((len(texts), len(self.languages)))
            for text_indices, passage_weights, products in _passage_products(
                texts, self.weights
            ):
                np.add.at(decisions, text_indices, products * passage_weights[:, None])
            odds = np.exp(
                _INVERSE_TEMPERATURE
                * (decisions - decisions.max(axis=1, keepdims=True))
            )
            has_letters = np.array(
                [any(map(str.isalpha, text)) for text in texts.to_pylist()]
            )
            labels[has_letters] = np.array(self.languages, object)[
                decisions.argmax(axis=1)[has_letters]
            ]
            scores[has_letters] = 1 / odds.sum(axis=1)[has_letters]
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    documents: DataFrame,
    sample_rows: int = 8000,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a ``lang`` classifier on the full texts of at most ``sample_rows`` documents, balanced across languages.

    Rows with a null id, a null ``lang`` or no letters are ignored. Each language needs at least one landmark, so
    if there are more languages than ``landmarks``, only the most frequent are kept.
    """
    labelled = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = balanced_sample(
        labelled, documents, sample_rows, max_labels=landmarks
    ).filter(F.col("text").rlike(_LETTER_PATTERN))
    languages = tuple(
        sorted(row.label for row in sample.select("label").distinct().collect())
    )
    if not languages:
        return LanguageModel((), np.zeros((_DIMENSIONS, 0), np.float32))

    passage = F.substring(
        "text",
        F.regexp_instr("text", F.lit(_LETTER_PATTERN)),
        F.lit(PASSAGE_CHARS // 2),
    )
    landmark_rows = (
        sample.select("turn", "label", passage.alias("text"))
        .orderBy("turn", "label")
        .take(landmarks)
    )
    passages = pa.array([row.text for row in landmark_rows])
    moments = _kernel_moments(sample, passages, languages)
    gram = moments[:, : len(passages)]
    targets = moments[:, len(passages) :]

    basis = _landmark_matrix(passages)
    coefficients = np.linalg.lstsq(
        gram + ridge * (basis.T @ basis), targets, rcond=1e-10
    )[0]
    return LanguageModel(languages, basis @ coefficients.astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row. See ``LanguageModel.prediction``.

    Runs without a shuffle and preserves null ids and duplicate rows. Long texts are not truncated, other columns
    are ignored, and empty input returns no rows.
    """
    return documents.select("doc_id", model.prediction().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose language is identified with a score of at least ``min_score``.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(sanitize_text().rlike(_LETTER_PATTERN))
    prediction = model.prediction()
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _kernel_moments(
    sample: DataFrame, passages: pa.Array, languages: tuple[str, ...]
) -> np.ndarray:
    """Compute ``[K.T @ K | K.T @ Y]`` for landmark similarities K and one-hot targets Y, weighting texts equally."""
    shape = len(passages), len(passages) + len(languages)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        basis = _landmark_matrix(passages)
        moments = np.zeros(shape)
        for chunk in pieces(batches):
            targets = np.equal.outer(
                chunk["label"].to_numpy(zero_copy_only=False),
                np.array(languages, object),
            )
            for text_indices, passage_weights, kernel in _passage_products(
                chunk["text"], basis
            ):
                moments += (kernel.T * passage_weights) @ np.hstack(
                    [kernel, targets[text_indices]]
                )
        rows = to_list_array(moments.ravel(), np.full(shape[0], shape[1]))
        yield pa.record_batch(
            [pa.array(np.arange(shape[0])), rows], ["landmark", "sums"]
        )

    cells = sample.mapInArrow(
        aggregate_partition, "landmark long, sums array<double>"
    ).select("landmark", F.posexplode("sums"))
    totals = cells.groupBy("landmark", "pos").agg(F.sum("col").alias("total")).toArrow()
    moments = np.zeros(shape)
    moments[totals["landmark"].to_numpy(), totals["pos"].to_numpy()] = totals[
        "total"
    ].to_numpy()
    return moments


def _landmark_matrix(passages: pa.Array) -> np.ndarray:
    """Build a matrix whose columns are the L2-normalised n-gram presence vectors of the landmarks."""
    normalized = normalize_texts(passages, " " * MAX_NGRAM, "LM")
    positions = concat_ranges(normalized.starts, normalized.lengths)
    landmark_indices = segment_ids(normalized.lengths)
    present = np.zeros((len(passages), _DIMENSIONS), bool)
    for buckets in _ngram_buckets(normalized.codes):
        present[landmark_indices, buckets[positions]] = True
    return (
        present
        / np.sqrt(
            np.count_nonzero(present, axis=1, keepdims=True).clip(1), dtype=np.float32
        )
    ).T


def _passage_products(
    texts: pa.Array, matrix: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text indices, passage weights, L2-normalised presence vectors @ ``matrix``) per batch of passages."""
    normalized = normalize_texts(texts, " " * MAX_NGRAM, "LM")
    passage_counts = -(-normalized.lengths // PASSAGE_CHARS)
    text_indices = segment_ids(passage_counts)
    passage_indices = concat_ranges(np.zeros_like(passage_counts), passage_counts)
    text_lengths = normalized.lengths[text_indices]
    num_passages = passage_counts[text_indices]
    starts = (
        normalized.starts[text_indices] + text_lengths * passage_indices // num_passages
    )
    sizes = (
        text_lengths * (passage_indices + 1) // num_passages
        - text_lengths * passage_indices // num_passages
    )

    for batch_start in range(0, len(starts), _PASSAGE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _PASSAGE_BATCH_SIZE)
        positions = concat_ranges(starts[batch] - starts[batch_start], sizes[batch])
        row_offsets = segment_ids(sizes[batch]) * _DIMENSIONS
        present = np.zeros((len(sizes[batch]), _DIMENSIONS), bool)
        for buckets in _ngram_buckets(
            normalized.codes[
                starts[batch_start] : starts[batch_start] + positions[-1] + MAX_NGRAM
            ]
        ):
            present.ravel()[row_offsets + buckets.take(positions)] = True
        norms = np.sqrt([np.count_nonzero(row) for row in present])
        yield text_indices[batch], 1 / num_passages[batch], (
            present.astype(np.float32) @ matrix
        ) / norms[:, None]


def _ngram_buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each n up to ``MAX_NGRAM``, yield the hash bucket of the n-gram starting at each position."""
    hashes = np.ones(len(codes), np.uint32)
    for offset in range(MAX_NGRAM):
        hashes = hashes[: len(codes) - offset]
        hashes = ((hashes ^ (hashes >> 15)) + codes[offset:]) * _HASH_MULTIPLIER
        yield hashes >> (32 - _HASH_BITS)
