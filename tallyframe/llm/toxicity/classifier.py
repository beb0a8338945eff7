"""A linear toxicity classifier, trained on the posterior labels of a label model.

Manual labels are scarce, so they only seed the lexicons and anchor the label model. The voters run on all documents,
the label model converts their votes into toxicity probabilities, and a logistic regression on term features is fitted
to these soft labels. A text's score is the maximum over overlapping windows, so its length cannot dilute toxic content.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyframe.llm.arrays import KeySet, to_list_array, lengths_to_offsets, segment_ids
from tallyframe.llm.corpus import balanced_sample, select_id_and_text
from tallyframe.llm.texts import map_text_batches, pieces
from tallyframe.llm.toxicity.label_model import UNLABELLED, LabelModel, fit_label_model
from tallyframe.llm.toxicity.terms import (
    MAX_REPEATS,
    select_discriminative_terms,
    extract_terms,
)
from tallyframe.llm.toxicity.voters import LEXICONS, PATTERNS, Voters, build_voters
from tallyframe.sources.folders import stored

_MAX_FEATURES = 5000

# Terms are down-weighted in windows longer than this many words, where spurious matches are more likely.
_SHORT_TEXT_WORDS = 200

# Windows are twice as long as the stride, so any passage of this many words is fully contained in one window.
_WINDOW_STRIDE_WORDS = 150

# The weights select each example's highest-scoring window and are fitted on it, so training alternates the two steps.
_FIT_ROUNDS = 3

# Standard deviation of the Gaussian prior on the weights. Wide enough for one strong term to classify a short text.
_WEIGHT_SPREAD = 6


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with one weight per entry in ``terms``, plus its voters and label model for inspection."""

    voters: Voters
    label_model: LabelModel
    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, column: str = "text") -> Column:
        """Return the toxicity probability of the text's highest-scoring window. Null and empty texts match no terms."""
        return map_text_batches(self._score, "double", column)

    @cached_property
    def _term_set(self) -> KeySet:
        return KeySet(self.terms)

    def _score(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = _extract_features(texts, self._term_set, self.weights)
        log_odds = self.intercept + np.bincount(
            rows, values * self.weights[columns], minlength=len(texts)
        )
        return pa.array((1 + np.tanh(log_odds / 2)) / 2)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_rows: int = 20_000,
) -> ToxicityModel:
    """Fit a model on all ``documents``. ``labels`` marks some of them as ``toxic`` (1) or not (0), and may be empty.

    The voters and the label model use every document. The learned lexicons and the classifier each use a sample of
    at most ``sample_rows`` full texts. Null labels and labels for unknown documents are ignored, and conflicting
    labels resolve to toxic. If no toxic examples are found, every text gets the same low score.
    """
    texts = select_id_and_text(documents)
    gold = labels.where(F.col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    gold = gold.agg(F.max(F.col("toxic").cast("int")).alias("label")).join(
        texts.select("doc_id"), "doc_id", "semi"
    )
    gold = stored(gold, "known-labels")
    seed_examples = balanced_sample(
        gold.withColumn("toxic", F.col("label").cast("double")), texts, sample_rows
    )
    voters = build_voters(seed_examples, lexicons, patterns)

    doc_votes = texts.select("doc_id", voters.votes().alias("votes")).join(
        gold, "doc_id", "left"
    )
    doc_votes = stored(doc_votes.fillna(UNLABELLED, "label"), "votes")
    # Safe to collect: there are at most three rows per vote pattern, and the number of voters is bounded.
    vote_counts = doc_votes.groupBy("votes", "label").count().toArrow()
    votes, gold_labels, counts = (column.to_numpy() for column in vote_counts.columns)
    label_model = fit_label_model(votes, gold_labels, counts, len(voters.names))

    posterior = F.arrow_udf(
        lambda patterns: pa.array(label_model.posterior(patterns.to_numpy())), "double"
    )
    toxic_prob = F.when(F.col("label") == UNLABELLED, posterior("votes")).otherwise(
        F.col("label")
    )
    soft_labels = doc_votes.select("doc_id", toxic_prob.alias("toxic")).withColumn(
        "label", F.col("toxic") >= 0.5
    )
    examples = balanced_sample(soft_labels, texts, sample_rows)
    terms = np.union1d(
        voters.terms,
        select_discriminative_terms(
            examples, min_lift=3, min_evidence=0, picks=3, limit=_MAX_FEATURES
        ),
    )
    weights = np.isin(terms, voters.terms).astype(float)
    for _ in range(_FIT_ROUNDS):
        weights, intercept = _fit_weights(examples, terms, label_model.prior, weights)
    return ToxicityModel(voters, label_model, terms, weights, intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5) for each row.

    Runs without a shuffle and preserves null ids and duplicate rows. Null and empty texts get a low score, long
    texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    scored = documents.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _fit_weights(
    examples: DataFrame, terms: np.ndarray, prior: float, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit new weights and an intercept on each example's highest-scoring window under the current ``weights``.

    Each example contributes to both classes in proportion to its posterior, reweighted to undo the balanced sampling.
    """
    class_counts = dict(examples.groupBy("label").count().collect())
    if len(class_counts) < 2 or not len(terms):
        return np.zeros(len(terms)), float(
            np.log((class_counts.get(True, 0) + 0.1) / (class_counts.get(False, 0) + 1))
        )
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_set = KeySet(terms)
        for batch in pieces(batches):
            rows, columns, values = _extract_features(batch["text"], term_set, weights)
            lengths = np.bincount(rows, minlength=len(batch))
            sparse_fields = [
                np.zeros(len(batch), np.int8),
                np.full(len(batch), len(terms), np.int32),
            ]
            sparse_fields += to_list_array(
                columns.astype(np.int32), lengths
            ), to_list_array(values, lengths)
            vectors = pa.StructArray.from_arrays(sparse_fields, vector_type.names).cast(
                vector_type
            )
            yield batch.select(["toxic", "share"]).append_column("features", vectors)

    sample_weight = F.when(F.col("label"), prior / class_counts[True]).otherwise(
        (1 - prior) / class_counts[False]
    )
    schema = StructType.fromDDL("toxic double, share double").add(
        "features", VectorUDT()
    )
    vectors = examples.withColumn("share", sample_weight).mapInArrow(vectorise, schema)
    label_weights = F.array(
        (1 - F.col("toxic")) * F.col("share"), F.col("toxic") * F.col("share")
    )
    training_data = vectors.select(
        "features", F.posexplode(label_weights).alias("label", "weight")
    ).where("weight > 0")
    penalty = 1 / (_WEIGHT_SPREAD**2 * sum(class_counts.values()))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    model = estimator.fit(training_data)
    return model.coefficients.toArray(), model.intercept


def _extract_features(
    texts: pa.Array, term_set: KeySet, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term features of each text's highest-scoring window as sorted COO rows, columns and values."""
    terms = extract_terms(texts)
    word_counts = np.bincount(terms.text_of_word, minlength=len(texts))
    window_counts = np.maximum((word_counts - 1) // _WINDOW_STRIDE_WORDS, 1)
    window_offsets = lengths_to_offsets(window_counts)[:-1]
    text_of_window = segment_ids(window_counts)

    matches, term_ids = term_set.find(terms.hashes)
    text_ids = terms.text_of_word[terms.words[matches]]
    stride_indices = (
        terms.words[matches] - lengths_to_offsets(word_counts)[text_ids]
    ) // _WINDOW_STRIDE_WORDS
    candidates = np.stack([stride_indices - 1, stride_indices])
    in_bounds = (candidates >= 0) & (candidates < window_counts[text_ids])
    keys, counts = np.unique(
        ((window_offsets[text_ids] + candidates) << 32 | term_ids)[in_bounds],
        return_counts=True,
    )
    windows, columns = keys >> 32, keys & 0xFFFFFFFF
    rows = text_of_window[windows]
    length_norms = np.sqrt(
        1 + np.minimum(word_counts, 2 * _WINDOW_STRIDE_WORDS) / _SHORT_TEXT_WORDS
    )
    values = np.minimum(counts, MAX_REPEATS) / length_norms[rows]

    window_scores = np.bincount(
        windows, values * weights[columns], minlength=len(text_of_window)
    )
    top_windows = np.lexsort([-window_scores, text_of_window])[window_offsets]
    in_top_window = windows == top_windows[rows]
    return rows[in_top_window], columns[in_top_window], values[in_top_window]
