"""Fit an n-gram model to a corpus and score documents with it.

Each text is tokenised into words, with A-Z lowercased, followed by one end token. Smoothing is interpolated absolute
discounting (Ney et al., 1994), backing off to additively smoothed unigrams that reserve mass for unknown words:

    P(w | h) = max(c(h w) - D, 0) / c(h)  +  D * successors(h) / c(h) * P(w | h without its first word)
    P(w)     = (c(w) + 0.1) / (N + 0.1 * (V + 1))

No n-grams are pruned. The model is partitioned into shards of bounded size, and n-grams are shuffled to their shard
for counting and lookup, so no machine has to hold the full model. Scores are independent of the partitioning.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.arrays import changes, lengths_to_offsets
from tallyframe.llm.lm.blocks import (
    Block,
    count_tokens,
    map_blocks,
    split_into_blocks,
    map_blocks_with_responses,
    materialize_blocks,
)
from tallyframe.llm.lm.files import folder_uri, map_arrays, write_arrays
from tallyframe.llm.lm.messages import (
    MESSAGE_SCHEMA,
    Columns,
    Lookup,
    look_up_by_shard,
    encode_messages,
    sum_by_shard,
)
from tallyframe.llm.lm.routing import (
    MIN_FREQUENT_SHARE,
    FrequentContexts,
    extend,
    find_frequent_contexts,
)
from tallyframe.llm.lm.trie import CODEBOOK, Trie, encode_level, quantise
from tallyframe.llm.lm.vocabulary import Vocabulary, fit_vocabulary
from tallyframe.session import clone_session
from tallyframe.sources.folders import (
    require_paths_absent,
    create_scratch_dir,
    temporary_folder,
)

UNIGRAM_PRIOR = 0.1

# A task needs about 150 bytes of memory per token in its shard. Larger shards produce fewer, larger messages.
TOKENS_PER_SHARD = 800_000

_TRIE_SHARDS_PER_VOCABULARY_SHARD = 6
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model. Shards are stored in the vocabulary's folder; ``crown`` holds the frequent contexts."""

    vocabulary: Vocabulary
    order: int
    shards: int
    train_tokens: int
    crown: FrequentContexts
    crown_probabilities: np.ndarray
    crown_backoffs: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a model saved to ``folder`` by ``fit_ngram_model``."""
        uri = folder_uri(spark, folder)
        metadata = map_arrays(uri, "model")
        order, num_shards, num_tokens, num_vocabulary_shards, vocabulary_size = (
            metadata["sizes"].tolist()
        )
        frequent_contexts = FrequentContexts(
            metadata["keys"], metadata["parents"], metadata["counts"]
        )
        vocabulary = Vocabulary(uri, num_vocabulary_shards, vocabulary_size)
        return cls(
            vocabulary,
            order,
            num_shards,
            num_tokens,
            frequent_contexts,
            metadata["probabilities"],
            metadata["backoffs"],
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

        ``score`` is the text's log10 probability under the full model; ``base_score`` uses unigrams only. A null or
        empty text consists of just the end token. Rows are never joined on id, so null and duplicate ids are scored
        independently. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
        """
        spark = documents.sparkSession
        with temporary_folder(spark, "word-blocks") as folder:
            hashed = materialize_blocks(
                split_into_blocks(documents),
                folder,
                _create_shuffle_cleanup_session(spark),
            )
            num_salts = max(
                1, count_tokens(hashed) // max(self.train_tokens, TOKENS_PER_SHARD)
            )
            blocks = materialize_blocks(
                self.vocabulary.encode(hashed, num_salts),
                create_scratch_dir(spark, "token-blocks"),
                spark,
            )
        responses = look_up_by_shard(
            map_blocks(blocks, self._ask, MESSAGE_SCHEMA),
            num_salts,
            self.order,
            self._open,
        )
        return map_blocks_with_responses(
            blocks, responses, self._interpolate, _SCORES_SCHEMA
        )

    def _ask(self, block: Block) -> pa.RecordBatch:
        shard_ids, windows, _ = self.crown.route(block, self.order, self.shards)
        return encode_messages(block.number, shard_ids, windows)

    def _open(self, shard_id: int) -> Lookup:
        return Trie(
            map_arrays(self.vocabulary.folder, f"trie-{shard_id}"), self.order
        ).look_up

    def _interpolate(self, block: Block, codes: Columns) -> pa.RecordBatch:
        window_indices, context_path = self.crown.trace(block, self.order, self.shards)
        codes = [column.astype(np.uint8).take(window_indices) for column in codes]
        backoffs, probabilities = codes[::2], codes[1::2]
        for depth, (rows, context_indices) in enumerate(context_path):
            backoffs[depth][rows] = self.crown_backoffs[context_indices]
            if depth:
                probabilities[depth - 1][rows] = self.crown_probabilities[
                    context_indices
                ]

        starts = lengths_to_offsets(block.sizes)[:-1]
        counts = block.counts.take(block.tokens)
        unigram_probs = token_probs = (counts + UNIGRAM_PRIOR) / (
            self.train_tokens + UNIGRAM_PRIOR * (self.vocabulary.size + 1)
        )
        token_positions = np.arange(len(window_indices)) - np.repeat(
            starts, block.sizes
        )
        for lag, (backoff, probability) in enumerate(zip(backoffs, probabilities)):
            discounted, weight = (
                CODEBOOK.take(np.roll(column, lag)) for column in (probability, backoff)
            )
            token_probs = np.where(
                token_positions >= lag,
                np.minimum(discounted + weight * token_probs, 1),
                token_probs,
            )

        num_known = np.add.reduceat(counts > 0, starts, dtype=np.int64)
        base_score, score = (
            np.add.reduceat(np.log10(probs), starts)
            for probs in (unigram_probs, token_probs)
        )
        columns = [block.doc_ids, block.sizes, num_known, base_score, score]
        return pa.record_batch(
            columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"]
        )


def fit_ngram_model(
    documents: DataFrame,
    folder: str | None = None,
    order: int = 3,
    discount: float = 0.9,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> NgramModel:
    """Fit a model on the n-grams of all rows, including duplicates, and save it to a new shared ``folder``.

    If no folder is given, the model is kept for the lifetime of the application. A model fitted on empty input
    contains only the unknown word and scores every text as 0. Words are identified by 63-bit hashes.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "order must be at least 2, and discount must lie between 0 and 1"
        )
    spark = documents.sparkSession
    folder = folder or f"{create_scratch_dir(spark, 'ngram-model')}/model"
    require_paths_absent(spark, folder)
    uri = folder_uri(spark, folder)
    cleanup_session = _create_shuffle_cleanup_session(spark)
    with temporary_folder(spark, "token-blocks") as encoded_folder:
        with temporary_folder(spark, "word-blocks") as hashed_folder:
            hashed = materialize_blocks(
                split_into_blocks(documents), hashed_folder, cleanup_session
            )
            num_tokens = count_tokens(hashed)
            num_shards = max(
                -(-num_tokens // tokens_per_shard),
                spark.sparkContext.defaultParallelism,
            )
            vocabulary = fit_vocabulary(
                hashed, uri, -(-num_shards // _TRIE_SHARDS_PER_VOCABULARY_SHARD)
            )
            blocks = materialize_blocks(
                vocabulary.encode(hashed), encoded_folder, cleanup_session
            )
        frequent_contexts = find_frequent_contexts(
            blocks, order, max(tokens_per_shard / 4, num_tokens * MIN_FREQUENT_SHARE)
        )
        successor_counts = _build_shards(
            blocks, uri, order, num_shards, discount, frequent_contexts
        )

    children, parents = frequent_contexts.find(frequent_contexts.parents)
    successor_counts += np.bincount(parents, minlength=len(successor_counts))
    probabilities = np.ones(len(successor_counts))
    probabilities[children] = (
        frequent_contexts.counts[children] - discount
    ) / frequent_contexts.counts[parents]
    metadata = {
        "sizes": np.array(
            [order, num_shards, num_tokens, vocabulary.shards, vocabulary.size]
        ),
        "probabilities": quantise(probabilities),
        "backoffs": quantise(discount * successor_counts / frequent_contexts.counts),
    }
    write_arrays(uri, "model", metadata | vars(frequent_contexts))
    return NgramModel.load(spark, folder)


def _build_shards(
    blocks: DataFrame,
    uri: str,
    order: int,
    num_shards: int,
    discount: float,
    frequent_contexts: FrequentContexts,
) -> np.ndarray:
    """Write the trie shards and return each frequent context's count of successors not in ``frequent_contexts``."""

    def emit_counts(block: Block) -> pa.RecordBatch:
        shard_ids, windows, counts = frequent_contexts.route(block, order, num_shards)
        return encode_messages(block.number, shard_ids, windows, [counts])

    def write_shard(shard_id: int, columns: np.ndarray) -> pa.RecordBatch:
        arrays, successor_counts = _build_trie_levels(
            columns[:-1], columns[-1], discount, frequent_contexts
        )
        write_arrays(uri, f"trie-{shard_id}", arrays)
        context_indices = np.flatnonzero(successor_counts)
        return pa.record_batch(
            [context_indices, successor_counts[context_indices]],
            ["place", "successors"],
        )

    partial_counts = sum_by_shard(
        map_blocks(blocks, emit_counts, MESSAGE_SCHEMA),
        num_shards,
        order,
        write_shard,
        "place long, successors long",
    )
    totals = (
        partial_counts.groupBy("place")
        .agg(F.sum("successors").alias("successors"))
        .toArrow()
    )
    successor_counts = np.zeros(len(frequent_contexts.keys), np.int64)
    successor_counts[totals["place"].to_numpy()] = totals["successors"].to_numpy()
    return successor_counts


def _build_trie_levels(
    windows: Columns,
    counts: np.ndarray,
    discount: float,
    frequent_contexts: FrequentContexts,
) -> tuple[dict, np.ndarray]:
    """Build a shard's trie arrays from its sorted windows, plus its partial successor counts for ``_build_shards``."""
    is_new = list(accumulate(map(changes, windows), np.logical_or))
    starts_by_depth = [np.flatnonzero(mask) for mask in is_new]
    arrays = {}
    partial_successor_counts = np.zeros(len(frequent_contexts.keys), np.int64)
    empty = np.zeros(0)
    keys = np.zeros(1, np.uint64)
    totals = np.ones(1)
    successor_counts = np.array([len(starts_by_depth[0])])
    for depth, starts in enumerate(starts_by_depth, start=1):
        words = windows[depth - 1][starts]
        context_totals = np.repeat(totals, successor_counts)
        totals = np.add.reduceat(counts, starts)
        backoffs = empty
        child_counts = empty
        if depth < len(windows):
            keys = extend(np.repeat(keys, successor_counts), words)
            child_counts = np.add.reduceat(is_new[depth], starts, dtype=np.int64)
            nodes, context_indices = frequent_contexts.find(keys)
            totals[nodes] = frequent_contexts.counts[context_indices]
            backoffs = discount * child_counts / totals
            # A successor that is itself a frequent context appears in many shards and must be counted only once.
            partial_successor_counts[context_indices] += child_counts[nodes]
            np.subtract.at(
                partial_successor_counts,
                frequent_contexts.find(frequent_contexts.parents[context_indices])[1],
                1,
            )
        probabilities = (totals - discount) / context_totals if depth > 1 else empty
        arrays |= encode_level(depth, successor_counts, words, probabilities, backoffs)
        successor_counts = child_counts
    return arrays, partial_successor_counts


def _create_shuffle_cleanup_session(spark: SparkSession) -> SparkSession:
    """Create a session that deletes shuffle files after each query instead of waiting for garbage collection."""
    return clone_session(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )
