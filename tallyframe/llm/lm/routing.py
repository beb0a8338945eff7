"""Skew-aware partitioning of n-grams across trie shards.

All n-grams under a context go to the same shard unless that context is frequent. The successors of a frequent
context are hash-partitioned individually, recursively, so no word or phrase can overload a shard. The frequent
contexts form the top of the trie and are replicated to every task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import KeySet, mix
from tallyframe.llm.lm.blocks import Block, map_blocks
from tallyframe.llm.lm.messages import Columns, rank_rows, argsort_rows

# A frequent context must also be a prefix of more than this fraction of all windows. This caps the number of
# frequent contexts at 100,000 per level, regardless of corpus size.
MIN_FREQUENT_SHARE = 1e-5

ContextPath = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class FrequentContexts:
    """Frequent contexts sorted by ``keys``, with their parent keys and total counts across all shards."""

    keys: np.ndarray
    parents: np.ndarray
    counts: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``keys`` that match a frequent context, and their indices in ``self.keys``."""
        return KeySet(self.keys).find(keys)

    def descend(self, words: np.ndarray, windows: Columns) -> ContextPath:
        """For each context length, return (window indices, context indices) for windows with a frequent prefix.

        Windows hold indices into ``words``, so each word is looked up once, however many windows start with it.
        """
        word_indices, context_indices = self.find(extend(np.uint64(0), words))
        is_frequent = np.zeros(len(words), bool)
        word_to_context = np.zeros(len(words), np.int64)
        is_frequent[word_indices], word_to_context[word_indices] = True, context_indices
        rows = np.flatnonzero(is_frequent.take(windows[0]))
        context_path = [(rows, word_to_context.take(windows[0].take(rows)))]
        for column in windows[1:-1]:
            rows, context_indices = context_path[-1]
            matches, context_indices = self.find(
                extend(self.keys.take(context_indices), words.take(column.take(rows)))
            )
            context_path.append((rows.take(matches), context_indices))
        return context_path

    def route(
        self, block: Block, order: int, shards: int
    ) -> tuple[np.ndarray, Columns, np.ndarray]:
        """Return the shard ids, word ids and counts of a block's distinct windows, sorted by shard and window."""
        windows = block.windows(order)
        shard_ids = self._addresses(
            block.words, windows, self.descend(block.words, windows), shards
        )
        sort_order, is_new = argsort_rows([shard_ids, *windows])
        starts = np.flatnonzero(is_new)
        first_indices = sort_order.take(starts)
        word_ids = [block.words.take(column.take(first_indices)) for column in windows]
        return (
            shard_ids.take(first_indices),
            word_ids,
            np.diff(starts, append=len(is_new)),
        )

    def trace(
        self, block: Block, order: int, shards: int
    ) -> tuple[np.ndarray, ContextPath]:
        """Return the index of each token's window in the output of ``route``, and the matches from ``descend``."""
        windows = block.windows(order)
        context_path = self.descend(block.words, windows)
        return (
            rank_rows(
                [self._addresses(block.words, windows, context_path, shards), *windows]
            )[1],
            context_path,
        )

    def _addresses(
        self,
        words: np.ndarray,
        windows: Columns,
        context_path: ContextPath,
        shards: int,
    ) -> np.ndarray:
        def assign_shards(keys: np.ndarray) -> np.ndarray:
            return ((keys >> 32) * np.uint64(shards) >> 32).view(np.int64)

        shard_ids = assign_shards(extend(np.uint64(0), words)).take(windows[0])
        for next_tokens, (rows, context_indices) in zip(windows[1:], context_path):
            shard_ids[rows] = assign_shards(
                extend(
                    self.keys.take(context_indices), words.take(next_tokens.take(rows))
                )
            )
        return shard_ids


def extend(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash the n-grams formed by appending ``words`` to the contexts with these ``keys``. The empty context is 0."""
    return mix(keys + words.view(np.uint64))


def find_frequent_contexts(
    blocks: DataFrame, order: int, min_count: float
) -> FrequentContexts:
    """Find the contexts that are a prefix of more than ``min_count`` windows.

    A context is only a candidate if each of its words occurs more than ``min_count`` times.
    """

    def count_candidates(block: Block) -> pa.RecordBatch:
        is_frequent = block.counts > min_count
        rows = np.arange(len(block.tokens))
        keys = np.zeros(len(block.tokens), np.uint64)
        candidates = []
        for column in block.windows(order - 1):
            is_candidate = is_frequent[column[rows]]
            rows = rows[is_candidate]
            parents = keys[is_candidate]
            keys = extend(parents, block.words[column[rows]])
            sort_order, is_new = argsort_rows([keys])
            first_indices = sort_order[is_new]
            counts = np.diff(np.flatnonzero(is_new), append=len(keys))
            candidates.append(
                [
                    keys[first_indices].view(np.int64),
                    parents[first_indices].view(np.int64),
                    counts,
                ]
            )
        return pa.record_batch(list(np.hstack(candidates)), ["key", "parent", "count"])

    grouped = map_blocks(
        blocks, count_candidates, "key long, parent long, count long"
    ).groupBy("key", "parent")
    frequent = (
        grouped.agg(F.sum("count").alias("count"))
        .filter(F.col("count") > min_count)
        .toArrow()
    )
    keys, parents, counts = (column.to_numpy() for column in frequent.columns)
    sort_order = np.argsort(keys.view(np.uint64))
    return FrequentContexts(
        keys[sort_order].view(np.uint64),
        parents[sort_order].view(np.uint64),
        counts[sort_order],
    )
