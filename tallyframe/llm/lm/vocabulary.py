"""A hash-sharded vocabulary with the id and exact count of every training word. Its size is not capped."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.lm.blocks import (
    BLOCK_SCHEMA,
    Block,
    map_blocks,
    map_blocks_with_responses,
)
from tallyframe.llm.lm.files import map_arrays, write_arrays
from tallyframe.llm.lm.messages import (
    MESSAGE_SCHEMA,
    Columns,
    Lookup,
    look_up_by_shard,
    pack,
    rank_rows,
    encode_messages,
    sum_by_shard,
)

UNKNOWN_ID = 0


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of ``size`` distinct tokens, including end-of-text, stored as ``shards`` files in ``folder``."""

    folder: str
    shards: int
    size: int

    def encode(self, blocks: DataFrame, tasks_per_shard: int = 1) -> DataFrame:
        """Map each block's dictionary to ids and training counts. Unknown words share one entry with count 0."""

        def build_requests(block: Block) -> pa.RecordBatch:
            return encode_messages(
                block.number, _hashes_to_shards(block.words, self.shards), [block.words]
            )

        def encode_block(block: Block, results: Columns) -> pa.RecordBatch:
            first_indices, inverse = rank_rows(results[:1])
            ids, counts = (column.take(first_indices) for column in results)
            return block._replace(
                tokens=inverse.take(block.tokens), words=ids, counts=counts
            ).to_row()

        responses = look_up_by_shard(
            map_blocks(blocks, build_requests, MESSAGE_SCHEMA),
            tasks_per_shard,
            1,
            self._open,
        )
        # The responses replace the hashes, which are over a third of a block, so drop the hashes before the shuffle.
        [empty_words] = pack(np.zeros((2, 0), np.int64))
        return map_blocks_with_responses(
            blocks.withColumn("words", F.lit(empty_words)),
            responses,
            encode_block,
            BLOCK_SCHEMA,
        )

    def _open(self, shard: int) -> Lookup:
        arrays = map_arrays(self.folder, f"vocabulary-{shard}")

        def look_up(keys: Columns) -> Columns:
            indices = np.searchsorted(arrays["hashes"], keys[0])
            indices[arrays["hashes"][indices] != keys[0]] = -1
            return arrays["ids"][indices], arrays["counts"][indices]

        return look_up


def fit_vocabulary(blocks: DataFrame, folder: str, num_shards: int) -> Vocabulary:
    """Count the words in all blocks. Ids are interleaved across shards and assigned by descending frequency in each."""

    def emit_counts(block: Block) -> pa.RecordBatch:
        return encode_messages(
            block.number,
            _hashes_to_shards(block.words, num_shards),
            [block.words],
            [block.counts],
        )

    def write_shard(shard: int, rows: np.ndarray) -> pa.RecordBatch:
        hashes, counts = rows
        ids = np.empty_like(counts)
        ids[np.argsort(-counts, kind="stable")] = (
            UNKNOWN_ID + 1 + shard + num_shards * np.arange(len(counts))
        )
        # A trailing sentinel keeps binary searches in bounds and serves as the entry for unknown words.
        columns = {
            "hashes": (hashes, 2**63 - 1),
            "ids": (ids, UNKNOWN_ID),
            "counts": (counts, 0),
        }
        write_arrays(
            folder,
            f"vocabulary-{shard}",
            {name: np.append(*parts) for name, parts in columns.items()},
        )
        return pa.record_batch({"words": [len(counts)]})

    sizes = sum_by_shard(
        map_blocks(blocks, emit_counts, MESSAGE_SCHEMA),
        num_shards,
        1,
        write_shard,
        "words long",
    )
    return Vocabulary(folder, num_shards, sizes.agg(F.sum("words")).first()[0])


def _hashes_to_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so a dictionary sorted by hash is also sorted by shard."""
    return (hashes >> 32) * num_shards >> 31
