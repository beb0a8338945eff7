"""A corpus as blocks of tokens: one row for some megabytes of whole documents, with a dictionary of its own."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.arrays import to_list_array, list_lengths
from tallyframe.llm.corpus import select_id_and_text
from tallyframe.llm.lm.messages import Columns, pack, unpack
from tallyframe.llm.texts import pieces, split_words

BLOCK_BYTES = 6 << 20
BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, sizes array<long>, tokens binary, words binary"
)

# Parquet readers and writers buffer many rows at once, and these rows are large.
_BLOCKS_PER_FILE = 8

# No word holds a space, so this stands for the end of a text. It also serves as the context of the first word.
_END_TOKEN = b" "


class Block(NamedTuple):
    """``tokens`` are places in the dictionary, and each document's ``size`` includes the end token after its words.

    The dictionary is sorted by ``words``: 63-bit hashes with their ``counts`` in this block or, once a vocabulary
    has encoded the block, word ids with their counts in training.
    """

    number: int
    doc_ids: pa.Array
    sizes: np.ndarray
    tokens: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_row(cls, rows: pa.RecordBatch | pa.Table, row: int = 0) -> "Block":
        """The block that ``to_row`` stored."""
        [tokens], (gaps, counts) = (
            unpack([rows[name][row].as_py()])[0] for name in ("tokens", "words")
        )
        sizes = rows["sizes"][row].values.to_numpy()
        return cls(
            rows["block"][row].as_py(),
            rows["doc_ids"][row].values,
            sizes,
            tokens,
            np.cumsum(gaps),
            counts,
        )

    def to_row(self) -> pa.RecordBatch:
        """One row of ``BLOCKS``."""
        return pa.record_batch(
            {
                "block": [self.number],
                "doc_ids": to_list_array(self.doc_ids),
                "sizes": to_list_array(self.sizes),
                "tokens": pack([self.tokens]),
                "words": pack([np.diff(self.words, prepend=0), self.counts]),
            }
        )

    def windows(self, length: int) -> list[np.ndarray]:
        """For each token, the one before it, itself and those after it. Past its text, the end token repeats."""
        columns = [np.roll(self.tokens, 1), self.tokens]
        end = self.tokens[-1]
        while len(columns) < length:
            columns.append(
                np.where(
                    columns[-1] == end, end, np.roll(self.tokens, 1 - len(columns))
                )
            )
        return columns[:length]


def split_into_blocks(documents: DataFrame) -> DataFrame:
    """Blocks of hashed words. Their numbers hold only once they have been written."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, BLOCK_BYTES):
            words = split_words(piece["text"])
            sizes = list_lengths(words)
            coded = pc.dictionary_encode(words.flatten())
            spellings = [
                *coded.dictionary.cast(pa.large_binary()).to_numpy(
                    zero_copy_only=False
                ),
                _END_TOKEN,
            ]
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
            )
            hashes, places = np.unique(
                (hashes >> 1).view(np.int64), return_inverse=True
            )
            tokens = np.insert(
                places.take(coded.indices.to_numpy()), np.cumsum(sizes), places[-1]
            )
            yield Block(
                0, piece["doc_id"], sizes + 1, tokens, hashes, np.bincount(tokens)
            ).to_row()

    return (
        select_id_and_text(documents)
        .mapInArrow(split, BLOCK_SCHEMA)
        .withColumn("block", F.monotonically_increasing_id())
    )


def materialize_blocks(
    blocks: DataFrame, folder: str, reader: SparkSession
) -> DataFrame:
    """The blocks, stored inside ``folder`` and read back by ``reader``."""
    blocks.write.options(maxRecordsPerFile=_BLOCKS_PER_FILE).parquet(f"{folder}/blocks")
    return reader.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")


def count_tokens(blocks: DataFrame) -> int:
    """The tokens in all blocks."""
    return (
        blocks.select(F.explode("sizes").alias("size")).agg(F.sum("size")).first()[0]
        or 0
    )


def map_blocks(
    blocks: DataFrame, routine: Callable[[Block], pa.RecordBatch], schema: str
) -> DataFrame:
    """The rows that ``routine`` makes of each block."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            routine(Block.from_row(batch, row))
            for batch in batches
            for row in range(len(batch))
        )

    return blocks.mapInArrow(apply, schema)


def map_blocks_with_responses(
    blocks: DataFrame,
    replies: DataFrame,
    routine: Callable[[Block, Columns], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """The rows that ``routine`` makes of each block and the answers to its questions, in the order it asked them."""

    def apply(block: pa.Table, own_replies: pa.Table) -> pa.Table:
        answers, _ = unpack(own_replies.sort_by("sender")["payload"].to_pylist())
        return pa.table(routine(Block.from_row(block), answers))

    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("address"))
        .applyInArrow(apply, schema)
    )
