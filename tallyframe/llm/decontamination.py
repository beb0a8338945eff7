"""Detect and remove documents that contain exact or approximate matches of benchmark passages.

Tasks index the benchmark in bounded-size blocks and write the indexes to the shared directory. Each block requires
one scan of the corpus, which is never shuffled.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.arrays import to_list_array, changes, lengths_to_offsets
from tallyframe.llm.lm.files import folder_uri, map_arrays, write_arrays
from tallyframe.llm.qgram_filter import MatchRule, PassageIndex
from tallyframe.llm.texts import map_text_batches, sanitize_text
from tallyframe.sources.folders import create_scratch_dir, stored

# Soft limit: a block ends with the item that crosses this size. Its index uses about 40 bytes per character.
BLOCK_CHARS = 2_000_000

# Running totals of item sizes are computed per bucket to avoid a single-partition window.
_NUM_BUCKETS = 256

_LEAKS_TYPE = "array<struct<item_id long, edits long, coverage double>>"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id`` and ``leaks``, the benchmark items with a passage in the document, for every row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each leak contains the ``item_id``, the edit distance of
    its closest passage (``edits``), and the fraction of the item's passages that match (``coverage``). Leaks are
    sorted by item ID. Null and empty texts on either side never match. Duplicate documents and null IDs each produce
    a row, while benchmark items are deduplicated. Long texts are not truncated, other columns are ignored, and an
    empty benchmark produces no leaks.
    """
    leaks_df = _for_each_block(
        documents.select("doc_id", "text", F.array().cast(_LEAKS_TYPE).alias("leaks")),
        _build_block_indexes(benchmark, rule, block_chars),
        lambda table, leaks: table.withColumn("leaks", F.concat("leaks", leaks)),
    )
    return leaks_df.select("doc_id", F.sort_array("leaks").alias("leaks"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the documents for which ``find_leaks`` reports no leaks, preserving all columns."""
    blocks = _build_block_indexes(benchmark, rule, block_chars)
    return _for_each_block(
        documents, blocks, lambda table, leaks: table.filter(F.size(leaks) == 0)
    )


def _for_each_block(
    table: DataFrame,
    blocks: list[tuple[str, str]],
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Apply ``transform`` per block, materializing between blocks so a task holds only one index at a time."""
    for i, (folder, name) in enumerate(blocks):
        table = transform(
            stored(table, "decontamination") if i else table,
            _search_block(folder, name),
        )
    return table


def _build_block_indexes(
    benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> list[tuple[str, str]]:
    """Build the block indexes in parallel and return the folder and name of each."""
    spark = benchmark.sparkSession
    folder = folder_uri(spark, create_scratch_dir(spark, "passage-indexes"))

    def write_block_index(block: pa.Table) -> pa.Table:
        name = f"block-{block['block'][0].as_py()}"
        index = PassageIndex(block["text"].combine_chunks(), rule)
        # cloudpickle serializes the index with its code, so executors don't need the package installed.
        pickled = cloudpickle.dumps((block["item_id"].combine_chunks(), index))
        write_arrays(folder, name, {"pickled": np.frombuffer(pickled, np.uint8)})
        return pa.table({"name": [name]})

    names = (
        _assign_blocks(benchmark, rule, block_chars)
        .groupBy("block")
        .applyInArrow(write_block_index, "name string")
    )
    return sorted((folder, name) for (name,) in names.collect())


def _assign_blocks(
    benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    """Deduplicate the benchmark items and assign each a ``block`` number."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text()
    ).distinct()
    items = items.withColumn(
        "bucket", F.pmod(F.hash("item_id", "text"), F.lit(_NUM_BUCKETS))
    )
    size = F.length("text").cast("bigint") + rule.min_chars
    bucket_sizes = dict(items.groupBy("bucket").agg(F.sum(size)).collect())
    starts = F.lit(
        lengths_to_offsets(
            np.array([bucket_sizes.get(bucket, 0) for bucket in range(_NUM_BUCKETS)])
        )
    )
    offset = (
        F.get(starts, "bucket")
        + F.sum(size).over(Window.partitionBy("bucket").orderBy("item_id", "text"))
        - size
    )
    return items.select("item_id", "text", F.floor(offset / block_chars).alias("block"))


def _search_block(folder: str, name: str) -> Column:
    index_cache = []

    def search_batch(texts: pa.Array) -> pa.Array:
        if not index_cache:
            index_cache.extend(cloudpickle.loads(map_arrays(folder, name)["pickled"]))
        item_ids, index = index_cache
        matches = index.search(texts)
        items = index.items_of(matches.passages)
        group_starts = np.flatnonzero(changes(matches.texts) | changes(items))
        edits = np.minimum.reduceat(matches.edits, group_starts)
        coverage = (
            np.diff(group_starts, append=len(items))
            / index.passage_counts[items[group_starts]]
        )
        fields = [
            item_ids.take(items[group_starts]),
            pa.array(edits),
            pa.array(coverage),
        ]
        leaks = pa.StructArray.from_arrays(fields, ["item_id", "edits", "coverage"])
        return to_list_array(
            leaks, np.bincount(matches.texts[group_starts], minlength=len(texts))
        )

    return map_text_batches(search_batch, _LEAKS_TYPE)
