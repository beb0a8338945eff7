"""Pack whole documents into fixed-length token sequences, minimising padding on a best-effort basis."""

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from tallyframe.llm.corpus import select_id_and_text
from tallyframe.llm.packing.bin_completion import consolidate_free_space, pack_bins
from tallyframe.llm.texts import pieces
from tallyframe.llm.tokenizing import BYTES_PER_CALL, BulkEncoder, load_tokenizer
from tallyframe.sources.folders import stored

SEQUENCE_TOKENS = 2048

# Each group is a random sample of the pieces, so it follows the size distribution of the corpus.
PIECES_PER_GROUP = 8192
SEARCH_STEPS_PER_PIECE = 40

# Packing a group in isolation leaves about half a sequence empty. Its emptiest sequences, holding at most this
# fraction of its pieces, are therefore deferred to the next pass and repacked with those of other groups.
_REPACK_FRACTION = 1 / 16

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENT_SCHEMA = (
    f"{_PIECES_SCHEMA}, serial long, sequence_id long, offset long, loose boolean"
)


def pack_documents(
    documents: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    vocabulary_path: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``sequence_tokens`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text is one token. Only
    documents longer than a sequence are split: the first piece takes the remainder and the rest are full length.
    Duplicate rows and null ids are all packed, and pieces of equal length are placed in id order. Other columns are
    ignored, and an empty input returns no rows.

    The output columns are ``doc_id``, ``piece``, ``start`` (within the document), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (within the sequence), plus ``token_ids`` if ``with_ids`` is set.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence must hold at least one token")
    pieces_df = _tokenize_and_split(
        documents, sequence_tokens, end_id, vocabulary_path, with_ids
    )
    pieces_df = stored(
        pieces_df.withColumn("serial", F.monotonically_increasing_id()), "pieces"
    )
    packed_df = _assign_sequences(pieces_df.drop("token_ids"), sequence_tokens)
    if with_ids:
        packed_df = packed_df.join(pieces_df.select("serial", "token_ids"), "serial")
    return packed_df.drop("serial")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``token_ids``, ``doc_ids`` and ``offsets``.

    The input must include ``token_ids``. No sequence has more pieces than tokens, which bounds the ``collect_list``.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        F.flatten(sorted_pieces["token_ids"]).alias("token_ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _tokenize_and_split(
    documents: DataFrame,
    capacity: int,
    end_id: int,
    vocabulary_path: str | None,
    with_ids: bool,
) -> DataFrame:
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        load_tokenizer(vocabulary_path)
    )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BulkEncoder(tokenizer.value)
        for batch in pieces(batches, BYTES_PER_CALL):
            ids, token_counts = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(token_counts), end_id).astype(
                "<u4", copy=False
            )
            piece_counts = token_counts // capacity + 1
            rows = segment_ids(piece_counts)
            piece_indices = concat_ranges(np.zeros_like(token_counts), piece_counts)
            lengths = np.where(
                piece_indices == 0, token_counts[rows] % capacity + 1, capacity
            )
            offsets = lengths_to_offsets(lengths)
            _, inverse, doc_id_counts = np.unique(
                batch["doc_id"].fill_null(0), return_inverse=True, return_counts=True
            )
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": offsets[:-1] - lengths_to_offsets(token_counts + 1)[rows],
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(ids[start:end])
                    for start, end in zip(offsets[:-1], offsets[1:])
                ],
                "repeated": (doc_id_counts[inverse] > 1)[rows],
            }
            yield pa.record_batch(
                columns
                | (
                    {"token_ids": to_list_array(ids.view("<i4"), lengths)}
                    if with_ids
                    else {}
                )
            )
        # The Python worker outlives the task, and Arrow's allocator would otherwise retain the encoder's memory.
        del encoder
        pa.default_memory_pool().release_unused()

    schema = f"{_PIECES_SCHEMA}, repeated boolean" + (
        ", token_ids array<int>" if with_ids else ""
    )
    return select_id_and_text(documents).mapInArrow(encode_and_split, schema)


def _assign_sequences(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Start with one sequence per piece and repack in shrinking passes until the pending pieces fit in one group."""
    # Hash the content so grouping is deterministic. Salt rows with duplicate ids, which would all land in one group.
    group_hash = F.xxhash64(
        "doc_id", "piece", "ids_crc32", F.when(F.col("repeated"), F.col("serial"))
    )
    pending_df = pieces_df.withColumn("sequence_id", F.col("serial"))
    finished_dfs = []
    first_group = 0
    while True:
        num_groups = max(1, round(pending_df.count() / PIECES_PER_GROUP))
        keyed_df = pending_df.withColumn(
            "group", first_group + F.pmod(group_hash, F.lit(num_groups))
        ).drop("repeated", "offset", "loose")
        packed_df = keyed_df.groupBy("group").applyInArrow(
            lambda rows: _repack(rows, capacity), _PLACEMENT_SCHEMA
        )
        if num_groups == 1:
            return reduce(DataFrame.union, finished_dfs, packed_df).drop("loose")
        packed_df = stored(packed_df, "placed-pieces")
        finished_dfs.append(packed_df.filter(~F.col("loose")))
        pending_df = packed_df.filter(F.col("loose"))
        group_hash = F.xxhash64("sequence_id")
        first_group = first_group + num_groups


def _repack(rows: pa.Table, capacity: int) -> pa.Table:
    """Repack the pieces of one group of whole sequences, without increasing the number of sequences."""
    rows = rows.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece", "ids_crc32")]
    )
    old_bins = rows.group_by("sequence_id", use_threads=False).aggregate(
        [("length", "list")]
    )["length_list"]
    max_steps = SEARCH_STEPS_PER_PIECE * max(len(rows), 1000)
    new_bins = pack_bins(rows["length"].to_pylist(), capacity, max_steps)
    bins = consolidate_free_space(
        new_bins if len(new_bins) <= len(old_bins) else old_bins.to_pylist(),
        capacity,
        max_steps,
    )

    sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    counts = np.array([len(bin_items) for bin_items in bins])
    bin_ids = segment_ids(counts)
    token_offsets = lengths_to_offsets(sizes)
    bin_offsets = lengths_to_offsets(counts)
    # Break ties in favour of sequences with many small pieces, which are best for filling gaps in other sequences.
    emptiest = np.lexsort((-counts, np.diff(token_offsets[bin_offsets])))
    placement_columns = {
        "sequence_id": (rows["group"][0].as_py() << 32) + bin_ids,
        "offset": token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]],
        "loose": np.isin(
            bin_ids,
            emptiest[np.cumsum(counts[emptiest]) <= _REPACK_FRACTION * len(rows)],
        ),
    }
    packed = rows.drop_columns(["group", "sequence_id"])
    size_order = np.argsort(sizes, kind="stable")
    for name, values in placement_columns.items():
        packed = packed.append_column(name, [values[size_order]])
    return packed
