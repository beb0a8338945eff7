"""SimHash near-duplicate detection that finds every link within the maximum Hamming distance.

Fingerprints are deduplicated first, then partitioned into tiles so that every close pair shares a tile.
Each tile is searched with bit-sliced comparisons and emits a spanning forest of its links instead of all pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import (
    to_list_array,
    changes,
    list_lengths,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from tallyframe.llm.bit_slices import find_close_pairs
from tallyframe.llm.components import connected_components, union_sets
from tallyframe.llm.corpus import filter_by_decisions
from tallyframe.llm.hamming_tiles import TILE_ROWS, assign_tiles
from tallyframe.llm.texts import map_text_batches, split_words
from tallyframe.operators.joins import lookup_join
from tallyframe.sources.folders import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint``, as a bigint, for each row.

    Shingles are n-grams of lowercased words joined by spaces, including duplicates; a shorter text is one shingle.
    A bit is set if it is set in the XXH64 hash of more than half the shingles, so ties and texts without words give 0.
    """
    return documents.select(
        F.col("doc_id").cast("bigint"),
        _fingerprint_column(shingle_words).alias("fingerprint"),
    )


def link_fingerprints(
    simhashes: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Rows with a null id are linked like
    any other row, but are ignored when choosing the component id.
    """
    return _assign_components(simhashes, max_distance, tile_rows).select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Fingerprint the documents and link them; see ``fingerprints`` and ``link_fingerprints``.

    Null and empty texts have fingerprint 0, and long texts are not truncated. Duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    return link_fingerprints(fingerprints(documents, shingle_words), max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Break ties by smallest fingerprint.

    A row with a null id is kept only if every id in its component is null.
    """
    components = _assign_components(
        fingerprints(documents, shingle_words), max_distance, TILE_ROWS
    )
    is_representative = F.col("leads") & F.col("doc_id").eqNullSafe(
        F.col("component_id")
    )
    decisions = components.select(
        "doc_id", F.col("fingerprint").alias("content"), is_representative.alias("kept")
    )
    return filter_by_decisions(documents, decisions, _fingerprint_column(shingle_words))


def _assign_components(
    simhashes: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Add ``component_id`` and ``leads``, which flags the representative fingerprint that the id was taken from."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31")
    simhashes = stored(simhashes.select("doc_id", "fingerprint"), "fingerprints")
    groups = simhashes.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("fact_rows")
    )
    groups = stored(groups, "fingerprint-classes")
    tiles = assign_tiles(groups.select("fingerprint"), max_distance, tile_rows)
    members = connected_components(_find_spanning_links(tiles, max_distance)).toDF(
        "fingerprint", "root"
    )
    members = members.union(members.select("root", "root").distinct()).join(
        groups, "fingerprint"
    )
    members = stored(members, "linked-fingerprints")

    sort_key = F.struct(
        F.isnull("first_id").alias("unnamed"), "first_id", "fingerprint"
    )
    representatives = members.groupBy("root").agg(F.min(sort_key).alias("leader"))
    with_representative = lookup_join(members, representatives, ["root"]).select(
        "fingerprint", "leader"
    )
    representative = F.coalesce("leader", sort_key)
    components = groups.join(with_representative, "fingerprint", "left").select(
        "fingerprint",
        representative["first_id"].alias("component_id"),
        (representative["fingerprint"] == F.col("fingerprint")).alias("leads"),
    )
    return lookup_join(simhashes, components, ["fingerprint"], key_sizes=groups)


def _fingerprint_column(shingle_words: int) -> Column:
    return map_text_batches(
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)), "long"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(texts)
    word_counts = list_lengths(words)
    words = words.flatten()
    joined_words = (
        pc.binary_join(to_list_array(words), " ").cast(pa.binary())[0].as_py()
    )
    word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_ids = segment_ids(shingle_counts)
    shingle_starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    widths = np.minimum(word_counts, shingle_words)

    bit_counts = np.zeros((len(texts), 8, 8))
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(shingle_starts), _SHINGLE_BATCH_SIZE):
        starts = shingle_starts[i : i + _SHINGLE_BATCH_SIZE]
        batch_text_ids = text_ids[i : i + _SHINGLE_BATCH_SIZE]
        spans = zip(
            word_offsets[starts].tolist(),
            (word_offsets[starts + widths[batch_text_ids]] - 1).tolist(),
        )
        hashes = np.array(
            [digest(joined_words[begin:end], SEED) for begin, end in spans], "<u8"
        )
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histograms = np.bincount(
                256 * batch_text_ids + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_index] += histograms.reshape(-1, 256) @ _BYTE_TO_BITS
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _find_spanning_links(tiles: DataFrame, radius: int) -> DataFrame:
    """Return links with the same connectivity as all close pairs in the tiles, using fewer links than tile rows."""

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_ids, simhashes in _rebatch_by_tile(batches):
            bounds = np.append(np.flatnonzero(changes(tile_ids)), len(tile_ids))
            values, nodes = np.unique(simhashes, return_inverse=True)
            roots = np.arange(len(values))
            for src, dst in find_close_pairs(
                simhashes.view(np.uint64),
                np.repeat(bounds[1:], np.diff(bounds)),
                radius,
            ):
                roots = union_sets(roots, nodes[src], nodes[dst])
            is_non_root = values != values[roots]
            yield pa.record_batch(
                [values[is_non_root], values[roots[is_non_root]]], ["one", "other"]
            )

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_links, "one long, other long")
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], min_rows: int = 1 << 16
) -> Iterator[np.ndarray]:
    """Rebatch sorted rows on tile boundaries. Yield arrays with tile ids in row 0 and fingerprints in row 1."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        if last_tile_start >= min_rows:
            yield buffer[:, :last_tile_start]
            buffer = buffer[:, last_tile_start:]
    if buffer.size:
        yield buffer
