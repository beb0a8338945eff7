"""Exact deduplication against a historical corpus.

Texts are equal if they are identical after ASCII lowercasing. The history's distinct SHA-256 digests are
hash-partitioned into shards. Each shard is a minimal perfect hash whose slots hold the full digest and the ID of its
canonical document. Documents are looked up in this index; those with no match are deduplicated against each other.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import to_list_array
from tallyframe.llm.corpus import filter_by_decisions, select_id_and_text, split_by_ids
from tallyframe.llm.perfect_hash import NO_SLOT, PerfectHash
from tallyframe.llm.texts import pieces, sanitize_text
from tallyframe.operators.joins import null_safe_join, lookup_join
from tallyframe.sources.folders import stored

DIGESTS_PER_SHARD = 20_000

_INDEX_SCHEMA = "shard long, shards long, level_bits array<long>, bitmaps binary, digests binary, winners array<long>"
_LOOKUP_SCHEMA = "digest binary, group_size long, keep_id long, in_history boolean"


class StaleIndexError(ValueError):
    """Raised when the canonical document for an indexed digest is missing or its text has changed."""


def build_index(
    history: DataFrame, digests_per_shard: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Build a Parquet-compatible digest index with one row per shard. The largest ID for each text is canonical."""
    canonical = stored(
        _compute_digests(history)
        .groupBy("digest")
        .agg(F.max("doc_id").alias("winner")),
        "history",
    )
    shards = max(1, -(-canonical.count() // digests_per_shard))

    def build_shard(rows: pa.Table) -> pa.Table:
        digests = _digests_to_uint64(rows["digest"])
        perfect_hash = PerfectHash.of(digests)
        slot_order = np.argsort(perfect_hash.slots(digests))
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "shards": [shards],
                "level_bits": [perfect_hash.level_bits],
                "bitmaps": [perfect_hash.words.tobytes()],
                "digests": [digests[slot_order].tobytes()],
                "winners": to_list_array(
                    rows["winner"].take(slot_order).combine_chunks()
                ),
            }
        )

    index = (
        canonical.withColumn("shard", _shard_id(shards))
        .groupBy("shard")
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )
    return stored(index, "digest-index")


def mark_duplicates_with_index(
    documents: DataFrame, index: DataFrame, archive: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``in_history`` for every row.

    Indexed texts retain their historical canonical ID; for other texts, the largest ID is canonical. ``group_size``
    counts only rows in ``documents``. Null and empty texts form one group. A null ID is canonical only if its group
    has no other ID, and all rows with the canonical ID are marked as kept. Texts are compared in full regardless of
    length, other columns are ignored, and empty input produces no rows.

    Every duplicate is verified byte for byte against its canonical document. Canonical documents that are not in
    ``documents`` must therefore be in ``archive``; otherwise this raises ``StaleIndexError``.
    """
    digests = stored(_compute_digests(documents), "digests")
    input_groups = digests.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id")
    )
    groups = stored(
        _look_up_in_index(input_groups, index, digests.count()), "copy-groups"
    )
    group_sizes = groups.select("digest", F.col("group_size").alias("fact_rows"))
    marked = lookup_join(digests, groups, ["digest"], key_sizes=group_sizes).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "in_history",
    )
    marked = stored(marked, "copy-marks")
    texts = select_id_and_text(documents)
    _verify_duplicate_texts(
        marked.filter(~F.col("kept")),
        texts if archive is None else texts.union(select_id_and_text(archive)),
    )
    return marked


def mark_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Run ``mark_duplicates_with_index`` on a corpus with no existing index, keeping the largest ID for each text.

    Because larger IDs take precedence, the upper half of the ID range is indexed as the history, and all documents
    from both halves are looked up in it.
    """
    min_id, max_id = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    midpoint = 0 if min_id is None else (min_id + max_id) // 2
    return mark_duplicates_with_index(
        documents, build_index(documents.filter(F.col("doc_id") > midpoint))
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the full row with the largest ID for each text, breaking ties by original text in ascending order."""
    decisions = mark_exact_duplicates(documents).withColumnRenamed(
        "text_sha256", "content"
    )
    return filter_by_decisions(
        documents, decisions, F.sha2(_ascii_lower(sanitize_text()), 256)
    )


def _compute_digests(documents: DataFrame) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=1 << 22):
            texts = pc.ascii_lower(batch["text"]).cast(pa.binary()).to_pylist()
            digests = pa.array(
                [hashlib.sha256(text).digest() for text in texts], pa.binary()
            )
            yield pa.record_batch([batch["doc_id"], digests], ["doc_id", "digest"])

    return select_id_and_text(documents).mapInArrow(
        hash_batches, "doc_id long, digest binary"
    )


def _look_up_in_index(groups: DataFrame, index: DataFrame, rows: int) -> DataFrame:
    """Replace each group's ``keep_id`` with the canonical ID from the index, if there is one.

    If the groups far outnumber the indexed digests, lookups are salted (the ``lane`` column) and each shard is
    replicated per salt, which limits each task to roughly one shard's worth of lookups.
    """
    shards = index.agg(F.max("shards")).first()[0] or 1
    num_salts = max(1, rows // (shards * DIGESTS_PER_SHARD))
    lookups = groups.withColumns(
        {"shard": _shard_id(shards), "lane": F.pmod(F.hash("digest"), F.lit(num_salts))}
    )
    replicas = index.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return (
        lookups.groupBy("shard", "lane")
        .cogroup(replicas.groupBy("shard", "lane"))
        .applyInArrow(_probe_shard, _LOOKUP_SCHEMA)
    )


def _probe_shard(groups: pa.Table, shard: pa.Table) -> pa.Table:
    keep_ids = groups["keep_id"]
    is_member = np.zeros(len(groups), bool)
    if len(groups) and len(shard):
        digests = _digests_to_uint64(groups["digest"])
        perfect_hash = PerfectHash(
            shard["level_bits"][0].as_py(),
            np.frombuffer(shard["bitmaps"][0].as_py(), "<u8"),
        )
        slots = perfect_hash.slots(digests)
        indexed_digests = np.frombuffer(shard["digests"][0].as_py(), "<u8").reshape(
            -1, 4
        )
        is_member = (slots != NO_SLOT) & (indexed_digests[slots] == digests).all(axis=1)
        keep_ids = pc.if_else(
            is_member, shard["winners"][0].values.take(slots.clip(0)), keep_ids
        )
    result = groups.select(["digest", "group_size"]).append_column("keep_id", keep_ids)
    return result.append_column("in_history", pa.array(is_member))


def _verify_duplicate_texts(duplicates: DataFrame, texts: DataFrame) -> None:
    """Group duplicates and canonical documents by full text and check that each group has its canonical document.

    Large groups are salted (the ``slice`` column), with the canonical document replicated per salt. Equal texts are
    partially aggregated within each task.
    """
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.sqrt("group_size") / 4)).alias("slice")
    salted = duplicates.select("doc_id", "keep_id", "text_sha256", salt)
    to_verify = stored(
        salted.union(salted.withColumn("doc_id", F.col("keep_id"))).distinct(),
        "repeats",
    )
    candidates, _ = split_by_ids(texts, to_verify)
    # Include the digest in the join key; otherwise every text sharing an ID would match every duplicate with that ID.
    lowered = candidates.withColumn("text", _ascii_lower(F.col("text"))).withColumn(
        "text_sha256", F.sha2("text", 256)
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    unmatched = (
        null_safe_join(
            lowered, to_verify.hint("shuffle_hash"), ["doc_id", "text_sha256"]
        )
        .groupBy("keep_id", "slice", "text")
        .agg(F.max(is_canonical).alias("has_winner"))
        .filter(~F.col("has_winner"))
    )
    count, example_id = unmatched.agg(F.count("*"), F.max("keep_id")).first()
    if count:
        raise StaleIndexError(
            f"{count} texts differ from the winner of their digest, such as document {example_id}"
        )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _shard_id(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards))


def _digests_to_uint64(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)
