"""Select documents by id or fold, and build size-limited training samples."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.texts import sanitize_text
from tallyframe.operators.joins import null_safe_join, lookup_join
from tallyframe.sources.folders import checkpoint, stored

# Eight bits per id gives about 4% false positives. The Bloom filter has at most a million rows of two integers.
_IDS_PER_WORD = 8
_MAX_FILTER_WORDS = 1 << 20


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and a non-null ``text``."""
    return docs_df.select(F.col("doc_id").cast("bigint"), sanitize_text())


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold_index``. Null ids never match."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold_index)


def split_by_ids(docs_df: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` may be in ``ids_df`` and those whose id definitely is not.

    Only the first group needs a join, which avoids shuffling most of the text. Membership is tested with a size-capped
    Bloom filter: the false positive rate grows beyond roughly ten million ids, but there are no false negatives.
    """
    doc_id = F.col("doc_id").cast("bigint")
    word_index = F.pmod(
        F.xxhash64(doc_id),
        F.lit(min(ids_df.count() // _IDS_PER_WORD + 1, _MAX_FILTER_WORDS)),
    )
    # Shift counts are taken modulo 64, so each of the three hashes selects one bit of the word.
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash(F.lit(n), doc_id))
        for n in range(3)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    bloom_df = F.broadcast(
        ids_df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("set_bits"))
    )
    keyed_df = docs_df.select(
        F.struct("*").alias("row"), word_index.alias("word"), mask.alias("bits")
    )
    joined_df = keyed_df.join(bloom_df, "word", "left")
    is_candidate = F.col("set_bits").bitwiseAND(F.col("bits")).eqNullSafe(F.col("bits"))
    return joined_df.filter(is_candidate).select("row.*"), joined_df.filter(
        ~is_candidate
    ).select("row.*")


def filter_by_decisions(
    docs_df: DataFrame, decisions_df: DataFrame, content_key: Column
) -> DataFrame:
    """Return the documents marked as ``kept``, preserving all columns.

    ``decisions_df`` has a ``doc_id``, a ``content`` and a boolean ``kept`` for every row. Most decisions are joined on
    id alone. Rows with the same id, including null, are distinguished by the ``content_key`` expression; if that also
    matches, the row whose text sorts first is kept.
    """
    id_stats_df = decisions_df.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("fact_rows")
    )
    affected_df = stored(id_stats_df.filter("NOT kept OR fact_rows > 1"), "verdicts")
    candidates_df, unaffected_df = split_by_ids(docs_df, affected_df)
    keyed_df = candidates_df.select(
        F.col("doc_id").cast("bigint"), F.struct("*").alias("row")
    )
    unmatched_df = lookup_join(
        keyed_df,
        affected_df.select("doc_id"),
        ["doc_id"],
        "left_anti",
        key_sizes=affected_df,
    )
    retained_df = unaffected_df.union(unmatched_df.select("row.*"))
    dup_ids_df = affected_df.filter("kept")
    if dup_ids_df.isEmpty():
        return retained_df
    keys_df = lookup_join(
        decisions_df.filter("kept"),
        dup_ids_df,
        ["doc_id"],
        "left_semi",
        key_sizes=dup_ids_df,
    )
    keys_df = stored(keys_df.select("doc_id", "content").distinct(), "winners")
    return retained_df.union(_deduplicate_by_key(docs_df, keys_df, content_key))


def balanced_sample(
    labels_df: DataFrame, docs_df: DataFrame, max_rows: int, max_labels: int = 1000
) -> DataFrame:
    """Sample up to ``max_rows`` labelled rows with their ``text``, balanced over the ``max_labels`` most common labels.

    Sampling uses a hash of ``doc_id``, so it is deterministic. Scaling the hash by the label's row count gives
    ``turn``, the row's expected rank within its label, which avoids a per-label sort. Rows with a null id or label are
    dropped, and duplicate rows are sampled once. Only the sampled rows are broadcast, and only their text is shuffled.
    """
    valid_df = labels_df.dropna(subset=["doc_id", "label"])
    quantile = F.xxhash64("doc_id") / 2.0**64 + 0.5
    counts_df = (
        valid_df.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(max_labels)
    )
    ranked_df = (
        valid_df.join(F.broadcast(counts_df), "label")
        .withColumn("turn", quantile * F.col("count"))
        .drop("count")
    )
    top_df = (
        ranked_df.filter(F.col("turn") <= 2 * max_rows)
        .distinct()
        .orderBy("turn", "label", "doc_id")
        .limit(max_rows)
    )
    sample_df = select_id_and_text(docs_df).join(F.broadcast(top_df), "doc_id")
    partitions = docs_df.sparkSession.sparkContext.defaultParallelism
    return checkpoint(
        sample_df.repartition(partitions, "doc_id")
        .groupBy(top_df.columns)
        .agg(F.max("text").alias("text"))
    )


def _deduplicate_by_key(
    docs_df: DataFrame, keys_df: DataFrame, content_key: Column
) -> DataFrame:
    """Return one row per ``doc_id`` and ``content`` in ``keys_df``. Duplicates are pruned before the shuffle."""
    candidates_df, _ = split_by_ids(docs_df, keys_df)
    keyed_df = candidates_df.select(
        F.col("doc_id").cast("bigint"),
        content_key.alias("content"),
        F.struct("*").alias("row"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(keys_df.columns).orderBy(F.asc_nulls_last("row.text"))
    )
    deduplicated_df = keyed_df.withColumn("copy", row_number).filter("copy = 1")
    return null_safe_join(
        deduplicated_df, keys_df, keys_df.columns, "left_semi"
    ).select("row.*")
