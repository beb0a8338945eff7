"""Queries that run each operator in this package, with production settings, on a directory of ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.corpus import in_fold
from tallyframe.llm.decontamination import find_leaks
from tallyframe.llm.exact_dedup import mark_exact_duplicates
from tallyframe.llm.html.extraction import extract_text
from tallyframe.llm.language_id import fit_language_model, identify_languages
from tallyframe.llm.lm.model import fit_ngram_model
from tallyframe.llm.packing.sequences import pack_documents
from tallyframe.llm.sharding import shard_documents
from tallyframe.llm.simhash import find_near_duplicates
from tallyframe.llm.toxicity.classifier import fit_toxicity_model, score_toxicity
from tallyframe.sources.tables import read_columns, ensure_min_partitions, table_path

# DuckDB equivalent of ``exact_copies``.
EXACT_COPIES_SQL = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
           sha256(lowered) AS text_sha256
    FROM (
        SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FROM documents
    ) AS texts (doc_id, lowered)
    WINDOW same AS (PARTITION BY lowered)
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    pages = read_columns(
        spark, table_path(data_dir, "pages"), ["page_id", "url", "html"]
    )
    return extract_text(ensure_min_partitions(pages, "page_id")).drop("html")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model. ``held_out`` flags the 10% excluded from training."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(10, 0)
    model = fit_ngram_model(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return pack_documents(_read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return mark_exact_duplicates(_read_documents(spark, data_dir)).drop("in_history")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. ``held_out`` flags the 25% excluded from training."""
    documents = _read_documents(spark, data_dir, "lang")
    held_out = in_fold(4, 2)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal byte size, co-locating identical texts.

    Shard assignment depends on the data rather than a key, so ``grown_shard`` (the shard after scaling up) is null.
    """
    sharded = shard_documents(
        read_columns(spark, table_path(data_dir, "documents"), ["doc_id", "text"]),
        shards=40,
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination for each document, with the number of matched items and the closest match."""
    matches = find_leaks(
        _read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    closest = F.array_min(
        F.transform(
            "leaks",
            lambda leak: F.struct(leak["edits"], leak["item_id"], leak.alias("of")),
        )
    )
    return matches.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("matched_items"),
        *(closest["of"][name].alias(name) for name in ("item_id", "edits", "coverage")),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate cluster."""
    components = find_near_duplicates(_read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. ``held_out`` flags the 20% excluded from training."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    labels = read_columns(spark, table_path(data_dir, "labels"), ["doc_id", "toxic"])
    scored = score_toxicity(
        documents,
        fit_toxicity_model(documents.filter(~held_out), labels.filter(~held_out)),
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must not appear in training documents."""
    return read_columns(spark, table_path(data_dir, "benchmark"), ["item_id", "text"])


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return ensure_min_partitions(
        read_columns(
            spark, table_path(data_dir, "documents"), ["doc_id", "text", *extra_columns]
        ),
        "doc_id",
    )
