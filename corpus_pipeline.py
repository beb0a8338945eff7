"""Pipeline that turns raw documents into a packed training set.

The stages filter documents by language score, remove exact and then near duplicates, remove documents that overlap
with the benchmark, and pack the rest into sequences. Each stage is materialized as Parquet and read back by the
next, so losing an executor only requires recomputing part of one stage.

The first four stages filter rows and preserve all input columns, regardless of their names; empty input produces
empty output. ``docs`` is the stage's input, and ``sf_dir`` is the directory containing ``<table>.parquet``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm.decontamination import drop_contaminated
from tallyframe.llm.exact_dedup import drop_exact_duplicates
from tallyframe.llm.language_id import fit_language_model, filter_by_language_score
from tallyframe.llm.packing.sequences import pack_documents
from tallyframe.llm.queries import read_benchmark
from tallyframe.llm.simhash import drop_near_duplicates
from tallyframe.session import job_session
from tallyframe.sources.folders import require_paths_absent, stored
from tallyframe.sources.tables import ensure_min_partitions, table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the rows labeled with ``lang``, and drop documents it cannot classify.

    Null texts, empty texts and texts with no letters are dropped. A null ``lang`` does not cause a row to be
    dropped, and duplicate rows are preserved.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts with no words share a cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a passage from a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, one output row per chunk. Null or empty text counts as one token."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, ensure_min_partitions(docs, "doc_id"), sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a table of documents."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args(argv)
    with job_session("corpus pipeline") as spark:
        require_paths_absent(spark, args.output)
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
