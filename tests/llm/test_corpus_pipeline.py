import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.sources.inline import create_inline_df
from tallyframe.sources.tables import table_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

# Synthetic data: a benchmark item, a document with an exact and a near duplicate, and a document quoting the item.
ITEM = generate_text(50, 40)
ORIGINAL = generate_text(51, 3000)
INJECTED_ROWS = [
    (20, ORIGINAL),
    (21, ORIGINAL.upper()),
    (22, f"{ORIGINAL} kalo"),
    (23, f"{generate_text(52, 300)} {ITEM}"),
]


@pytest.fixture
def folder(spark, tmp_path):
    create_inline_df(spark, [(0, ITEM)], "item_id bigint, text string").write.parquet(
        table_path(tmp_path, "benchmark")
    )
    return str(tmp_path)


def make_corpus_df(spark, rows):
    return make_documents_df(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") % 2 == 0, "aa")
    )


def test_each_filter_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    docs = make_corpus_df(spark, EDGE_CASE_ROWS + INJECTED_ROWS)
    remaining_ids = [doc_id for doc_id, _ in EDGE_CASE_ROWS + INJECTED_ROWS]
    dropped_ids_by_stage = [[1, 2, 3, -(2**63)], [4, 9, 20], [22], [23]]
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(filters, dropped_ids_by_stage, strict=True):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        input_dtypes, docs = docs.dtypes, spark.read.parquet(f"{folder}/{name}")
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == input_dtypes
        assert sorted(
            (row.doc_id for row in docs.select("doc_id").collect()), key=str
        ) == sorted(remaining_ids, key=str)
    assert {row.doc_id for row in pack(spark, docs, folder).collect()} == set(
        remaining_ids
    )


@pytest.mark.parametrize(
    ("rows", "kept"), [(INJECTED_ROWS, {21}), ([], set())], ids=["planted", "empty"]
)
def test_cli_runs_all_stages(spark, folder, rows, kept):
    make_corpus_df(spark, rows).write.parquet(table_path(folder, "documents"))
    corpus_pipeline.main([folder, f"{folder}/packed"])
    assert {
        row.doc_id for row in spark.read.parquet(f"{folder}/packed").collect()
    } == kept
