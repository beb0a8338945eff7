from pyspark.sql import functions as F

from tallyframe.llm.corpus import balanced_sample, split_by_ids
from tests.llm.corpora import make_documents_df
from tests.support import assert_rows


def test_split_by_ids_has_no_false_negatives_and_few_false_positives(spark):
    documents = make_documents_df(
        spark, [(doc_id, "") for doc_id in [None, *range(2000)]]
    )
    targets = documents.filter("doc_id IS NULL OR doc_id < 200")
    candidate_ids, other_ids = (
        [row.doc_id for row in df.collect()] for df in split_by_ids(documents, targets)
    )
    assert {None, *range(200)} <= set(candidate_ids) and len(candidate_ids) < 400
    assert sorted(candidate_ids + other_ids, key=str) == sorted(
        [None, *range(2000)], key=str
    )


def test_duplicate_rows_do_not_count_toward_sample_limit(spark):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(50)]
    documents = make_documents_df(spark, rows * 2)
    sample = balanced_sample(
        documents.select("doc_id", F.lit(1).alias("label")), documents, max_rows=50
    )
    assert_rows(sample.select("doc_id", "text"), rows)
