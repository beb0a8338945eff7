import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import language_id
from tallyframe.llm.corpus import balanced_sample
from tallyframe.llm.queries import document_languages
from tallyframe.sources.tables import table_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows

# Syllables used to generate text for each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri vo pe du an el",
    "bb": "sch ung ei ber zw ach st",
    "cc": "да но при ст ов ж",
}


def make_labelled_df(spark, num_docs):
    languages = list(SYLLABLES)
    documents_df = make_documents_df(
        spark,
        [
            (n, generate_text(n, 25, SYLLABLES[languages[n % 3]]))
            for n in range(num_docs)
        ],
    )
    return documents_df.withColumn(
        "lang", F.get(F.lit(languages), (F.col("doc_id") % 3).cast("int"))
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_df = make_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "lang", F.when(F.col("doc_id") < 4, "aa")
    )
    return language_id.fit_language_model(
        make_labelled_df(spark, 150).where("doc_id > 9").union(edge_case_df),
        landmarks=30,
    )


def test_kernel_matches_ngram_cosine_similarity():
    def extract_ngrams(text):
        return {
            f" {text}    "[i : i + n]
            for i in range(len(text) + 1)
            for n in range(1, language_id.MAX_NGRAM + 1)
        }

    texts = ["the cat", "the hat", "zzz"]
    [(_, _, kernel)] = language_id._passage_products(
        pa.array(texts), language_id._landmark_matrix(pa.array(texts))
    )
    ngram_sets = list(map(extract_ngrams, texts))
    assert kernel == pytest.approx(
        np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for a in ngram_sets]
                for b in ngram_sets
            ]
        )
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rows = [
        (
            1,
            f"{generate_text(1, 2000, SYLLABLES['bb'])} {generate_text(2, 30_000, SYLLABLES['cc'])}",
        ),
        (2, "SCHUNG, eiber!"),
    ]
    predictions_df = language_id.identify_languages(
        make_documents_df(spark, rows), model
    )
    assert_rows(predictions_df.drop("score"), [(1, "cc"), (2, "bb")])


def test_handles_edge_case_rows(spark, model):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    predictions_df = language_id.identify_languages(documents_df, model)
    assert_rows(
        predictions_df.where("lang_pred = 'und'"),
        [(doc_id, "und", 0.0) for doc_id in (1, 2, 3, -(2**63))],
    )
    assert_rows(
        predictions_df.where("doc_id IN (8, 9) OR doc_id IS NULL").select("lang_pred"),
        [("aa",)] * 4,
    )
    assert predictions_df.where("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    assert (
        language_id.filter_by_language_score(documents_df, model, min_score=0).count()
        == len(EDGE_CASE_ROWS) - 4
    )


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    model = language_id.fit_language_model(make_labelled_df(spark, 0))
    documents_df = make_documents_df(spark, [(1, "text"), (2, "42")])
    assert_rows(
        language_id.identify_languages(documents_df, model),
        [(1, "und", 0.0), (2, "und", 0.0)],
    )
    assert_rows(
        language_id.filter_by_language_score(documents_df, model).select("doc_id"),
        [(1,)],
    )


def test_balanced_sample_is_bounded_deterministic_and_keeps_rare_labels(spark):
    documents_df = spark.range(5000).selectExpr(
        "id AS doc_id", "'text' AS text", "least(id, 3) AS label"
    )
    sample_df, repartitioned_sample_df = (
        balanced_sample(df.drop("text"), df, 20)
        for df in (documents_df, documents_df.repartition(5))
    )
    assert_rows(sample_df, repartitioned_sample_df)
    assert_rows(sample_df.groupBy("label").count(), [(0, 1), (1, 1), (2, 1), (3, 17)])


def test_held_out_accuracy(spark, data_dir):
    labels_df = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "lang"
    )
    held_out_pdf = (
        document_languages(spark, data_dir)
        .join(labels_df, "doc_id")
        .toPandas()
        .query("held_out")
    )
    assert (
        len(held_out_pdf) > 200
        and (held_out_pdf.lang == held_out_pdf.lang_pred).mean() > 0.98
    )
