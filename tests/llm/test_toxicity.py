"""Tests for toxicity scoring. The insults in these texts are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm.queries import toxicity_scores
from tallyframe.llm.toxicity.classifier import fit_toxicity_model, score_toxicity
from tallyframe.llm.toxicity.label_model import UNLABELLED, fit_label_model
from tallyframe.llm.toxicity.terms import hash_words
from tallyframe.llm.toxicity.voters import PATTERNS, Voters
from tallyframe.sources.inline import create_inline_df
from tallyframe.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_inline_df(spark, rows, "doc_id bigint, toxic int")
    )


def predictions(spark, model, texts):
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    return [row.predicted for row in sorted(scored_df.collect())]


def test_lexicons_match_whole_words_and_patterns_match_anywhere():
    voters = Voters(
        {"one": hash_words(["idiot"]), "two": hash_words(["scum", "idiot"])}, PATTERNS
    )
    texts = [
        "",
        "IDIOT!",
        "idiots scumble",
        "pond-scum",
        "oh, shut up",
        "f**k",
        "You are such a",
    ]
    vote_masks = voters._vote(pa.array(texts)).to_pylist()
    matched_voters = [
        [name for bit, name in enumerate(voters.names) if mask >> bit & 1]
        for mask in vote_masks
    ]
    assert matched_voters == [
        [],
        ["one", "two"],
        [],
        ["two"],
        ["dismissal"],
        ["masked_word"],
        ["name_calling"],
    ]


def test_label_model_recovers_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(2)
    true_labels = rng.random(200_000) < 0.2
    vote_rates = np.array(
        [[0.01, 0.05, 0.02, 0.3, 0.03, 0.1], [0.7, 0.6, 0.5, 0.3, 0.8, 0.6]]
    )
    votes = rng.random((len(true_labels), 6)) < vote_rates[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 5] ^ (rng.random(len(true_labels)) < 0.05)]
    )
    patterns, pattern_indices, counts = np.unique(
        votes @ (1 << np.arange(7)), return_inverse=True, return_counts=True
    )

    model = fit_label_model(
        patterns, np.full(len(patterns), UNLABELLED), counts, voters=7
    )
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [true_labels[is_flagged].mean() for is_flagged in votes.T], abs=0.02
    )
    assert model.parents[6] == 5 or model.parents[5] == 6
    assert model.correlations[5, 6] > 0.7 and abs(model.correlations[0, 1]) < 0.05
    assert (
        np.mean((model.posterior(patterns)[pattern_indices] > 0.5) == true_labels)
        > 0.95
    )


def test_gold_labels_prevent_treating_an_isolated_voter_as_noise():
    # Voters 0-2 detect the same kind of abuse, only voter 3 detects a second kind, and voter 4 yields false positives.
    pattern_specs = {
        0: (9000, 0),
        0b111: (500, 1),
        0b011: (100, 1),
        0b110: (100, 1),
        0b1000: (100, 1),
        0b10000: (50, 0),
    }
    rows = [
        (votes, *label_count)
        for votes, (count, label) in pattern_specs.items()
        for label_count in ((label, count // 4), (-1, count))
    ]
    model = fit_label_model(*np.array(rows).T, voters=5)
    assert model.posterior(np.array([*pattern_specs, 0b101])) == pytest.approx(
        [0, 1, 1, 1, 1, 0, 1], abs=0.1
    )


def test_classifier_learns_out_of_lexicon_word_without_labels(spark):
    rng = random.Random(1)
    insults = ["idiot", "loser", "scum", "vile"]
    texts = [
        generate_text(n, 40)
        + f" {' '.join(rng.sample(insults, 3))} zorblat" * 3 * (n % 5 == 0)
        for n in range(500)
    ]
    model = fit_toxicity_model(
        make_documents_df(spark, enumerate(texts)), make_labels_df(spark, [])
    )
    clean_score, toxic_score = model._score(
        pa.array(["kalo", "kalo zorblat zorblat zorblat"])
    ).to_pylist()
    assert toxic_score > 10 * clean_score
    assert predictions(
        spark, model, [texts[0], texts[1], generate_text(900, 50_000)]
    ) == [1, 0, 0]


def test_handles_edge_case_rows_and_labels_without_configured_voters(spark):
    rows = [
        (100 + n, generate_text(n, 30) + " grumpf" * 2 * (n % 4 == 0))
        for n in range(200)
    ]
    labels = [(doc_id, int("grumpf" in text)) for doc_id, text in rows[:80]]
    labels += [(100, 0), (1, 0), (2, None), (None, 1), (7777, 1), (9, 0), (9, 0)]
    documents_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    model = fit_toxicity_model(
        documents_df, make_labels_df(spark, labels), lexicons={}, patterns={}
    )
    scored_rows = score_toxicity(documents_df, model).collect()
    assert len(scored_rows) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.predicted} == {
        doc_id for doc_id, text in rows if "grumpf" in text
    }
    assert score_toxicity(documents_df.limit(0), model).collect() == []


def test_detects_toxicity_in_long_documents_for_language_without_lexicon(spark):
    def make_text(seed, num_words, num_insults=0):
        return (
            generate_text(seed, num_words, "sch ei en ber ung ge lich zu ä")
            + " grumpfling" * num_insults
        )

    rows = [(n, make_text(n, 20 + n % 150, 3 * (n % 4 == 0))) for n in range(400)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    model = fit_toxicity_model(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    )
    toxic_throughout = " ".join(make_text(seed, 49, 1) for seed in range(400))
    toxic_in_one_passage = [
        f"{make_text(1, offset, 3)} {make_text(2, 20_000 - offset)}"
        for offset in (0, 299, 10_049, 20_000)
    ]
    texts = [toxic_throughout, *toxic_in_one_passage, make_text(3, 20_000), ""]
    assert predictions(spark, model, texts) == [1, 1, 1, 1, 1, 0, 0]


def test_empty_model_predicts_non_toxic(spark):
    model = fit_toxicity_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert predictions(spark, model, [None, "text"]) == [0, 0]


def test_held_out_accuracy(spark, data_dir):
    labels_df = spark.read.parquet(table_path(data_dir, "labels"))
    held_out_pdf = (
        toxicity_scores(spark, data_dir)
        .join(labels_df, "doc_id")
        .toPandas()
        .query("held_out")
    )
    assert (
        held_out_pdf.predicted == held_out_pdf.toxic
    ).mean() > 0.95 and held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.6
