import math
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyframe.llm.lm import elias_fano, files, messages, routing
from tallyframe.llm.lm.blocks import Block
from tallyframe.llm.lm.model import NgramModel, fit_ngram_model
from tallyframe.llm.lm.trie import CODEBOOK, quantise
from tallyframe.llm.queries import language_model_scores
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows

NUMBERS = st.lists(st.integers(0, 300) | st.integers(0, 2**50), min_size=1)
END_TOKEN = " "


def reference_tokenize(text):
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    ] + [END_TOKEN]


class ReferenceModel:
    """Dictionary-based model with the same smoothing as NgramModel. ``rounded`` mimics the trie's 8-bit quantisation."""

    def __init__(
        self,
        texts,
        order,
        discount=0.9,
        rounded=lambda value: CODEBOOK[quantise(np.array(value))],
    ):
        self.order = order
        self.discount = discount
        self.rounded = rounded
        sequences = [[END_TOKEN, *reference_tokenize(text)] for text in texts]
        self.words = Counter(token for tokens in sequences for token in tokens[1:])
        self.mass = self.words.total() + 0.1 * (len(self.words) + 1)
        ngram_sizes = range(2, order + 1)
        self.grams = Counter(
            tuple(tokens[i : i + n])
            for tokens in sequences
            for n in ngram_sizes
            for i in range(len(tokens) - n + 1)
        )
        self.totals, self.successors = Counter(), Counter(
            ngram[:-1] for ngram in self.grams
        )
        for ngram, count in self.grams.items():
            self.totals[ngram[:-1]] += count

    def chance(self, context, word):
        if not context:
            return (self.words[word] + 0.1) / self.mass
        backoff_prob = self.chance(context[1:], word)
        total = self.totals[context]
        count = self.grams[(*context, word)]
        if not total:
            return backoff_prob
        discounted_prob = self.rounded((count - self.discount) / total) if count else 0
        return min(
            1,
            discounted_prob
            + self.rounded(self.discount * self.successors[context] / total)
            * backoff_prob,
        )

    def row(self, doc_id, text):
        tokens = (END_TOKEN, *reference_tokenize(text))
        unigram_score = sum(math.log10(self.chance((), word)) for word in tokens[1:])
        score = sum(
            math.log10(self.chance(tokens[max(0, i - self.order + 1) : i], tokens[i]))
            for i in range(1, len(tokens))
        )
        return (
            doc_id,
            len(tokens) - 1,
            sum(word in self.words for word in tokens[1:]),
            unigram_score,
            score,
        )


@given(NUMBERS, NUMBERS)
def test_elias_fano_lookups_match_sorted_array(values, extra_targets):
    values, targets = np.sort(values), np.array(values + extra_targets)
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    indices, is_match = encoded.successors(targets)
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_stays_within_size_bound():
    values = np.sort(np.random.default_rng(1).integers(0, 2**27, 2**17))
    assert elias_fano.encode(values).nbytes * 8 / len(values) < 2.01 + 10


def test_elias_fano_finds_skewed_values_without_searching_high_bits(monkeypatch):
    values = np.sort(np.random.default_rng(2).zipf(1.2, 5000) % 2**30)
    targets = np.concatenate([values, values + 1, [0, 2**40]])
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    expected = np.searchsorted(values, targets)
    monkeypatch.setattr(
        np, "searchsorted", Mock(side_effect=AssertionError("a search per target"))
    )
    indices, is_match = encoded.successors(targets)
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    assert indices.tolist() == expected.tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


@pytest.mark.parametrize(
    "widths", [(0,), (3, 2), (63,), (13, 18, 18, 18), (5, 52), (63, 0, 63, 63)]
)
def test_row_sort_is_stable_for_any_bit_width(widths):
    rng = np.random.default_rng(3)
    columns = np.array(
        [rng.integers(0, 2**width, 40)[rng.integers(0, 40, 1000)] for width in widths]
    )
    columns = np.tile(columns, 3)
    _, first_indices, ranks = np.unique(
        columns, axis=1, return_index=True, return_inverse=True
    )
    assert (
        messages.argsort_rows(columns)[0].tolist() == np.lexsort(columns[::-1]).tolist()
    )
    assert [array.tolist() for array in messages.rank_rows(columns)] == [
        first_indices.tolist(),
        ranks.tolist(),
    ]


def test_routing_hashes_rare_contexts_per_distinct_word_not_per_token(monkeypatch):
    tokens = np.append(np.random.default_rng(4).integers(1, 10, 5000), 0)
    block = Block(
        0, None, np.array([len(tokens)]), tokens, np.arange(10), np.bincount(tokens)
    )
    frequent_contexts = routing.FrequentContexts(*np.zeros((3, 0), np.uint64))
    mix_spy = Mock(wraps=routing.mix)
    monkeypatch.setattr(routing, "mix", mix_spy)
    _, windows, counts = frequent_contexts.route(block, order=3, shards=5000)
    assert sum(len(call.args[0]) for call in mix_spy.call_args_list) <= 2 * len(
        block.words
    )
    assert dict(zip(zip(*windows), counts)) == Counter(zip(*block.windows(3)))


def test_quantisation_error_is_bounded():
    probabilities = np.logspace(-6, 0, 1000)
    assert (
        np.abs(np.log10(CODEBOOK[quantise(probabilities)] / probabilities)).max() < 0.04
    )


@given(
    st.sets(
        st.tuples(st.integers(0, 3), st.integers(0, 2), st.integers(0, 2**63 - 1)),
        min_size=1,
    )
)
def test_messages_round_trip(rows):
    addresses, *keys = np.array(sorted(rows)).T
    columns, _ = messages.decode_messages(
        messages.encode_messages(7, addresses, keys, [addresses]), keys=2
    )
    assert columns.tolist() == np.array([*keys, addresses]).tolist()


@pytest.mark.parametrize("mappable", [True, False])
def test_retried_write_is_idempotent_and_read_is_zero_copy(
    tmp_path, monkeypatch, mappable
):
    if not mappable:
        monkeypatch.setattr(files, "LocalFileSystem", type(None))
    for _ in range(2):
        files.write_arrays(
            tmp_path.as_uri(), "shard", {"words": np.arange(5, dtype=np.uint64)}
        )
    words = files.map_arrays(tmp_path.as_uri(), "shard")["words"]
    assert words.tolist() == [0, 1, 2, 3, 4] and not words.flags.owndata
    assert [file.name for file in tmp_path.iterdir()] == ["shard.arrow"]


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceModel(
        [generate_text(seed, 30, "a b") for seed in range(9)], order=3, rounded=float
    )
    for context in [(END_TOKEN,), ("a", "b"), ("a", "unseen"), ("unseen", "a")]:
        assert sum(
            reference.chance(context, word) for word in [*reference.words, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "tokens_per_shard"), [(2, 10**6), (3, 400), (4, 800)]
)
def test_scores_match_reference_model_for_any_shard_size(
    spark, tmp_path, order, tokens_per_shard
):
    skewed_texts = [
        f"of the same {generate_text(seed, 2)} of the {generate_text(-seed, 3)}"
        for seed in range(300)
    ]
    train_texts = [
        *skewed_texts,
        *(generate_text(seed, 60, "ka lo mi") for seed in range(30)),
        "",
        None,
    ]
    fit_ngram_model(
        make_documents_df(spark, enumerate(train_texts)),
        f"{tmp_path}/a model",
        order,
        0.7,
        tokens_per_shard,
    )
    model = NgramModel.load(spark, f"{tmp_path}/a model")
    reference = ReferenceModel(train_texts, order, 0.7)
    assert (model.train_tokens, model.vocabulary.size) == (
        reference.words.total(),
        len(reference.words),
    )
    assert len(model.crown.keys) == sum(
        total > tokens_per_shard / 4 for total in reference.totals.values()
    )

    rows = list(
        enumerate(
            [
                *train_texts[::7],
                *(
                    f"of the same {generate_text(seed, 9)} of the new"
                    for seed in range(500, 520)
                ),
            ]
        )
    )
    assert_rows(
        model.score(make_documents_df(spark, rows)),
        [reference.row(*row) for row in rows],
    )


def test_handles_edge_case_rows(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    reference = ReferenceModel([text for _, text in EDGE_CASE_ROWS], order=3)
    model = fit_ngram_model(documents_df)
    assert_rows(
        model.score(documents_df), [reference.row(*row) for row in EDGE_CASE_ROWS]
    )
    assert model.score(documents_df.limit(0)).collect() == []


def test_empty_model_treats_all_words_as_out_of_vocabulary(spark):
    model = fit_ngram_model(make_documents_df(spark, []))
    assert_rows(
        model.score(make_documents_df(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)]
    )


def test_held_out_likelihood_exceeds_unigram_baseline(spark, data_dir):
    held_out_pdf = language_model_scores(spark, data_dir).toPandas().query("held_out")
    assert 50 < len(held_out_pdf) < 150
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.85
