import os
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm.packing import sequences
from tallyframe.llm.packing.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    consolidate_free_space,
    pack_bins,
)
from tallyframe.llm.queries import packed_pieces
from tallyframe.llm.tokenizing import BulkEncoder, load_tokenizer
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1f",
    "a",
    "the",
    "'s",
    "é",
    "日",
    "7",
    ".",
    "<",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return BulkEncoder(tokenizer)


def optimal_bin_count(sizes, capacity):
    @cache
    def solve(subset):
        """Return the minimum (bin count, load of the last bin) for a subset of items."""
        if not subset:
            return 0, capacity
        candidates = ((*solve(subset - {item}), sizes[item]) for item in subset)
        return min(
            (num_bins, load + size) if load + size <= capacity else (num_bins + 1, size)
            for num_bins, load, size in candidates
        )

    return solve(frozenset(range(len(sizes))))[0]


def assert_contiguous_offsets(pieces_pdf, capacity):
    for _, sequence_pdf in pieces_pdf.sort_values("offset").groupby("sequence_id"):
        assert sequence_pdf.offset.tolist() == [0, *sequence_pdf.length.cumsum()[:-1]]
        assert sequence_pdf.length.sum() <= capacity


@given(
    st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=10), st.integers(0, 60)
)
@settings(max_examples=300, deadline=None)
def test_pack_bins_is_optimal_and_supports_early_stopping(sizes, max_steps):
    optimal_bins = pack_bins(sizes, 30, max_steps=10**9)
    early_stop_bins = pack_bins(sizes, 30, max_steps)
    assert (
        bin_count_lower_bound(sizes, 30)
        <= optimal_bin_count(sizes, 30)
        == len(optimal_bins)
        <= len(early_stop_bins)
        <= len(best_fit_decreasing(sizes, 30))
    )
    consolidated_bins = consolidate_free_space(early_stop_bins, 30, max_steps)
    assert len(consolidated_bins) <= len(early_stop_bins)
    for bins in (optimal_bins, early_stop_bins, consolidated_bins):
        assert sorted(sum(bins, [])) == sorted(sizes) and all(
            0 < sum(bin_items) <= 30 for bin_items in bins
        )


def test_pack_bins_uses_fewer_bins_than_best_fit():
    sizes = [51, 27, 26] * 60 + [23] * 120
    assert (
        len(best_fit_decreasing(sizes, 100)),
        len(pack_bins(sizes, 100, max_steps=10**6)),
    ) == (110, 90)


def test_consolidates_free_space_into_one_bin():
    assert sorted(
        map(sum, consolidate_free_space([[6, 3], [5, 4], [7, 2]], 10, max_steps=1000))
    ) == [7, 10, 10]


@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
        | st.text(),
        min_size=1,
    )
)
@settings(max_examples=500, deadline=None)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    token_ids, counts = encoder.encode(pa.array(texts))
    assert (token_ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    other_tokenizer = load_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    token_ids, _ = BulkEncoder(other_tokenizer).encode(pa.array(["Two  Words"]))
    assert (
        token_ids.tolist()
        == other_tokenizer.encode("Two  Words", add_special_tokens=False).ids
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, tokenizer):
    packed_df = sequences.pack_documents(
        make_documents_df(spark, EDGE_CASE_ROWS),
        sequence_tokens=64,
        end_id=5,
        with_ids=True,
    )
    tokens_by_sequence = {
        row.sequence_id: row.token_ids
        for row in sequences.assemble_sequences(packed_df).collect()
    }
    pieces_df = packed_df.drop("token_ids")
    assert_contiguous_offsets(pieces_df.toPandas(), 64)

    expected, tokens_by_doc = [], defaultdict(list)
    for doc_id, text in EDGE_CASE_ROWS:
        token_ids = tokens_by_doc[doc_id] = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            5,
        ]
        for piece, end in enumerate(
            range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        ):
            start = max(0, end - 64)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(np.array(token_ids[start:end], "<u4")),
                )
            )
    assert_rows(pieces_df.drop("sequence_id", "offset"), expected)
    for row in pieces_df.collect():
        piece_tokens = tokens_by_sequence[row.sequence_id][
            row.offset : row.offset + row.length
        ]
        assert (
            piece_tokens
            == tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        )


def test_empty_input_returns_no_pieces(spark):
    assert sequences.pack_documents(make_documents_df(spark, [])).collect() == []


def test_duplicate_rows_are_distributed_across_groups(spark, monkeypatch):
    monkeypatch.setattr(sequences, "PIECES_PER_GROUP", 200)
    pieces_pdf = sequences.pack_documents(
        make_documents_df(spark, [(1, generate_text(1, 5))] * 2000)
    ).toPandas()
    assert_contiguous_offsets(pieces_pdf, 2048)
    assert (pieces_pdf.sequence_id // 2**32).value_counts().max() < 300


def test_consolidates_free_space_across_groups(spark, monkeypatch):
    monkeypatch.setattr(sequences, "PIECES_PER_GROUP", 250)
    documents_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, doc_id % 47)) for doc_id in range(8000)]
    )
    pieces_pdf = sequences.pack_documents(documents_df, sequence_tokens=128).toPandas()
    assert_contiguous_offsets(pieces_pdf, 128)
    assert sorted(pieces_pdf.doc_id[pieces_pdf.piece == 0]) == list(range(8000))
    assert pieces_pdf.sequence_id.nunique() <= pieces_pdf.length.sum() // 128 + 2


def test_documents_table_packs_into_near_minimum_sequence_count(spark, data_dir):
    pieces_pdf = packed_pieces(spark, data_dir).toPandas()
    assert_contiguous_offsets(pieces_pdf, 2048)
    assert pieces_pdf.sequence_id.nunique() <= pieces_pdf.length.sum() // 2048 + 2
