import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tallyframe.llm import decontamination, qgram_filter
from tallyframe.llm.decontamination import drop_contaminated, find_leaks
from tallyframe.llm.qgram_filter import MatchRule, PassageIndex
from tallyframe.llm.queries import benchmark_leaks, read_benchmark
from tallyframe.sources.inline import create_inline_df
from tallyframe.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

# Synthetic benchmark items.
BENCHMARK_ITEMS = [generate_text(seed, 50) for seed in (101, 102, 103)]


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_inline_df(spark, rows, "item_id bigint, text string")
    )


def min_substring_edit_distances(passage, texts):
    """Return the minimum edit distance from ``passage`` to any substring of each text, using the full DP table."""
    code_points = np.array(texts).view(np.uint32).reshape(len(texts), -1).T
    offsets = np.arange(len(code_points) + 1, dtype=np.int16)[:, None]
    costs = np.zeros((len(offsets), len(texts)), np.int16)
    for passage_char in map(ord, passage):
        partial_costs = np.concatenate(
            [
                costs[:1] + 1,
                np.minimum(costs[1:] + 1, costs[:-1] + (code_points != passage_char)),
            ]
        )
        costs = np.minimum.accumulate(partial_costs - offsets) + offsets
    return costs.min(axis=0)


def edited(text, num_edits, rng, alphabet):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(30, 7, 0.2, 4, 8), MatchRule(12, 12, 0.0, 5, 5)]
)
@pytest.mark.parametrize("alphabet", ["ab", "abcdefg"])
def test_qgram_filter_matches_brute_force_alignment(rule, alphabet, monkeypatch):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", 500)
    rng = random.Random(5)
    passage_chars = rule.passage_chars
    items = [
        "".join(rng.choices(alphabet, k=length))
        for length in (3, rule.min_chars, passage_chars - 1, 2 * passage_chars + 3)
    ]
    items.append("a" * (passage_chars + 1))
    texts = [
        edited(
            rng.choice(["", "a" * 9]) + item[rng.randint(0, 4) :] + "b" * (edits % 9),
            edits,
            rng,
            alphabet,
        )
        for item in items
        for edits in range(0, len(item) // 3 + 2, 1 + len(item) // 40)
    ]
    passages = [
        item[start : start + length]
        for item in items
        if len(item) >= rule.min_chars
        for length in sorted(
            {min(len(item), passage_chars), min(len(item), rule.excerpt_chars)},
            reverse=True,
        )
        for start in range(len(item) - length + 1)
    ]
    min_distances = {
        passage: min_substring_edit_distances(passage, texts)
        for passage in set(passages)
    }
    distances = (
        (t, p, min_distances[passages[p]][t])
        for t, p in np.ndindex(len(texts), len(passages))
    )
    expected = [
        (t, p, edits)
        for t, p, edits in distances
        if edits <= rule.edit_budget(len(passages[p]))
    ]
    assert (
        expected
        and list(zip(*PassageIndex(pa.array(items), rule).search(pa.array(texts))))
        == expected
    )


def test_finds_passage_at_any_offset_in_item():
    item = BENCHMARK_ITEMS[0].replace(" ", "")
    # Inject all ten edits in the middle so that no shorter excerpt matches within its own edit budget.
    mutated = [
        f"{item[start : start + 45]}{'x' * 10}{item[start + 55 : start + 100]}"
        for start in range(40)
    ]
    excerpts = [item[start : start + 60] for start in range(40)]
    texts = [
        f"{'z' * 30}{snippet}{'z' * 30}"
        for snippet in (*mutated, *excerpts, item[7:60])
    ]
    matches = PassageIndex(pa.array([item]), MatchRule()).search(pa.array(texts))
    assert set(matches.texts) == set(range(80))


@pytest.mark.parametrize(
    "block_chars", [10**6, 300], ids=["one block", "several blocks"]
)
def test_detects_contamination_among_edge_case_rows(spark, block_chars):
    contaminated = [
        (20, f"{generate_text(20, 90_000)} {BENCHMARK_ITEMS[0]}"),
        (
            21,
            f"{BENCHMARK_ITEMS[1].upper().replace(' ', '!!  ')}\n{BENCHMARK_ITEMS[2]}",
        ),
        (
            22,
            "".join(
                "x" if pos % 25 == 12 else char
                for pos, char in enumerate(BENCHMARK_ITEMS[0])
            ),
        ),
        (23, f"{generate_text(23, 50)} {BENCHMARK_ITEMS[1][30:160]}"),
        (24, f"{BENCHMARK_ITEMS[0][:60]} {generate_text(24, 50)}"),
    ]
    clean = [
        *EDGE_CASE_ROWS,
        (25, " ".join(reversed(BENCHMARK_ITEMS[2].split()))),
        (26, f"{BENCHMARK_ITEMS[0][:45]} {generate_text(24, 50)}"),
    ]
    documents = make_documents_df(spark, contaminated + clean)
    benchmark = make_benchmark_df(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS[:2]),
            (0, BENCHMARK_ITEMS[0]),
            (None, BENCHMARK_ITEMS[2]),
            (4, None),
            (5, "word"),
        ],
    )

    result = find_leaks(documents, benchmark, block_chars=block_chars).collect()
    assert len(result) == len(contaminated + clean)
    leaks_by_doc = {
        doc_id: [(item_id, edits, coverage == 1) for item_id, edits, coverage in leaks]
        for doc_id, leaks in result
        if leaks
    }
    assert leaks_by_doc == {
        20: [(0, 0, True)],
        21: [(None, 0, True), (1, 0, True)],
        22: [(0, 2, True)],
        23: [(1, 0, False)],
        24: [(0, 0, False)],
    }
    assert_rows(
        drop_contaminated(documents, benchmark, block_chars=block_chars),
        make_documents_df(spark, clean),
    )


def test_indexes_are_built_on_executors_from_bounded_blocks(spark, monkeypatch):
    def build_checked_index(items, rule):
        if TaskContext.get() is None or len(items) > 2:
            raise RuntimeError("an index is built outside a task, or is too large")
        return PassageIndex(items, rule)

    monkeypatch.setattr(decontamination, "PassageIndex", build_checked_index)
    benchmark = make_benchmark_df(
        spark, enumerate(item[:180] for item in BENCHMARK_ITEMS)
    )
    result = find_leaks(
        make_documents_df(spark, [(1, " ".join(BENCHMARK_ITEMS))]),
        benchmark,
        block_chars=400,
    )
    assert [leak.item_id for leak in result.first().leaks] == [0, 1, 2]


@pytest.mark.parametrize("items", [[], [(1, "")]], ids=["no items", "no passages"])
def test_empty_benchmark_or_corpus_has_no_leaks(spark, items):
    assert_rows(
        find_leaks(
            make_documents_df(spark, [(1, BENCHMARK_ITEMS[0])]),
            make_benchmark_df(spark, items),
        ),
        [(1, [])],
    )
    assert (
        find_leaks(
            make_documents_df(spark, []),
            make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
        ).collect()
        == []
    )


def test_flags_every_dataset_document_containing_a_full_benchmark_item(spark, data_dir):
    items = [row.text.lower() for row in read_benchmark(spark, data_dir).collect()]
    result = (
        benchmark_leaks(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .toPandas()
    )
    contains_item = result.text.map(
        lambda text: any(item in text.lower() for item in items)
    )
    assert (
        contains_item.sum() > 10
        and result.contaminated[contains_item].all()
        and result.contaminated[~contains_item].mean() < 0.005
    )
