import hashlib

import numpy as np
import pytest

from tallyframe.llm import exact_dedup, queries
from tallyframe.llm.perfect_hash import PerfectHash
from tallyframe.operators import joins
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_rows, connect_duckdb, disable_broadcast_joins


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    digests = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    digests[: count // 2, :3] = 0
    perfect_hash = PerfectHash.of(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(count))
    assert sum(perfect_hash.level_bits) <= 3.5 * count + 256


def test_perfect_hash_rejects_duplicate_digests():
    with pytest.raises(ValueError, match="not distinct"):
        PerfectHash.of(np.ones((2, 4), np.uint64))


def test_exact_copies_matches_reference_sql(spark, any_data_dir):
    with connect_duckdb(any_data_dir) as connection:
        assert_rows(
            queries.exact_copies(spark, any_data_dir),
            connection.sql(queries.EXACT_COPIES_SQL).fetchall(),
        )


def test_incremental_dedup_prefers_history_and_deduplicates_within_batch(
    spark, tmp_path, monkeypatch
):
    history = make_documents_df(spark, [(i, f"old {i % 100}") for i in range(200)])
    exact_dedup.build_index(history, digests_per_shard=30).write.parquet(
        f"{tmp_path}/index"
    )
    new_rows = [(1000 + i, f"OLD {i}") for i in range(400)] + [(2000, "old 399")]
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 30)
    marked_df = exact_dedup.mark_duplicates_with_index(
        make_documents_df(spark, new_rows),
        spark.read.parquet(f"{tmp_path}/index"),
        history,
    )
    expected = [(1000 + i, 100 + i, False, True) for i in range(100)]
    expected += [
        (doc_id, doc_id, True, False) for doc_id in [*range(1100, 1399), 2000]
    ] + [(1399, 2000, False, False)]
    assert_rows(marked_df.select("doc_id", "keep_id", "kept", "in_history"), expected)


@pytest.mark.parametrize(
    "archive", [[], [(1, "edited since")]], ids=["winner is gone", "winner has changed"]
)
def test_raises_when_indexed_document_is_missing_or_modified(spark, archive):
    index = exact_dedup.build_index(make_documents_df(spark, [(1, "text")]))
    with pytest.raises(exact_dedup.StaleIndexError):
        exact_dedup.mark_duplicates_with_index(
            make_documents_df(spark, [(2, "text")]),
            index,
            make_documents_df(spark, archive),
        )


def test_marks_duplicates_in_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (None, "word"), (5, "another text under a used id")]
    digests = [
        hashlib.sha256((text or "").encode().lower()).hexdigest() for _, text in rows
    ]
    expected = []
    for (doc_id, _), digest in zip(rows, digests):
        group_ids = [
            other_id
            for (other_id, _), other_digest in zip(rows, digests)
            if other_digest == digest
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    assert_rows(
        exact_dedup.mark_exact_duplicates(make_documents_df(spark, rows)).drop(
            "in_history"
        ),
        expected,
    )


def test_salting_skewed_group_preserves_all_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 50)
    rows = [(i, "hot" if i % 3 == 0 else str(i)) for i in range(900)]
    with disable_broadcast_joins(spark):
        marked_df = exact_dedup.mark_exact_duplicates(
            make_documents_df(spark, rows)
        ).select("doc_id", "keep_id", "group_size")
        assert_rows(
            marked_df,
            [
                (doc_id, 897, 300) if text == "hot" else (doc_id, doc_id, 1)
                for doc_id, text in rows
            ],
        )


def test_rows_sharing_an_id_are_deduplicated_by_text(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)
    rows = [
        (1, "a"),
        (1, "b"),
        (2, "A"),
        (3, None),
        (3, ""),
        (None, "B"),
        (None, "Own"),
        *[(None, "own")] * 100,
    ]
    expected = [(1, "b"), (2, "A"), (3, ""), (None, "Own")]
    with disable_broadcast_joins(spark):
        assert_rows(
            exact_dedup.drop_exact_duplicates(make_documents_df(spark, rows)).select(
                "doc_id", "text"
            ),
            expected,
        )
