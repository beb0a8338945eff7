import random

import numpy as np
import pytest
import xxhash

from tallyframe.llm import simhash
from tallyframe.llm.bit_slices import find_close_pairs
from tallyframe.llm.components import connected_components
from tallyframe.llm.hamming_tiles import table_masks, assign_tiles
from tallyframe.llm.queries import simhash_components
from tallyframe.sources.inline import create_inline_df
from tallyframe.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, disable_broadcast_joins


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(ids, fingerprints, radius=4):
    """Return the minimum ID in each row's connected component, using all-pairs Hamming distances."""
    hashes = np.array(fingerprints, np.uint64)
    adjacency, labels = np.bitwise_count(hashes[:, None] ^ hashes) <= radius, np.arange(
        len(ids)
    )
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(ids)).min(
            axis=1, initial=len(ids)
        ),
        labels,
    ):
        labels = new_labels
    components = [
        [ids[row] for row in np.flatnonzero(labels == label) if ids[row] is not None]
        for label in labels
    ]
    return [min(member_ids, default=None) for member_ids in components]


def make_clustered_fingerprints(count):
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        fingerprints.append(
            rng.choice([rng.getrandbits(64), fingerprints[1], rng.choice(fingerprints)])
            ^ flip_mask
        )
    return np.array(fingerprints, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 31])
def test_find_close_pairs_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints(400)
    bucket_ends = np.repeat([1, 64, 130, 131, 400], [1, 63, 66, 1, 269])
    close_pairs = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    ).tolist()
    actual = [
        list(pair)
        for batch in find_close_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [[i, j] for i, j in close_pairs if i < j < bucket_ends[i]]


@pytest.mark.parametrize("count", [10, 10**8, 10**10, 10**12])
def test_close_fingerprints_share_a_bucket_at_any_corpus_size(count):
    masks = table_masks(count, 4)
    rng = random.Random(1)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flip_mask & mask == 0 for mask in masks)


def test_skewed_buckets_preserve_connected_components(spark):
    fingerprints = make_clustered_fingerprints(900)
    fingerprints_df = create_inline_df(
        spark,
        enumerate(fingerprints.view(np.int64).tolist()),
        "doc_id bigint, fingerprint bigint",
    )
    with disable_broadcast_joins(spark):
        components_df = simhash.link_fingerprints(
            fingerprints_df.repartition(3), tile_rows=32
        ).select("doc_id", "component_id")
        assert_rows(
            components_df,
            list(enumerate(brute_force_components(range(900), fingerprints))),
        )


def test_tiles_are_bounded_and_cover_all_close_pairs_in_large_group(spark):
    rng = np.random.default_rng(4)
    fingerprints = np.unique(
        np.concatenate([rng.integers(0, 2**28, 2500) << 30, np.arange(300) - 2**62])
    )
    fingerprints_df = create_inline_df(
        spark, zip(fingerprints.tolist()), "fingerprint bigint"
    )
    tiles_pdf = assign_tiles(fingerprints_df, radius=4, tile_rows=100).toPandas()
    tile_sizes = tiles_pdf.tile.value_counts()
    tiles_by_fingerprint = tiles_pdf.groupby("fingerprint").tile.agg(set).tolist()
    assert tile_sizes.max() < 150 and (tile_sizes**2).sum() < len(fingerprints) ** 2
    close_pairs = np.argwhere(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64)) <= 4
    )
    assert all(
        tiles_by_fingerprint[i] & tiles_by_fingerprint[j] for i, j in close_pairs
    )


def test_long_chain_forms_single_component(spark):
    edges = [(node, node + 1) for node in range(40)] + [(50, 50), (61, 60), (60, 61)]
    components_df = connected_components(
        create_inline_df(spark, edges, "a long, b long")
    )
    assert_rows(components_df, [*((node, 0) for node in range(1, 41)), (61, 60)])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    expected = list(
        zip(ids, signed_fingerprints, brute_force_components(ids, fingerprints))
    )
    assert_rows(simhash.find_near_duplicates(make_documents_df(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    groups = [
        [
            f"{generate_text(seed, 6000)} {generate_text(variant, 5)}"
            for variant in range(5)
        ]
        for seed in range(4)
    ]
    fingerprints = [plain_fingerprint(text) for group in groups for text in group]
    assert (
        len(set(fingerprints)) > 4
        and brute_force_components(range(20), fingerprints)
        == [0] * 5 + [5] * 5 + [10] * 5 + [15] * 5
    )
    ids_by_group = [[1, 1, 1, 1, 2], [2, 3, None, None, 3], [None] * 5, [1] * 5]
    rows = [
        row
        for doc_ids, group in zip(ids_by_group, groups)
        for row in zip(doc_ids, group)
    ]
    group_by_text = {
        text: group_index for group_index, group in enumerate(groups) for text in group
    }
    deduplicated_rows = simhash.drop_near_duplicates(
        make_documents_df(spark, rows)
    ).collect()
    assert sorted(
        (group_by_text[row.text], row.doc_id) for row in deduplicated_rows
    ) == [(0, 1), (1, 2), (2, None), (3, 1)]


def test_documents_table_components_match_brute_force(spark, data_dir):
    ids, texts = zip(*read_table(spark, data_dir, "documents").collect())
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        brute_force_components(ids, fingerprints),
    )
    assert_rows(simhash_components(spark, data_dir), list(expected))
