import random
import zlib

import pytest
from pyspark.sql import DataFrame

from tallyframe.llm import sharding
from tallyframe.llm.queries import document_shards
from tallyframe.operators import joins
from tallyframe.sources.inline import create_inline_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, settings, disable_broadcast_joins


def assert_contiguous_slots(sharded_pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


def test_document_shards_are_balanced_colocate_duplicates_and_avoid_python_udfs(
    spark, data_dir, monkeypatch
):
    def check_plan_and_materialize(
        df: DataFrame, purpose: str, materialize=sharding.stored
    ):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert not any(
            operator in plan
            for operator in ("Python", "Arrow", "Pandas", "LogicalRDD", "Cross")
        )
        return materialize(df, purpose)

    monkeypatch.setattr(sharding, "stored", check_plan_and_materialize)
    sharded_pdf = check_plan_and_materialize(
        document_shards(spark, data_dir), "result"
    ).toPandas()
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert shard_sizes.index.tolist() == list(
        range(40)
    ) and shard_sizes.tolist() == pytest.approx([shard_sizes.mean()] * 40, rel=0.03)
    assert sharded_pdf.groupby(["size", "text_crc32"]).shard.nunique().max() == 1
    assert_contiguous_slots(sharded_pdf)


def test_oversized_group_fills_one_shard_and_is_split(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 100)
    documents_df = make_documents_df(
        spark, [(n, generate_text(n % 3 and n, 8)) for n in range(3000)]
    )
    with disable_broadcast_joins(spark):
        sharded = sharding.shard_documents(documents_df, shards=10)
    assert_rows(
        sharded, sharding.shard_documents(documents_df.repartition(7), shards=10)
    )
    sharded = sharded.toPandas()
    shard_sizes, hot_key_sizes = (
        pdf.groupby("shard")["size"].sum()
        for pdf in (sharded, sharded[sharded.doc_id % 3 == 0])
    )
    assert (
        shard_sizes.mean()
        < hot_key_sizes.max()
        <= shard_sizes.max()
        <= 1.03 * shard_sizes.mean()
        and shard_sizes.min() > 0.97 * shard_sizes.mean()
    )


def test_refinement_reduces_edge_cut_of_clustered_graph_within_shard_capacity(spark):
    rng = random.Random(3)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(400)
        for _ in range(2)
    ] + [(1, 9999)]
    nodes_df = create_inline_df(
        spark, [(node, 10) for node in range(400)], "doc_id bigint, size bigint"
    )
    edge_cuts = []
    for rounds in (0, 4):
        sharded_pdf = sharding.assign_shards(
            nodes_df, create_inline_df(spark, edges, "a long, b long"), 4, 0.2, rounds
        ).toPandas()
        shard_by_doc = dict(zip(sharded_pdf.doc_id, sharded_pdf.shard))
        edge_cuts.append(
            sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges[:-1])
        )
        assert len(sharded_pdf) == 400 and sharded_pdf.shard.value_counts().max() <= 120
    assert edge_cuts[1] < 0.5 * edge_cuts[0]


def test_full_shards_swap_documents(spark):
    nodes_df = spark.range(2000).selectExpr("id AS doc_id", "10L AS size")
    edges_df = spark.range(2000).selectExpr("id", "id - id % 4 AS first_id")
    sharded_pdf = sharding.assign_shards(
        nodes_df, edges_df, shards=2, slack=0
    ).toPandas()
    assert sharded_pdf.shard.value_counts().tolist() == [1000, 1000]
    assert (
        sharded_pdf.groupby(sharded_pdf.doc_id // 4).shard.nunique().gt(1).mean() < 0.15
    )


def test_sizes_intermediate_tables_by_row_count_and_skips_queue_when_all_rows_fit(
    spark, monkeypatch
):
    file_counts = []

    def materialize_and_count_files(
        df: DataFrame, purpose: str, materialize=sharding.stored
    ):
        materialized_df = materialize(df, purpose)
        file_counts.append((purpose, len(materialized_df.inputFiles())))
        return materialized_df

    num_tasks = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(sharding, "stored", materialize_and_count_files)
    monkeypatch.setattr(sharding, "ROWS_PER_TASK", 100, raising=False)
    ids_df = spark.range(100 * num_tasks)
    nodes_df = ids_df.selectExpr("id AS doc_id", "10L AS size")
    edges_df = ids_df.selectExpr("id", "id - id % 2 AS first_id")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(4 * num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        sharded_pdf = sharding.assign_shards(
            nodes_df, edges_df, shards=2, slack=0.5
        ).toPandas()
    assert (
        max(count for purpose, count in file_counts if purpose != "sharded-rows")
        == num_tasks
    )
    assert "queue" not in dict(file_counts)
    assert (
        len(sharded_pdf) == 100 * num_tasks
        and sharded_pdf.groupby(sharded_pdf.doc_id // 2).shard.nunique().max() == 1
    )
    assert_contiguous_slots(sharded_pdf)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    sharded_df = sharding.shard_documents(make_documents_df(spark, rows), shards=3)
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows(
        sharded_df.drop("shard", "slot"),
        [(doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded_rows],
    )
    sharded_pdf = sharded_df.toPandas()
    assert (
        sharded_pdf.groupby("text_crc32").shard.nunique() == 1
    ).all() and sharded_pdf.shard.between(0, 2).all()
    assert_contiguous_slots(sharded_pdf)


def test_shards_stay_balanced_with_many_null_ids(spark):
    rows = [(i if i % 3 else None, f"text {i % 899:03}") for i in range(900)]
    sharded_pdf = sharding.shard_documents(
        make_documents_df(spark, rows), shards=10
    ).toPandas()
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        sharded_pdf.doc_id.isna().sum() == 300
        and len(shard_sizes) == 10
        and shard_sizes.max() < 1.03 * shard_sizes.mean()
    )
    assert sharded_pdf.groupby("text_crc32").shard.nunique().max() == 1
