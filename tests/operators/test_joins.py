import pytest
from pyspark.sql import functions as F

from tallyframe.operators import joins
from tallyframe.operators.joins import lookup_join
from tallyframe.sources.inline import create_inline_df
from tests.support import (
    assert_rows,
    get_executed_plan,
    settings,
    disable_broadcast_joins,
)

FACTS = (
    [(1, "x", i % 7) for i in range(40)]
    + [(None, "x", 0)] * 9
    + [(2, None, 0), (3, "x", 0)] * 5
)
LOOKUP = [(1, "x", "a"), (1, "x", "b"), (None, "x", "c"), (2, None, "d"), (4, "x", "e")]


def nested_loop_join(how):
    for fact_row in FACTS:
        labels = [
            lookup_row[2] for lookup_row in LOOKUP if lookup_row[:2] == fact_row[:2]
        ]
        if how in ("inner", "left"):
            yield from (
                (*fact_row, label) for label in labels or [None] * (how == "left")
            )
        elif bool(labels) == (how == "left_semi"):
            yield fact_row


@pytest.fixture
def sides(spark):
    facts_df = create_inline_df(spark, FACTS, "k int, p string, n int")
    return facts_df, create_inline_df(spark, LOOKUP, "k int, p string, label string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_shuffle_joins_match_nested_loop_join(
    spark, sides, how, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 4)
    assert_rows(lookup_join(*sides, ["k", "p"], how), list(nested_loop_join(how)))
    with disable_broadcast_joins(spark):
        assert_rows(lookup_join(*sides, ["k", "p"], how), list(nested_loop_join(how)))


def test_preserves_rows_when_hot_keys_exceed_limit(spark, sides, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 2)
    with disable_broadcast_joins(spark):
        assert_rows(lookup_join(*sides, ["k", "p"]), list(nested_loop_join("inner")))


def test_small_lookup_avoids_shuffling_fact_table(sides):
    assert "hashpartitioning" not in get_executed_plan(lookup_join(*sides, ["k", "p"]))


def test_skewed_duplicate_rows_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 100)
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("id")
    facts_df = spark.range(60_000, numPartitions=48).select(skewed_key)
    with disable_broadcast_joins(spark), settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = lookup_join(facts_df, spark.range(60_000), ["id"])
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 0.2 * 60_000


def test_materializing_makes_small_aggregate_of_large_table_broadcastable(spark):
    summary_df = spark.range(5_000_000).groupBy((F.col("id") % 3).alias("k")).count()
    materialized_df = joins.materialize_if_large(summary_df)
    assert not joins.fits_broadcast(summary_df) and joins.fits_broadcast(
        materialized_df
    )
    assert_rows(materialized_df, summary_df)


def test_rejects_unsupported_join_type(sides):
    with pytest.raises(ValueError, match="unsupported"):
        lookup_join(*sides, ["k"], "full")
