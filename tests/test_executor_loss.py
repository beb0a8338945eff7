"""Test that shuffle partitioning is deterministic across task retries.

Nondeterministic partitioning drops or duplicates rows when an executor is lost after only part of its shuffle
output has been fetched.
"""

from pyspark.sql import functions as F

from tallyframe.operators import joins
from tallyframe.operators.indexing import index_by_frequency
from tests.support import rows, settings, disable_broadcast_joins


def run_with_executor_loss(spark, build_df):
    """Return a query's sorted rows before and after a simulated executor loss.

    Every other map task's output is unregistered, as Spark does for a lost executor, to force recomputation.
    """
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffle_statuses = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        tracker.shuffleStatuses()
    )
    with disable_broadcast_joins(spark), settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        existing_shuffle_ids = set(shuffle_statuses)
        df = build_df().withColumn("task", F.spark_partition_id())
        before = rows(df)
        for shuffle_id in set(shuffle_statuses) - existing_shuffle_ids:
            status = shuffle_statuses.get(shuffle_id)
            for map_index in range(
                0, status.numAvailableMapOutputs() if status else 0, 2
            ):
                status.removeMapOutput(map_index, block_manager_id)
        return sorted(before), sorted(rows(df))


def test_simulated_executor_loss_detects_nondeterministic_salt(spark):
    salt = F.expr("reflect('java.util.UUID', 'randomUUID')")
    before, after = run_with_executor_loss(
        spark, lambda: spark.range(2000, numPartitions=6).repartition(8, salt)
    )
    assert before != after


def test_salted_join_does_not_drop_or_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 50)
    facts_df = spark.range(2000, numPartitions=6).select(
        "id", F.least(F.col("id"), F.lit(1200)).alias("key")
    )
    lookup_df = spark.range(1500).toDF("key")
    before, after = run_with_executor_loss(
        spark, lambda: joins.lookup_join(facts_df, lookup_df, ["key"])
    )
    assert before == after and len(after) == 2000


def test_distributed_ranking_is_deterministic(spark):
    values_df = spark.range(2000, numPartitions=6).select(
        (F.col("id") % 700).cast("string").alias("value")
    )
    before, after = run_with_executor_loss(
        spark, lambda: index_by_frequency(values_df, {"value": "index"}, limit=5)
    )
    assert before == after and {index for _, index, _ in after} == set(range(700))
