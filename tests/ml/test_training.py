import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from tallyframe.ml.persistence import load_model, publish_model
from tallyframe.ml.training import (
    ROWS_PER_PARTITION_SETTING,
    NoUsableRowsError,
    fit_indexer,
    repartition_deterministically,
)
from tests.support import assert_rows, rows, settings


def test_repartition_is_independent_of_input_order_and_partitioning(spark):
    input_dfs = (
        spark.range(30_000, numPartitions=2),
        spark.range(29_999, -1, -1, numPartitions=11),
    )
    layouts = [
        rows(
            repartition_deterministically(df, "id").select(F.spark_partition_id(), "id")
        )
        for df in input_dfs
    ]
    assert layouts[0] == layouts[1]
    assert len({partition for partition, _ in layouts[0]}) > 1


def test_rows_per_partition_is_configurable(spark):
    with settings(spark, {ROWS_PER_PARTITION_SETTING: "100"}):
        assert (
            repartition_deterministically(spark.range(950), "id").rdd.getNumPartitions()
            == 10
        )
        assert (
            repartition_deterministically(
                spark.range(950), "id", rows_per_partition=250
            ).rdd.getNumPartitions()
            == 4
        )


def test_empty_input_raises_no_usable_rows_error(spark):
    with pytest.raises(NoUsableRowsError):
        repartition_deterministically(spark.range(0), "id")


def test_indexer_breaks_ties_by_code_point_and_can_keep_unseen_values(spark):
    train_df = spark.createDataFrame(
        [("\U0001f600",), ("\uff21",), ("z",), ("z",)], "v string"
    )
    indexer = fit_indexer(train_df, {"v": "index"}, keep_unseen=True)
    indexed_df = indexer.transform(
        train_df.union(spark.createDataFrame([("new",)], "v string"))
    )
    assert dict(rows(indexed_df)) == {"z": 0, "\uff21": 1, "\U0001f600": 2, "new": 3}


def test_load_model_returns_latest_published_model_of_any_type(spark, tmp_path):
    points_df = spark.range(60, numPartitions=1).selectExpr(
        "id", "2.0d * id + 1 AS label"
    )
    assembler = VectorAssembler(inputCols=["id"], outputCol="features")
    regressor = LinearRegression(regParam=0.1)
    cross_validator = CrossValidator(
        estimator=regressor,
        estimatorParamMaps=[{}],
        evaluator=RegressionEvaluator(),
        seed=1,
    )
    features_df = assembler.transform(points_df)
    for estimator, df in [
        (regressor, features_df),
        (Pipeline(stages=[assembler, regressor]), points_df),
        (cross_validator, features_df),
    ]:
        model = estimator.fit(df)
        publish_model(spark, model, str(tmp_path))
        loaded_model = load_model(spark, str(tmp_path))
        assert type(loaded_model) is type(model)
        assert_rows(
            loaded_model.transform(df).select("prediction"),
            model.transform(df).select("prediction"),
        )
