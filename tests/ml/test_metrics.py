import numpy as np
import pytest
from pyspark.ml.evaluation import (
    ClusteringEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tallyframe.ml import metrics
from tallyframe.ml.silhouette import with_silhouette
from tests.support import assert_rows, rows


def test_regression_metrics_match_mllib(spark):
    pairs = np.random.default_rng(0).normal(size=(200, 2)).cumsum(axis=1).tolist()
    scored_df = spark.createDataFrame(pairs, "label double, prediction double")
    expected = tuple(
        RegressionEvaluator(metricName=name).evaluate(scored_df)
        for name in ("rmse", "r2")
    )
    assert_rows(scored_df.agg(metrics.rmse("label"), metrics.r2("label")), [expected])


def test_r2_is_null_for_a_constant_label(spark):
    scored_df = spark.range(1000, numPartitions=7).selectExpr(
        "double(0.1) AS label", "double(id) AS prediction"
    )
    assert rows(scored_df.agg(metrics.r2("label"))) == [(None,)]


def test_classification_metrics_match_mllib(spark):
    # Class 3 appears only as a label, and class 4 only as a prediction.
    pairs = np.random.default_rng(0).integers(3, size=(200, 2)).astype(
        float
    ).tolist() + [[3.0, 0.0], [1.0, 4.0]]
    scored_df = spark.createDataFrame(pairs, "label double, prediction double")
    accuracy, f1 = (
        MulticlassClassificationEvaluator(metricName=name).evaluate(scored_df)
        for name in ("accuracy", "f1")
    )
    expected = (202, round(202 * accuracy), accuracy, 1 - accuracy, f1)
    assert_rows(metrics.classification_metrics(scored_df, "label"), [expected])


def test_with_test_metric_uses_only_test_split(spark):
    scored_df = spark.createDataFrame(
        [("train", 1, 0), ("test", 1, 1)], "split string, label int, prediction int"
    )
    accuracy_df = metrics.with_test_metric(
        scored_df, "accuracy", metrics.accuracy("label")
    )
    assert rows(accuracy_df.select("accuracy")) == [(1.0,), (1.0,)]


def pairwise_silhouettes(points):
    for i, (cluster, *point) in enumerate(points):
        distances = {}
        for other_cluster, *other_point in points[:i] + points[i + 1 :]:
            distances.setdefault(other_cluster, []).append(
                sum((p - q) ** 2 for p, q in zip(point, other_point))
            )
        intra_cluster_distances = distances.pop(cluster, None)
        a = np.mean(intra_cluster_distances or [0])
        b = min(map(np.mean, distances.values()))
        yield cluster, *point, (
            0.0
            if intra_cluster_distances is None or a == b
            else float((b - a) / max(a, b))
        )


@pytest.mark.parametrize("clusters_per_pass", [100, 2])
def test_silhouettes_match_pairwise_definition(spark, clusters_per_pass):
    rng = np.random.default_rng(2)
    points = [(i % 4, *(rng.normal(size=2) + i % 4).tolist()) for i in range(40)]
    points += [points[0], (9, 30.0, 30.0)]
    points_df = spark.createDataFrame(points, "prediction int, x double, y double")
    scored_df = with_silhouette(points_df, "prediction", ["x", "y"], clusters_per_pass)
    assert_rows(scored_df, list(pairwise_silhouettes(points)))
    features_df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        points_df
    )
    assert scored_df.agg(F.avg("score")).first()[0] == pytest.approx(
        ClusteringEvaluator().evaluate(features_df)
    )


@pytest.mark.parametrize(
    ("clusters", "score"), [([1] * 3 + [2] * 7, 0.0), ([1, 1], None)]
)
def test_silhouettes_of_identical_points(spark, clusters, score):
    points_df = spark.createDataFrame(
        [(cluster, 0.1) for cluster in clusters], "c int, x double"
    )
    assert {row.score for row in with_silhouette(points_df, "c", ["x"]).collect()} == {
        score
    }
