"""Elastic net regression: model fitting and coefficient reporting."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.numeric import is_finite
from tallyframe.ml.training import NoUsableRowsError
from tallyframe.sources.inline import create_inline_df


def filter_valid_points(points: DataFrame, width: int) -> DataFrame:
    """Keep points with a finite ``label`` and exactly ``width`` finite ``features``, converted to a vector."""
    has_valid_features = (F.size("features") == width) & F.forall("features", is_finite)
    valid_df = points.filter(is_finite(F.col("label")) & has_valid_features)
    return valid_df.select("label", array_to_vector("features").alias("features"))


def fit(
    train_df: DataFrame,
    reg_param: float = 0.5,
    l1_ratio: float = 0.75,
    max_iterations: int = 20,
) -> LinearRegressionModel:
    """Fit an elastic net. The normal-equation solver scans the data once and iterates on the aggregated moments."""
    if train_df.isEmpty():
        raise NoUsableRowsError("there are no complete points to fit")
    estimator = LinearRegression(
        solver="normal",
        regParam=reg_param,
        elasticNetParam=l1_ratio,
        maxIter=max_iterations,
    )
    return estimator.fit(train_df)


def build_coefficient_report(
    spark: SparkSession, model: LinearRegressionModel
) -> DataFrame:
    """Return a freshly fitted model's intercept and coefficients, one per row, with training RMSE and R squared."""
    summary = model.summary
    metrics = (
        summary.numInstances,
        summary.rootMeanSquaredError,
        summary.r2 if math.isfinite(summary.r2) else None,
    )
    weights = {
        f"w{index}": weight
        for index, weight in enumerate(model.coefficients.toArray(), start=1)
    }
    rows = [
        (*term, *metrics) for term in ({"intercept": model.intercept} | weights).items()
    ]
    return create_inline_df(
        spark,
        rows,
        "term string, weight double, used_rows bigint, rmse double, r2 double",
    )
