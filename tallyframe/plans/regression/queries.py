"""Linear regression queries over the ``regression_points`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.regression import elastic_net
from tallyframe.sources.tables import read_table


def elastic_net_regression(
    spark: SparkSession, data_dir: str, num_features: int = 10
) -> DataFrame:
    """Fit an elastic net on all valid points and return its coefficients with the training RMSE and R squared."""
    valid_df = elastic_net.filter_valid_points(
        read_table(spark, data_dir, "regression_points"), num_features
    )
    return elastic_net.build_coefficient_report(spark, elastic_net.fit(valid_df))
