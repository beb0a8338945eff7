"""Click-through rate (CTR) model queries over the ``ctr_examples`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.ctr import baseline
from tallyframe.sources.folders import create_scratch_dir
from tallyframe.sources.tables import read_table


def ctr_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE and R squared of a baseline that predicts the mean CTR by video and pricing flags."""
    return baseline.evaluate_group_mean_baseline(_read_examples(spark, data_dir))


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ctr_examples")
