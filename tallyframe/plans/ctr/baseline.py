"""Baseline for the CTR models: predict the mean click-through rate of training ads in the same group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numeric import is_finite
from tallyframe.plans.ctr.model import LABEL
from tallyframe.sources.folders import checkpoint


def evaluate_group_mean_baseline(
    examples: DataFrame, group_cols: Sequence[str] = ("has_video", "is_cpc")
) -> DataFrame:
    """Compute the RMSE and R squared of the group-mean baseline for each ``source_file``.

    Groups with no training rows fall back to the global training mean. Ads in a group share one prediction, so
    the error can be derived from the group's count, mean and variance with a single scan and no join.
    """
    group_stats = checkpoint(
        examples.filter(is_finite(F.col(LABEL)))
        .groupBy("source_file", *group_cols)
        .agg(
            F.count("*").alias("rows"),
            F.avg(LABEL).alias("mean"),
            F.var_pop(LABEL).alias("variance"),
            F.min(LABEL).alias("lowest"),
            F.max(LABEL).alias("highest"),
        )
    )
    row_count, mean = F.col("rows"), F.col("mean")
    train_count = F.when(F.col("source_file") == "train", row_count)
    group_window = Window.partitionBy(*group_cols)
    file_window = Window.partitionBy("source_file")
    global_mean = group_stats.agg(
        F.sum(train_count * mean) / F.sum(train_count)
    ).scalar()
    predictions = group_stats.withColumns(
        {
            "similar_mean": F.sum(train_count * mean).over(group_window)
            / F.sum(train_count).over(group_window),
            "file_mean": F.sum(row_count * mean).over(file_window)
            / F.sum(row_count).over(file_window),
        }
    ).withColumn("prediction", F.coalesce("similar_mean", global_mean))

    ss_residual, ss_total = (
        F.sum(row_count * (F.col("variance") + (mean - F.col(name)) ** 2))
        for name in ("prediction", "file_mean")
    )
    return predictions.groupBy("source_file").agg(
        F.sum(row_count).alias("scored_rows"),
        F.sqrt(ss_residual / F.sum(row_count)).alias("rmse"),
        F.when(
            F.min("lowest") < F.max("highest"), 1 - F.try_divide(ss_residual, ss_total)
        ).alias("r2"),
    )
