"""Exact quantiles that, unlike Spark's ``percentile``, do not collect all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import null_safe_join

# Each bucket has a relative width of 0.27%. Doubles span about 2,100 powers of two on either side of zero, so a
# group has at most 1.1 million buckets regardless of row count. Real data has a few thousand.
BUCKETS_PER_DOUBLING = 256
_MIN_EXPONENT = -1075


def exact_quantile(
    df: DataFrame, column: str, level: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``mean`` and the ``quantile`` at ``level`` of a column's non-null values, per ``by`` group.

    The quantile is linearly interpolated at position ``level * (n - 1)`` of the sorted values. A histogram
    locates the one or two buckets containing that position, and only their distinct values are sorted.
    Without ``by``, the result has exactly one row, even for empty input.

    Buckets are log-scaled, which suits rates, prices and counts. Values with the same leading digits, such
    as timestamps, would fall into one bucket, so subtract their common offset first.
    """
    if not 0 <= level <= 1:
        raise ValueError(f"level must lie between 0 and 1, not {level}")
    bucketed_df = (
        df.filter(F.col(column).isNotNull())
        .select(*by, F.col(column).cast("double").alias("_value"))
        .withColumn("_band", _band(F.col("_value")))
    )
    value_counts = bucketed_df.groupBy(*by, "_band", "_value").agg(
        F.count("*").alias("_copies")
    )
    candidates = null_safe_join(
        value_counts, _find_quantile_buckets(bucketed_df, level, by), [*by, "_band"]
    )

    bucket_window = Window.partitionBy(*by, "_band").orderBy("_value")
    ranked_df = candidates.withColumn(
        "_last_rank", F.col("_first_rank") + F.sum("_copies").over(bucket_window) - 1
    )
    lower = F.min(F.when(F.col("_last_rank") >= F.floor("_position"), F.col("_value")))
    upper = F.min(F.when(F.col("_last_rank") >= F.ceil("_position"), F.col("_value")))
    fraction = F.min(F.col("_position") - F.floor("_position"))
    return ranked_df.groupBy(*by).agg(
        F.min("_mean").alias("mean"),
        F.when(lower == upper, lower)
        .otherwise(lower + fraction * (upper - lower))
        .alias("quantile"),
    )


def _band(value: Column) -> Column:
    """Return a log-scale bucket key that is monotonically non-decreasing in ``value``."""
    bucket_index = F.floor(
        (F.log2(F.abs(value)) - _MIN_EXPONENT) * BUCKETS_PER_DOUBLING
    )
    return F.when(value == 0, 0.0).otherwise(F.signum(value) * bucket_index)


def _find_quantile_buckets(
    bucketed_df: DataFrame, level: float, by: Sequence[str]
) -> DataFrame:
    """Return the buckets that bracket each group's quantile position, with the rank of their first value."""
    # The window has one row per bucket, so Spark's single-partition warning is harmless here.
    group_window = Window.partitionBy(*by)
    cumulative_count = F.sum("_rows").over(group_window.orderBy("_band"))
    total_count = F.sum("_rows").over(group_window)
    return (
        bucketed_df.groupBy(*by, "_band")
        .agg(F.count("*").alias("_rows"), F.sum("_value").alias("_sum"))
        .select(
            *by,
            "_band",
            (cumulative_count - F.col("_rows")).alias("_first_rank"),
            cumulative_count.alias("_next_rank"),
            (level * (total_count - 1)).alias("_position"),
            (F.sum("_sum").over(group_window) / total_count).alias("_mean"),
        )
        .filter(
            (F.col("_first_rank") <= F.ceil("_position"))
            & (F.col("_next_rank") > F.floor("_position"))
        )
    )
