"""Summary statistics for numeric columns. Each uses one global aggregation, so each task emits a single row."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from tallyframe.functions.numeric import correlation, sum_or_zero


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with the count, mean, sample standard deviation, min and max, ignoring nulls.

    Unlike ``DataFrame.describe``, this returns numbers rather than strings.
    """

    def build_stats_struct(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return df.agg(F.array(*map(build_stats_struct, columns)).alias("summaries")).select(
        F.inline("summaries")
    )


def compute_correlation_stats(df: DataFrame, x: str, y: str) -> DataFrame:
    """Compute the correlation and sample covariance of two columns over rows where both are non-null.

    ``correlation_nulls_as_zero`` matches ``DataFrame.corr``, which treats null as 0. Compare it with
    ``correlation`` to see how much missing values bias that result.
    """
    x_col, y_col = F.col(x), F.col(y)
    return df.agg(
        F.count_if(x_col.isNotNull() & y_col.isNotNull()).alias("pairs"),
        correlation(x_col, y_col).alias("correlation"),
        F.covar_samp(x_col, y_col).alias("covariance"),
        correlation(F.zeroifnull(x_col), F.zeroifnull(y_col)).alias(
            "correlation_nulls_as_zero"
        ),
    )


def numeric_means(df: DataFrame) -> DataFrame:
    """Return one row with the mean of each numeric column, named ``avg_<column>``."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.agg(*(F.avg(name).alias(f"avg_{name}") for name in numeric_columns))


def filter_map_sum(
    df: DataFrame,
    column: str,
    keep: Callable[[Column], Column],
    transform: Callable[[Column], Column],
) -> DataFrame:
    """Count the non-null values matching ``keep`` (``kept``) and sum them after ``transform`` (``total``).

    Both callables build column expressions, so no rows are sent to Python. Integers are widened to 64 bits first.
    """
    value = F.col(column).cast("bigint") if _is_integral(df, column) else F.col(column)
    filtered_df = df.filter(value.isNotNull() & keep(value))
    return filtered_df.agg(
        F.count("*").alias("kept"), sum_or_zero(transform(value)).alias("total")
    )


def filter_above_average(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is strictly greater than its mean. Exact for integers of any size."""
    if _is_integral(df, column):
        # For an integer x, x > mean is equivalent to x > floor(mean), which avoids floating-point arithmetic.
        total = F.sum(F.col(column).cast("decimal(28,0)"))
        count = F.count(column)
        threshold = F.when(
            count > 0, F.call_function("div", total - F.pmod(total, count), count)
        )
    else:
        # Clamp to the minimum: rounding error can push the mean of identical values below that value.
        threshold = F.greatest(F.avg(column), F.min(column))
    return df.filter(F.col(column) > df.agg(threshold).scalar())


def _is_integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)
