"""Missing value imputation for numeric columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_mean(df: DataFrame, column: str, digits: int | None = None) -> DataFrame:
    """Return a single row with the column's ``mean``, rounded half to even if ``digits`` is given."""
    mean = F.avg(column)
    return df.agg((mean if digits is None else F.bround(mean, digits)).alias("mean"))


def impute_mean(df: DataFrame, column: str, digits: int | None = None) -> DataFrame:
    """Replace nulls with ``column_mean``, using a scalar subquery to avoid joining or shuffling the rows."""
    return df.withColumn(
        column, F.coalesce(column, column_mean(df, column, digits).scalar())
    )
