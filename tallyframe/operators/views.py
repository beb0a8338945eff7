"""SQL queries over DataFrames registered as temporary views."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def query_views(
    spark: SparkSession,
    sql: str,
    views: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``views`` as temporary views, replacing any with the same name, and run ``sql``.

    ``parameters`` are bound to the query's ``:name`` markers, so they need no quoting.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(parameters or {}))
