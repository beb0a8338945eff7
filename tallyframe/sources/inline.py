"""Create small DataFrames from in-memory data."""

from collections.abc import Iterable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_inline_df(
    spark: SparkSession, rows: Iterable[Sequence] | pd.DataFrame, schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows``, given as tuples or as a pandas DataFrame.

    Converting through Arrow embeds the rows in the query plan, so Spark knows their size and can broadcast
    them. A plain list has no size statistics, so Spark would shuffle the other side of a join.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    if isinstance(rows, pd.DataFrame):
        arrow_table = pa.Table.from_pandas(rows, arrow_schema, preserve_index=False)
    else:
        arrow_table = pa.Table.from_pylist(
            [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
            arrow_schema,
        )
    return spark.createDataFrame(arrow_table, spark_schema)
