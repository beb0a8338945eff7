"""Apply pandas functions to a DataFrame of any size, one batch at a time on the executors."""

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_batches(
    df: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each batch of rows. It may return any number of rows matching ``schema``.

    The pandas DataFrames are Arrow-backed. ``mapInPandas`` would convert an integer column containing nulls
    to floats, losing precision beyond 2^53.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply_func(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = func(batch.to_pandas(types_mapper=pd.ArrowDtype))
            yield from pa.Table.from_pandas(
                result, arrow_schema, preserve_index=False, nthreads=1
            ).to_batches()

    return df.mapInArrow(apply_func, schema)
