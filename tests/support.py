"""Helpers for building small test DataFrames and comparing results."""

import math
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyframe.sources.tables import SCHEMAS, table_path

_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def make_table(spark: SparkSession, table_name: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling omitted columns with null."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    assert all(record.keys() <= set(schema.names) for record in records)
    return spark.createDataFrame(
        [tuple(map(record.get, schema.names)) for record in records], schema
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def assert_rows(
    actual: DataFrame | list, expected: DataFrame | list, ordered: bool = False
) -> None:
    """Assert that rows match, using a relative tolerance of 1e-9 for floats and exact equality otherwise."""
    actual, expected = (
        rows(side) if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:10]}"
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, table_name)).create_view(
            table_name
        )
    return connection


def assert_matches_sql(result_df: DataFrame, sql_file: Path, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql_file`` in DuckDB.

    Row order is checked only if the query has a top-level (unindented) ``ORDER BY``.
    """
    sql = sql_file.read_text()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(
            result_df,
            expected.fetchall(),
            ordered=bool(re.search("^ORDER BY", sql, re.MULTILINE)),
        )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.split(r"^\+- == Initial Plan ==", plan, flags=re.MULTILINE)[0]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def disable_broadcast_joins(spark: SparkSession):
    """Temporarily disable automatic broadcast joins to simulate large tables."""
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]
