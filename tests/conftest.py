"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallyframe.sources.tables import SCHEMAS, table_path
from tests.hostile import inject_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # With hundreds of tiny queries, code compilation and call-site capture dominate the run time.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must not depend on the session time zone, so use one far from UTC.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory) -> str:
    """Return a directory where every table has its schema but no rows."""
    output_dir = str(tmp_path_factory.mktemp("empty"))
    for table_name in SCHEMAS:
        pq.write_table(
            pq.read_schema(table_path(data_dir, table_name)).empty_table(),
            table_path(output_dir, table_name),
        )
    return output_dir


@pytest.fixture(scope="session")
def hostile_dir(data_root, tmp_path_factory) -> str:
    """Return a directory of the smallest-scale tables with edge-case values injected into every column."""
    output_dir = str(tmp_path_factory.mktemp("hostile"))
    for table_name in (*SCHEMAS, "pages", "benchmark", "labels", "conversations"):
        source_table = pq.read_table(table_path(str(data_root / "sf0.001"), table_name))
        pq.write_table(
            inject_edge_cases(table_name, source_table),
            table_path(output_dir, table_name),
        )
    return output_dir


@pytest.fixture(scope="session", params=["sf0.01", "odd", "hostile", "empty"])
def any_data_dir(request, data_root, hostile_dir, empty_dir) -> str:
    """Parametrize over four datasets: regular data, nulls and duplicates, edge-case values, and empty tables."""
    generated_dirs = {"hostile": hostile_dir, "empty": empty_dir}
    if request.param in generated_dirs:
        return generated_dirs[request.param]
    if request.param == "odd" and not (data_root / "odd").exists():
        pytest.skip("this data folder has no odd tables")
    return str(data_root / request.param)
