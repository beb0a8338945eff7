"""Helpers for Hadoop-compatible file systems and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast if any output path exists, before the job does any work or writes partial results."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists and will not be overwritten")


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_note(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Write a small file from the driver without running a Spark job. Fail if the file already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content.encode() if isinstance(content, str) else content)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 text file written by ``write_note``."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_data_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the data files under ``path``, excluding marker and checksum files."""
    return _list_data_files(spark, path).agg(F.sum("length")).first()[0] or 0


def compute_listing_digest(spark: SparkSession, path: str) -> int:
    """Hash the file metadata under ``path`` to detect added, removed or rewritten data files without opening them."""
    return (
        _list_data_files(spark, path)
        .agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        .first()[0]
        or 0
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory configured for intermediate results.

    Only local mode falls back to a temporary directory. On a cluster, that directory would exist on a single node
    and be lost with it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named subdirectory of the shared directory. It is deleted when the application exits."""
    path = f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a directory from ``create_scratch_dir`` and delete it when the block exits."""
    path = create_scratch_dir(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = resolve_path(spark, path)
        fs.delete(hadoop_path, True)


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``table`` as Parquet in the shared directory and read it back.

    Unlike a checkpoint, this gives Spark accurate size statistics and supports column pruning.
    """
    path = f"{create_scratch_dir(table.sparkSession, purpose)}/table"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to the shared directory, so that the result survives executor loss."""
    spark = table.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return table.checkpoint()


def _list_data_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
