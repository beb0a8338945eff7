"""Distributed listing and reading of directories that contain many small files.

Spark's file sources keep every file status in the driver's heap. This module keeps the listing in a DataFrame instead.
"""

import os
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.folders import resolve_path, stored

_FILES_PER_TASK = 5_000
_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 << 20


def folder_uri(spark: SparkSession, root: str) -> str | None:
    """Return the qualified URI of ``root``, or None if it is not a directory or Arrow cannot open it."""
    hadoop_fs, hadoop_path = resolve_path(spark, root)
    uri = hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()
    try:
        arrow_fs, base_path = FileSystem.from_uri(uri)
        return (
            uri
            if arrow_fs.get_file_info(base_path).type == FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException):
        return None


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List the relative ``path`` of every file under ``uri`` in parallel, skipping paths that Spark treats as hidden."""

    def list_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        entries = (
            {"path": prefix + name, "is_folder": is_folder}
            for batch in batches
            for prefix in batch["prefix"].to_pylist()
            for name, is_folder in _list_entries(fs, f"{base_path}/{prefix}")
            if not _is_hidden(name)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(entries, _NAMES_PER_BATCH)
        )

    parallelism = spark.sparkContext.defaultParallelism
    pending_dirs = spark.range(1, numPartitions=1).select(F.lit("").alias("prefix"))
    files_by_level = []
    while not pending_dirs.isEmpty():
        listing = stored(
            pending_dirs.mapInArrow(list_dirs, "path string, is_folder boolean"),
            "listing",
        )
        files_by_level.append(listing.filter(~F.col("is_folder")).select("path"))
        pending_dirs = (
            listing.filter("is_folder")
            .select(F.concat("path", F.lit("/")).alias("prefix"))
            .repartition(parallelism)
        )
    paths = reduce(DataFrame.union, files_by_level)
    return paths.repartition(
        max(parallelism, paths.count() // _FILES_PER_TASK), "path"
    ).sortWithinPartitions("path")


def read_files(paths: DataFrame, uri: str, signature: bytes) -> DataFrame:
    """Return the ``path`` and ``content`` of each listed file. Content is null unless it starts with ``signature``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        schema = pa.schema({"path": pa.string(), "content": pa.binary()})
        rows, batch_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with fs.open_input_file(f"{base_path}/{path}") as file:
                content = (
                    signature + file.read()
                    if file.read(len(signature)) == signature
                    else None
                )
            rows.append({"path": path, "content": content})
            batch_bytes += len(path) + len(content or b"")
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return paths.mapInArrow(read_partition, "path string, content binary")


def _list_entries(fs: FileSystem, directory: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_folder)`` for each file and subdirectory directly inside ``directory``."""
    if isinstance(fs, LocalFileSystem):
        # Arrow returns the whole listing at once; on a local or mounted file system, scandir can stream it.
        with os.scandir(directory) as entries:
            yield from (
                (entry.name, entry.is_dir())
                for entry in entries
                if entry.is_file() or entry.is_dir()
            )
    else:
        for entry in fs.get_file_info(FileSelector(directory)):
            yield entry.base_name, entry.type == FileType.Directory


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )
