"""Storage for named arrays in Arrow files on a shared file system, written and memory-mapped directly by tasks."""

import re
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from tallyframe.llm.arrays import to_list_array
from tallyframe.sources.folders import resolve_path


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, valid on every node, with an Arrow-compatible scheme."""
    fs, path = resolve_path(spark, folder)
    return re.sub("^s3[an]:", "s3:", fs.makeQualified(path).toUri().toASCIIString())


def write_arrays(folder: str, name: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write arrays to an Arrow file atomically, so failed, retried or concurrent task attempts are safe."""
    fs, base_path = FileSystem.from_uri(folder)
    fs.create_dir(base_path)
    batch = pa.record_batch(
        {key: to_list_array(values) for key, values in arrays.items()}
    )
    temp_path = f"{base_path}/.{name}-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    fs.move(temp_path, f"{base_path}/{name}.arrow")


def map_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """Return read-only, memory-mapped arrays. Files in an object store cannot be mapped and are read in full."""
    fs, base_path = FileSystem.from_uri(folder)
    path = f"{base_path}/{name}.arrow"
    if isinstance(fs, LocalFileSystem):
        source = pa.memory_map(path)
    else:
        with fs.open_input_file(path) as remote_file:
            source = remote_file.read_buffer()
    batch = pa.ipc.open_file(source).get_batch(0)
    return {key: batch[key].values.to_numpy() for key in batch.schema.names}
