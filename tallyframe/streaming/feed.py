"""A streaming Parquet file source, with its trigger and rate limit settings."""

import argparse
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from tallyframe.functions.cells import named
from tallyframe.session import clone_session
from tallyframe.sources.tables import SCHEMAS, COLUMN_ALIASES, resolve_column_names

# Spark ignores files that are this much older than the newest file. The one-week default would skip backfills.
_MAX_FILE_AGE = "365000d"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming Parquet source. Without ``poll_seconds``, the query stops after reading the files present at startup.

    Aggregation state uses ``state_partitions`` partitions, defaulting to the session's shuffle partitions. The
    count is fixed when the checkpoint is created, and every partition writes a file in every batch.

    Every file is read exactly once, regardless of its event times or modification time.
    """

    folder: str
    checkpoint_dir: str
    files_per_batch: int = 1000
    poll_seconds: int | None = None
    state_partitions: int | None = None

    def read(
        self,
        spark: SparkSession,
        table_name: str,
        columns: Sequence[str],
        large_state: bool = False,
    ) -> DataFrame:
        """Return a streaming DataFrame of ``columns``, with the canonical names and types declared for ``table_name``.

        Raises ``SchemaError`` if the existing files are missing a column. The stream uses a cloned session to isolate
        its configuration. With ``large_state``, state is stored in RocksDB instead of on the executor heap.
        """
        overrides = (
            {"spark.sql.shuffle.partitions": self.state_partitions}
            if self.state_partitions
            else {}
        )
        session = clone_session(
            spark, overrides | (_ROCKSDB_STATE_STORE_CONF if large_state else {})
        )
        declared_schema = StructType.fromDDL(SCHEMAS[table_name])
        existing_files = (
            session.read.schema(declared_schema).parquet(self.folder).inputFiles()
        )
        source_names = (
            resolve_column_names(session.read.parquet(self.folder).columns, columns)
            if existing_files
            else {}
        )

        # Files that arrive later may use either the canonical column names or their aliases.
        aliases = {
            name: {
                name,
                COLUMN_ALIASES.get(name, name),
                source_names.get(name, name).lower(),
            }
            for name in columns
        }
        fields = [
            StructField(alias, declared_schema[name].dataType)
            for name in columns
            for alias in aliases[name]
        ]
        reader = session.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        stream_df = reader.schema(StructType(fields)).parquet(self.folder)
        return stream_df.select(
            *(F.coalesce(*map(named, aliases[name])).alias(name) for name in columns)
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer`` with this source's checkpoint location and trigger."""
        writer = writer.option("checkpointLocation", self.checkpoint_dir)
        if self.poll_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.poll_seconds} seconds").start()


def build_stream_parser(description: str, output_help: str) -> argparse.ArgumentParser:
    """Build the argument parser shared by all streaming jobs."""
    parser = argparse.ArgumentParser(description=description)
    parser.add_argument("input", help="the folder into which Parquet files arrive")
    parser.add_argument("output", help=output_help)
    parser.add_argument(
        "checkpoint",
        help="a shared folder for the stream's progress; give the same one to resume",
    )
    parser.add_argument(
        "--files-per-batch", type=int, default=FileStreamSource.files_per_batch
    )
    parser.add_argument(
        "--poll-seconds",
        type=int,
        help="keep running, and look for new files this often",
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="the partitions of a new checkpoint's state",
    )
    return parser


def source_from_args(args: argparse.Namespace) -> FileStreamSource:
    """Create a ``FileStreamSource`` from the arguments defined by ``build_stream_parser``."""
    return FileStreamSource(
        args.input,
        args.checkpoint,
        args.files_per_batch,
        args.poll_seconds,
        args.state_partitions,
    )
