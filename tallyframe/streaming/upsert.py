"""Upsert a streaming aggregate into a stored table, writing only the changed rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.sources import folders
from tallyframe.sources.versions import VersionedDirectory
from tallyframe.streaming.feed import FileStreamSource

# Compact the deltas into a new snapshot after this many batches.
CHANGES_PER_SNAPSHOT = 20

_SNAPSHOT = "_SNAPSHOT"


class UpsertTable:
    """A merge-on-read table of versioned deltas and periodic snapshots. Reads return the latest row for each key.

    ``retain`` is applied after deduplication, so a row that it filters out acts as a tombstone for its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        retain: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._versions = VersionedDirectory(spark, folder)
        self._keys, self._retain = keys, retain

    def follow(
        self, source: FileStreamSource, aggregate_df: DataFrame
    ) -> StreamingQuery:
        """Start a streaming query that upserts the rows of ``aggregate_df`` updated in each batch."""
        return source.start(
            aggregate_df.writeStream.outputMode("update").foreachBatch(
                lambda df, _: self.upsert(df)
            )
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert the new totals for each key. These are absolute values, not increments, so replays are idempotent."""
        self._versions.write(updates_df)
        if len(self._live_versions()) > CHANGES_PER_SNAPSHOT:
            snapshot_df = self.read()
            with self._versions.new_version() as path:
                snapshot_df.write.parquet(path)
                folders.write_note(self._versions.spark, f"{path}/{_SNAPSHOT}")
            # Keep the superseded versions until the next snapshot so that in-flight readers can finish.
            self._versions.discard_own_versions(keep=CHANGES_PER_SNAPSHOT + 2)

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        paths = self._live_versions() or [self._versions.require_current()]
        versions_df = self._versions.spark.read.option(
            "basePath", self._versions.root
        ).parquet(*paths)
        latest_row = F.max_by(
            F.struct(*versions_df.drop("version").columns), "version"
        ).alias("row")
        return self._retain(
            versions_df.groupBy(*self._keys).agg(latest_row).select("row.*")
        )

    def replaced_folders(self) -> list[str]:
        """Return the version paths superseded by a snapshot. A run deletes only its own; the rest can be cleaned up."""
        return list(self._versions.published())[len(self._live_versions()) :]

    def _live_versions(self) -> list[str]:
        live_paths = []
        for path in self._versions.published():
            live_paths.append(path)
            if folders.exists(self._versions.spark, f"{path}/{_SNAPSHOT}"):
                break
        return live_paths
