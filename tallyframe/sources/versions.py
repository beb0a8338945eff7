"""Versioned outputs. Each write publishes a new version instead of overwriting the previous one."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyframe.sources import folders

_VERSION_DIR_PATTERN = re.compile(r"version=([0-9]+)")
_PUBLISHED_MARKER = "_PUBLISHED"


class VersionedDirectory:
    """A directory of ``version=N`` subdirectories, where the highest published version is current.

    A version is published by writing an empty marker file after its data. A failed write therefore
    leaves the previous version current, and a job can read one version while it writes the next.
    Supports concurrent readers, but only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._made_here: list[str] = []

    def published(self) -> Iterator[str]:
        """Return the paths of the published versions, latest first."""
        return filter(self._is_published, map(self._path, self._numbers()))

    def current(self) -> str | None:
        """Return the path of the latest published version, or None if there is none."""
        return next(self.published(), None)

    def require_current(self) -> str:
        """Return the path of the latest published version, or raise ``FileNotFoundError`` if there is none."""
        path = self.current()
        if path is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return path

    @contextmanager
    def new_version(
        self, resume_if: Callable[[str], bool] = lambda path: False
    ) -> Iterator[str]:
        """Yield a path to write to, and publish it if the block exits without an error.

        If the latest version is unpublished and ``resume_if`` accepts its path, resume it with its contents intact.
        """
        latest = max(self._numbers(), default=0)
        should_resume = (
            latest > 0
            and not self._is_published(self._path(latest))
            and resume_if(self._path(latest))
        )
        path = self._path(latest if should_resume else latest + 1)
        yield path
        folders.write_note(self.spark, f"{path}/{_PUBLISHED_MARKER}")
        if not should_resume:
            self._made_here.append(path)

    def write(self, table: DataFrame) -> None:
        """Write ``table`` as Parquet and publish it as the next version."""
        with self.new_version() as path:
            table.write.parquet(path)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version as Parquet."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.require_current())

    def discard_own_versions(self, keep: int) -> None:
        """Delete the versions that this instance created and published, except for the latest ``keep``."""
        if keep < 1:
            raise ValueError("the current version must be kept")
        while len(self._made_here) > keep:
            fs, hadoop_path = folders.resolve_path(self.spark, self._made_here.pop(0))
            fs.delete(hadoop_path, True)

    def _numbers(self) -> list[int]:
        matches = map(
            _VERSION_DIR_PATTERN.fullmatch, folders.children(self.spark, self.root)
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def _is_published(self, path: str) -> bool:
        return folders.exists(self.spark, f"{path}/{_PUBLISHED_MARKER}")
