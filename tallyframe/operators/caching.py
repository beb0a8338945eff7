"""DataFrame caching scoped to a ``with`` block."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist ``table`` to memory or disk within the block. Lineage is kept, so lost partitions are recomputed."""
    if table.is_cached:
        yield table
        return
    try:
        yield table.persist()
    finally:
        table.unpersist()
