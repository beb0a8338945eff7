"""Sorting and top-k with deterministic tie-breaking. Nulls sort last in both directions."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.sources.folders import checkpoint


def ascending(df: DataFrame, *columns: str) -> DataFrame:
    """Sort by ``columns`` ascending. Strings are compared by code point."""
    return df.orderBy(*map(F.asc_nulls_last, columns))


def sort_descending(
    df: DataFrame, measure: str | Column, *tiebreakers: str
) -> DataFrame:
    """Sort by ``measure`` descending, then by ``tiebreakers`` ascending.

    Following this with ``limit(k)`` avoids a full sort: each task emits only its top k rows.
    """
    return df.orderBy(F.desc_nulls_last(measure), *map(F.asc_nulls_last, tiebreakers))


def count_by_value(
    df: DataFrame, column: str, count_col: str, weight_col: str | None = None
) -> DataFrame:
    """Count rows per value of ``column``, treating null as its own group.

    For pre-aggregated input, ``weight_col`` names the column of row counts to sum.
    """
    count = F.count("*") if weight_col is None else F.sum(weight_col)
    return df.groupBy(column).agg(count.alias(count_col))


def most_frequent(
    df: DataFrame, column: str, count_col: str, k: int, weight_col: str | None = None
) -> DataFrame:
    """Return the ``k`` most frequent values with their counts, breaking ties by ascending value."""
    return sort_descending(
        count_by_value(df, column, count_col, weight_col), count_col, column
    ).limit(k)


def least_frequent(df: DataFrame, column: str, count_col: str, k: int) -> DataFrame:
    """Return the ``k`` least frequent values with their counts, breaking ties by ascending value."""
    return ascending(count_by_value(df, column, count_col), count_col, column).limit(k)


def with_rank(
    df: DataFrame, order_by: Sequence[Column], rank_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based rank column, and the total row count. ``order_by`` must have no ties.

    Ranks rows within range partitions and adds each partition's offset, avoiding a single-partition sort.
    """
    # Range boundaries are resampled in every job; checkpoint so the counts and ranks use the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    row_counts = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    local_rank = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    global_rank = F.get(F.lit(offsets), "_range").cast("bigint") + local_rank - 1
    return partitioned_df.withColumn(rank_col, global_rank).drop("_range"), sum(
        row_counts.values()
    )
