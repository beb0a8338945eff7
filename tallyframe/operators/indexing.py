"""Zero-based string indexing by descending frequency. Ties are broken by code point, and nulls are not indexed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import lookup_join
from tallyframe.operators.ranking import count_by_value, sort_descending, with_rank

MAX_INLINE_VALUES = 1_000


def collect_values_by_frequency(
    df: DataFrame, columns: Sequence[str], limit: int = MAX_INLINE_VALUES
) -> dict[str, list[str]] | None:
    """Collect each column's distinct values in index order in one scan. Return None if the total exceeds ``limit``."""
    values_df = df.select(
        F.posexplode(F.array(*columns)).alias("place", "value")
    ).filter(F.isnotnull("value"))
    ranked_rows = sort_descending(
        values_df.groupBy("place", "value").count(), "count", "value"
    ).take(limit + 1)
    if len(ranked_rows) > limit:
        return None
    return {
        name: [row.value for row in ranked_rows if row.place == pos]
        for pos, name in enumerate(columns)
    }


def index_by_frequency(
    df: DataFrame, output_cols: Mapping[str, str], limit: int = MAX_INLINE_VALUES
) -> DataFrame:
    """Add an integer index for each string column. ``output_cols`` maps each input column to its index column.

    Up to ``limit`` distinct values are inlined in the query plan as array literals, which avoids shuffling ``df``.
    Above that, the values are ranked on the executors and joined back.
    """
    labels = collect_values_by_frequency(df, list(output_cols), limit)
    if labels is not None:
        positions = {
            name: F.array_position(
                F.lit(labels[name]).cast("array<string>"), F.col(name)
            )
            for name in output_cols
        }
        return df.withColumns(
            {
                output_cols[name]: (pos - 1).cast("int")
                for name, pos in positions.items()
            }
        )
    indexed_df = df
    for name, output_col in output_cols.items():
        indexed_df = lookup_join(
            indexed_df, _rank_values(df, name, output_col), [name], "left"
        )
    return indexed_df


def _rank_values(df: DataFrame, column: str, output_col: str) -> DataFrame:
    counts_df = count_by_value(df.filter(F.isnotnull(column)), column, "_rows")
    ranked_df, _ = with_rank(counts_df, [F.desc("_rows"), F.col(column)], "_rank")
    return ranked_df.select(column, F.col("_rank").cast("int").alias(output_col))
