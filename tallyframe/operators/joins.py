"""Skew-resistant joins between a large fact table and a lookup table."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.sources.folders import stored

ROWS_PER_SLICE = 20_000

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 1/10,000 of the rows and is still
# joined in full, without salting.
MAX_HOT_KEYS = 10_000

_SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` columns, treating nulls as equal like ``groupBy`` does."""
    _validate_join_type(how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``facts_df`` to a ``lookup_df`` with few rows per key, using null-safe equality.

    A lookup within the session's broadcast threshold is broadcast, so the facts are not shuffled. Otherwise each
    hot key is salted into buckets of about ``ROWS_PER_SLICE`` fact rows, and only that key's lookup rows are
    replicated to its buckets. Detecting hot keys takes an extra scan of the facts unless the caller passes
    ``key_sizes``, which must contain the ``fact_rows`` count of at least every hot key.
    """
    _validate_join_type(how)
    if fits_broadcast(lookup_df):
        return null_safe_join(facts_df, F.broadcast(lookup_df), keys, how)

    if key_sizes is None:
        key_sizes = facts_df.groupBy(*keys).agg(F.count("*").alias("fact_rows"))
    hot_keys = F.broadcast(
        key_sizes.filter(is_hot_key())
        .select(*keys, F.ceil(F.col("fact_rows") / ROWS_PER_SLICE).alias("_slices"))
        .orderBy(F.desc("_slices"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = F.coalesce("_slices", F.lit(1))
    # Use a hash instead of a random number so that a retried task assigns the same salt.
    # Including the partition ID spreads exact duplicate rows across buckets.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *facts_df.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = null_safe_join(facts_df, hot_keys, keys, "left").withColumn(
        "_slice", salt
    )
    replicated_df = null_safe_join(lookup_df, hot_keys, keys, "left").withColumn(
        "_slice", all_salts
    )
    joined_df = null_safe_join(
        salted_df.drop("_slices"), replicated_df.drop("_slices"), [*keys, "_slice"], how
    )
    return joined_df.drop("_slice")


def is_hot_key() -> Column:
    """Return whether a key's ``fact_rows`` count exceeds the target size of one salt bucket."""
    return F.col("fact_rows") > ROWS_PER_SLICE


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Return ``table``, materializing it to shared storage if Spark estimates it is too large to broadcast.

    Spark estimates a filtered aggregate at nearly the size of its input. Materializing it gives accurate statistics.
    """
    return table if fits_broadcast(table) else stored(table, "lookup")


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size estimate of ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _validate_join_type(how: str) -> None:
    if how not in _SUPPORTED_JOIN_TYPES:
        raise ValueError(
            f"unsupported join {how!r}; choose from {', '.join(_SUPPORTED_JOIN_TYPES)}"
        )
