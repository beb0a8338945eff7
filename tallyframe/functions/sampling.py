"""Deterministic pseudo-random assignment of rows to splits and folds.

Assignment uses a hash of the row's key. Unlike ``randomSplit`` it does not depend on row order or partitioning,
so reruns and task retries produce the same assignments, and adding rows never reassigns existing ones.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def uniform_draw(key_column: str, seed: int | str) -> Column:
    """Hash the key to [0, 1) using the first 32 bits of ``md5('<seed>:<key>')``, reproducible in any SQL engine."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key_column).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32


def assign_split(
    key_column: str, weights: Mapping[str, float], seed: int = DEFAULT_SEED
) -> Column:
    """Assign each row a split name from ``weights``, with probability proportional to its weight.

    Assignment depends only on the key, so each class of a labeled table has the same expected split proportions.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every split needs a positive share")
    *leading_splits, last_split = weights
    scaled_hash = uniform_draw(key_column, seed) * sum(weights.values())
    split_cases = (
        F.when(scaled_hash < bound, name)
        for name, bound in zip(leading_splits, accumulate(weights.values()))
    )
    return F.coalesce(*split_cases, F.lit(last_split))


def assign_fold(key_column: str, num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign a fold from 0 to ``num_folds - 1``, independent of ``assign_split`` even with the same seed."""
    return F.floor(uniform_draw(key_column, f"fold-{seed}") * num_folds).cast("int")
