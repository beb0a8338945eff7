"""Numeric predicates and aggregates that return null instead of raising when the result is undefined."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return true if the value is not null, NaN or infinite, and false otherwise."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def all_finite(columns: Iterable[str]) -> Column:
    """Return true where all ``columns`` are finite."""
    return reduce(operator.and_, (is_finite(F.col(name)) for name in columns))


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sum_or_zero(value: Column) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def has_multiple_values(value: Column) -> Column:
    """Aggregate: check for at least two distinct values. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: return the Pearson correlation over non-null pairs, or null if either column is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )
