"""Model quality as ordinary aggregates. Unlike MLlib's evaluators, they score many groups in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numeric import flag, sum_or_zero, has_multiple_values


def rmse(label: str, prediction: str = "prediction") -> Column:
    """Aggregate: the root of the mean squared error."""
    return F.sqrt(_mean_squared_error(label, prediction))


def r2(label: str, prediction: str = "prediction") -> Column:
    """Aggregate: the share of the label's variance that is explained; null for a constant label."""
    unexplained = F.try_divide(_mean_squared_error(label, prediction), F.var_pop(label))
    return F.when(has_multiple_values(F.col(label)), 1 - unexplained)


def accuracy(label: str, prediction: str = "prediction") -> Column:
    """Aggregate: the share of right predictions."""
    return F.avg(flag(F.col(label) == F.col(prediction)))


def classification_metrics(
    scored: DataFrame,
    label: str,
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """``scored_rows``, ``correct``, ``accuracy``, ``error`` and ``weighted_f1`` for each ``by`` group."""
    # Every row is counted under its true class, and once more under its predicted class.
    sides = scored.select(
        *by,
        (F.col(label) == F.col(prediction)).alias("hit"),
        F.posexplode(F.array(label, prediction)).alias("side", "class"),
    )
    is_truth = F.col("side") == 0
    classes = sides.groupBy(*by, "class").agg(
        F.count_if(is_truth).alias("true_rows"),
        F.count_if(is_truth & F.col("hit")).alias("hits"),
        F.avg(flag(F.col("hit"))).alias("f1"),
    )
    share_right = F.sum("hits") / F.sum("true_rows")
    return classes.groupBy(*by).agg(
        sum_or_zero(F.col("true_rows")).alias("scored_rows"),
        sum_or_zero(F.col("hits")).alias("correct"),
        share_right.alias("accuracy"),
        (1 - share_right).alias("error"),
        (F.sum(F.col("f1") * F.col("true_rows")) / F.sum("true_rows")).alias(
            "weighted_f1"
        ),
    )


def with_test_metric(
    scored: DataFrame, name: str, metric: Column, split: str = "split"
) -> DataFrame:
    """Add ``metric``, measured on the rows whose ``split`` is ``test``, to every row."""
    return scored.withColumn(
        name, scored.filter(F.col(split) == "test").agg(metric).scalar()
    )


def _mean_squared_error(label: str, prediction: str) -> Column:
    error = F.col(prediction) - F.col(label)
    return F.avg(error * error)
