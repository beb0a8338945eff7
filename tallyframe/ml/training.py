"""Data preparation for reproducible MLlib training."""

import math
from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame

from tallyframe.operators.caching import cached
from tallyframe.operators.indexing import collect_values_by_frequency
from tallyframe.operators.ranking import most_frequent

# Estimators run many short iterations, so partitions should not be too small. Set this per job with --conf.
ROWS_PER_PARTITION_SETTING = "spark.tallyframe.training.rowsPerPartition"
DEFAULT_ROWS_PER_PARTITION = 50_000

_MIN_PARTITIONS = 2

# Categories are stored in the model, which is sent to every task.
MAX_MODEL_CATEGORIES = 100_000


class NoUsableRowsError(ValueError):
    """Raised when there are no usable rows for training or evaluation."""


def repartition_deterministically(
    df: DataFrame, key: str, rows_per_partition: int | None = None
) -> DataFrame:
    """Repartition and sort ``df`` so that its layout depends only on its rows. ``key`` must be unique.

    MLlib seeds its sampling per partition and samples in row order. With a fixed layout, the same rows produce
    the same model regardless of their source files, and a partition is recomputed identically after executor loss.
    """
    row_count = df.count()
    if row_count == 0:
        raise NoUsableRowsError("there are no usable training rows")
    configured_rows = df.sparkSession.conf.get(
        ROWS_PER_PARTITION_SETTING, str(DEFAULT_ROWS_PER_PARTITION)
    )
    num_partitions = max(
        _MIN_PARTITIONS,
        math.ceil(row_count / (rows_per_partition or int(configured_rows))),
    )
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def fit_cached(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit on cached features and labels. The estimator makes several passes, and recomputing vectors is expensive."""
    with cached(
        train_df.select(estimator.getFeaturesCol(), estimator.getLabelCol())
    ) as cached_df:
        return estimator.fit(cached_df)


def fit_indexer(
    df: DataFrame, output_cols: Mapping[str, str], keep_unseen: bool
) -> StringIndexerModel:
    """Fit a frequency-ordered string indexer. ``output_cols`` maps each input column to its index column.

    Ties are broken by code point, whereas ``StringIndexer.fit`` compares UTF-16 code units. With ``keep_unseen``,
    values absent from ``df`` and rare values beyond ``MAX_MODEL_CATEGORIES`` map to the next unused index;
    otherwise both cases raise an error.
    """
    labels = collect_values_by_frequency(df, list(output_cols), MAX_MODEL_CATEGORIES)
    if labels is None and keep_unseen:
        labels = {name: _collect_top_categories(df, name) for name in output_cols}
    if labels is None:
        raise ValueError(
            f"over {MAX_MODEL_CATEGORIES} values in {', '.join(output_cols)}: these are no categories"
        )
    if not all(labels.values()):
        raise NoUsableRowsError(
            f"there are no values to index in {', '.join(output_cols)}"
        )
    return StringIndexerModel.from_arrays_of_labels(
        list(labels.values()),
        list(output_cols),
        list(output_cols.values()),
        "keep" if keep_unseen else "error",
    )


def _collect_top_categories(df: DataFrame, column: str) -> list[str]:
    ranked_df = most_frequent(
        df.dropna(subset=column), column, "_rows", MAX_MODEL_CATEGORIES
    )
    return [row[column] for row in ranked_df.collect()]
