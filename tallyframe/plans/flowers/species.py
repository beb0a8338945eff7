"""Fitting, validating and tuning species classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numeric import all_finite, flag
from tallyframe.functions.sampling import DEFAULT_SEED, assign_split
from tallyframe.ml.metrics import accuracy, with_test_metric
from tallyframe.ml.search import (
    FOLD,
    Grid,
    Trial,
    best_trial,
    count_folded_rows,
    cross_validate,
    param_map,
)
from tallyframe.ml.training import (
    fit_cached,
    fit_indexer,
    repartition_deterministically,
)
from tallyframe.operators.caching import cached

FEATURE_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")

TRAIN_TEST_WEIGHTS = {"train": 0.8, "test": 0.2}
TUNING_SPLIT_WEIGHTS = {"fit": 0.75, "validation": 0.25}

# Random forest hyperparameter grid. Ties go to the first combination.
FOREST_GRID = {
    "impurity": ("entropy", "gini"),
    "maxDepth": (2, 3, 4, 5),
    "numTrees": (3, 6, 9, 12, 15, 18, 21),
}


@dataclass(frozen=True)
class TunedForest:
    """Each trial's F1 and the best model, which is refitted on all rows and outputs ``predicted_species``."""

    trials: Sequence[Trial]
    best: Trial
    model: PipelineModel
    usable_rows: int


def usable(flowers: DataFrame) -> DataFrame:
    """Return the rows with a non-null species and four finite measurements."""
    return flowers.filter(F.col("species").isNotNull() & all_finite(FEATURE_COLUMNS))


def fit_and_predict(
    flowers: DataFrame, estimator: Estimator, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit ``estimator`` on the train split, predict a label for every valid row and add the test accuracy."""
    valid_df = usable(flowers).withColumn(
        "split", assign_split("sample_id", TRAIN_TEST_WEIGHTS, seed)
    )
    preprocessor = _fit_preprocessor(valid_df)
    train_df = repartition_deterministically(
        valid_df.filter(F.col("split") == "train"), "sample_id"
    )
    model = fit_cached(estimator, preprocessor.transform(train_df))
    scored = model.transform(preprocessor.transform(valid_df)).select(
        "sample_id",
        "species",
        F.col("label").cast("int"),
        "split",
        F.col("prediction").cast("int"),
    )
    return with_test_metric(scored, "test_accuracy", accuracy("label"))


def tune_forest(
    flowers: DataFrame, param_grid: Grid = FOREST_GRID, seed: int = DEFAULT_SEED
) -> TunedForest:
    """Run a grid search by weighted F1 on one validation split, then refit the best model on all valid rows."""
    valid_df = usable(flowers)
    preprocessor = _fit_preprocessor(valid_df)
    # The validation rows are fold 0, the only held-out fold.
    fold = flag(assign_split("sample_id", TUNING_SPLIT_WEIGHTS, seed) == "fit").alias(
        FOLD
    )
    features_df = preprocessor.transform(
        repartition_deterministically(valid_df, "sample_id")
    ).select("features", "label", fold)
    estimator = RandomForestClassifier(seed=seed)
    with cached(features_df):
        row_count = count_folded_rows(features_df, 2)
        trials = cross_validate(
            estimator,
            param_grid,
            features_df,
            1,
            MulticlassClassificationEvaluator(metricName="f1"),
        )
        best = best_trial(trials, larger_is_better=True)
        best_model = estimator.fit(features_df, param_map(estimator, best.setting))

    indexer, assembler = preprocessor.stages
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_species",
        labels=indexer.labelsArray[0],
    )
    return TunedForest(
        trials, best, PipelineModel([assembler, best_model, label_decoder]), row_count
    )


def _fit_preprocessor(flowers: DataFrame) -> PipelineModel:
    """Fit a pipeline that indexes species by frequency as ``label`` and assembles the feature vector."""
    indexer = fit_indexer(flowers, {"species": "label"}, keep_unseen=False)
    return PipelineModel(
        [
            indexer,
            VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features"),
        ]
    )
