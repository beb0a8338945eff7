"""Survival classifiers. Each fitted pipeline accepts raw string columns and includes all fitted preprocessing."""

import operator
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.cells import parse_double, parse_double_sql, filled
from tallyframe.functions.numeric import flag
from tallyframe.functions.sampling import DEFAULT_SEED, assign_split
from tallyframe.ml.metrics import accuracy, classification_metrics, with_test_metric
from tallyframe.ml.persistence import load_model, publish_model
from tallyframe.ml.training import fit_indexer, repartition_deterministically
from tallyframe.operators.caching import cached
from tallyframe.operators.concurrency import map_concurrently
from tallyframe.operators.imputation import column_mean
from tallyframe.plans.passengers.cleaning import DEFAULT_PORT

TRAIN_TEST_WEIGHTS = {"train": 0.8, "test": 0.2}

REQUIRED_NUMERIC_COLUMNS = ("pclass", "sibsp", "parch", "fare")
MODEL_INPUT_COLUMNS = (*REQUIRED_NUMERIC_COLUMNS, "age", "sex", "embarked")

# Every model uses these features, and one or both of "family_size" and "alone".
BASE_FEATURES = (
    *(f"{name}_value" for name in REQUIRED_NUMERIC_COLUMNS),
    "age_value",
    "sex_rank",
    "port_rank",
)

# The classifiers to compare, with their hyperparameters.
ESTIMATORS: dict[str, Callable[..., Estimator]] = {
    "logistic": partial(LogisticRegression, regParam=0.0, maxIter=100),
    "tree": partial(DecisionTreeClassifier, maxDepth=5, seed=DEFAULT_SEED),
    "forest": partial(
        RandomForestClassifier, numTrees=20, maxDepth=5, seed=DEFAULT_SEED
    ),
    "boosted": partial(GBTClassifier, maxIter=10, maxDepth=5, seed=DEFAULT_SEED),
}


def filter_labelled(passengers: DataFrame) -> DataFrame:
    """Return the passengers with a valid label, casting ``survived`` to 0 or 1."""
    labelled_df = passengers.filter(F.col("survived").isin("0", "1"))
    return labelled_df.withColumn("survived", flag(F.col("survived") == "1"))


def is_scorable() -> Column:
    """Return a predicate that is true when all inputs the model cannot impute are present."""
    not_null_checks = (
        parse_double(name).isNotNull() for name in REQUIRED_NUMERIC_COLUMNS
    )
    return reduce(operator.and_, not_null_checks, filled("sex").isNotNull())


def prepare_examples(passengers: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Select the labelled, scorable passengers and assign each a ``split`` of ``train`` or ``test``."""
    split = assign_split("passenger_id", TRAIN_TEST_WEIGHTS, seed).alias("split")
    return (
        filter_labelled(passengers)
        .filter(is_scorable())
        .select("passenger_id", split, "survived", *MODEL_INPUT_COLUMNS)
    )


def fit(
    train_df: DataFrame, estimator_names: Sequence[str], family_features: Sequence[str]
) -> dict[str, PipelineModel]:
    """Fit a pipeline for each named estimator. Imputation and category indexing are fitted on ``train_df`` only."""
    estimators = [ESTIMATORS[name](labelCol="survived") for name in estimator_names]
    with cached(train_df):
        # Deterministic repartitioning costs a shuffle, so only do it for estimators that use random sampling.
        uses_sampling = any(estimator.hasParam("seed") for estimator in estimators)
        partitioned_df = (
            repartition_deterministically(train_df, "passenger_id")
            if uses_sampling
            else train_df
        )
        parser = _fit_cast_and_impute_stage(train_df)
        indexer = fit_indexer(
            parser.transform(train_df),
            {"sex": "sex_index", "port": "port_index"},
            keep_unseen=True,
        )
        assembler = VectorAssembler(
            inputCols=[*BASE_FEATURES, *family_features], outputCol="features"
        )
        # Drop the categorical metadata so the indexes are binned as continuous features, not one bin per category.
        to_continuous = SQLTransformer(
            statement="SELECT *, sex_index + 0 sex_rank, port_index + 0 port_rank FROM __THIS__"
        )
        preprocessing_stages = [parser, indexer, to_continuous, assembler]
        features_df = (
            PipelineModel(preprocessing_stages)
            .transform(partitioned_df)
            .select("features", "survived")
        )

        def fit_pipeline(estimator: Estimator) -> PipelineModel:
            return PipelineModel([*preprocessing_stages, estimator.fit(features_df)])

        with cached(features_df):
            return dict(
                zip(
                    estimator_names,
                    map_concurrently(train_df.sparkSession, fit_pipeline, estimators),
                )
            )


def fit_forest(train_df: DataFrame) -> PipelineModel:
    """Fit the model intended for reuse: a random forest with ``family_size`` as an additional feature."""
    return fit(train_df, ["forest"], ["family_size"])["forest"]


def validate(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Score the output of ``prepare_examples`` and add the accuracy on its test split."""
    scored = model.transform(examples).select(
        "passenger_id", "split", "survived", F.col("prediction").cast("int")
    )
    return with_test_metric(scored, "test_accuracy", accuracy("survived"))


def predict(model: PipelineModel, passengers: DataFrame) -> DataFrame:
    """Return each passenger's ``prediction``, or null if an input the model cannot impute is missing."""
    # MLlib rejects nulls. Zero-fill incomplete rows and null out their predictions to keep this to a single scan.
    input_cols = (
        F.when(F.col("complete"), F.col(name)).otherwise("0").alias(name)
        for name in MODEL_INPUT_COLUMNS
    )
    input_df = passengers.withColumn("complete", is_scorable()).select(
        "passenger_id", "complete", *input_cols
    )
    prediction = F.when(F.col("complete"), F.col("prediction").cast("int"))
    return model.transform(input_df).select(
        "passenger_id", prediction.alias("prediction")
    )


def compare_classifiers(passengers: DataFrame, forest_dir: str) -> DataFrame:
    """Evaluate all ``ESTIMATORS`` on the same split. The forest is saved to and reloaded from ``forest_dir`` first."""
    spark = passengers.sparkSession
    examples = prepare_examples(passengers)
    models = fit(
        examples.filter(F.col("split") == "train"),
        list(ESTIMATORS),
        ["family_size", "alone"],
    )
    publish_model(spark, models["forest"], forest_dir)
    models["forest"] = load_model(spark, forest_dir)

    # The pipelines differ only in their last stage, so all models can be scored in one scan of the test rows.
    scored = PipelineModel(models["forest"].stages[:-1]).transform(
        examples.filter(F.col("split") == "test")
    )
    for name, pipeline in models.items():
        scored = (
            pipeline.stages[-1]
            .transform(scored)
            .select(*scored.columns, F.col("prediction").alias(name))
        )
    predictions = scored.unpivot("survived", list(models), "model", "prediction")
    return classification_metrics(predictions, "survived", by=["model"]).select(
        "model",
        examples.agg(F.count("*")).scalar().alias("usable_rows"),
        F.col("scored_rows").alias("test_rows"),
        "correct",
        "accuracy",
        "error",
    )


def predict_survival_probabilities(passengers: DataFrame) -> DataFrame:
    """Fit an unregularised logistic regression on all valid rows and return their survival probabilities."""
    examples = prepare_examples(passengers).drop("split")
    # Omit family_size: it is the sum of two other features, so it is collinear in a linear model.
    model = fit(examples, ["logistic"], ["alone"])["logistic"]
    probabilities = model.transform(examples).select(
        "passenger_id",
        "survived",
        vector_to_array("probability")[1].alias("probability"),
    )
    return probabilities.withColumn("prediction", flag(F.col("probability") > 0.5))


def evaluate_one_rule_baseline(passengers: DataFrame) -> DataFrame:
    """Evaluate a baseline that predicts survival for female passengers only."""
    scored = filter_labelled(passengers).withColumn(
        "prediction", flag(F.col("sex") == "female")
    )
    return classification_metrics(scored, "survived").drop("correct")


def _fit_cast_and_impute_stage(train_df: DataFrame) -> SQLTransformer:
    """Fit the stage that casts numeric columns and imputes missing values. The mean age is embedded in its SQL."""
    mean_age = column_mean(
        train_df.select(parse_double("age").alias("age")), "age", digits=0
    ).first()[0]
    cast_exprs = ", ".join(
        f"{parse_double_sql(name)} AS {name}_value" for name in REQUIRED_NUMERIC_COLUMNS
    )
    return SQLTransformer(statement=f"""
            SELECT *, {cast_exprs},
                   coalesce({parse_double_sql("age")}, DOUBLE('{mean_age or 0}')) AS age_value,
                   coalesce(nullif(embarked, ''), '{DEFAULT_PORT}') AS port,
                   sibsp_value + parch_value AS family_size,
                   IF(sibsp_value + parch_value = 0, 1, 0) AS alone
            FROM __THIS__""")
