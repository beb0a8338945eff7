"""Passenger queries over the ``passengers`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.profiling import profile_columns
from tallyframe.operators.ranking import count_by_value
from tallyframe.plans.passengers import cleaning, survival
from tallyframe.sources.folders import create_scratch_dir
from tallyframe.sources.tables import read_table


def passenger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing and distinct counts, min, max and numeric summary statistics."""
    raw_df = _read_passengers(spark, data_dir).drop("passenger_id")
    return profile_columns(raw_df, raw_df.columns)


def passenger_survival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers by raw label value to check class balance."""
    return count_by_value(_read_passengers(spark, data_dir), "survived", "passengers")


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's imputed age and port, number of relatives aboard and ``alone`` flag."""
    return cleaning.build_features(_read_passengers(spark, data_dir))


def passenger_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each passenger's sex and port as indexes in descending order of frequency."""
    return cleaning.index_categories(_read_passengers(spark, data_dir))


def survival_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy, error rate and weighted F1 of a baseline that predicts survival from sex alone."""
    return survival.evaluate_one_rule_baseline(_read_passengers(spark, data_dir))


def survival_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the survival probability of each labelled, scorable passenger."""
    return survival.predict_survival_probabilities(_read_passengers(spark, data_dir))


def survival_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test accuracy of four classifiers."""
    return survival.compare_classifiers(
        _read_passengers(spark, data_dir), create_scratch_dir(spark, "survival-forest")
    )


def _read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")
