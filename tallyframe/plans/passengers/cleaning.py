"""Cast raw string columns and impute missing values. No rows are dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.cells import parse_double, filled, parse_int
from tallyframe.functions.numeric import flag
from tallyframe.operators.imputation import impute_mean
from tallyframe.operators.indexing import index_by_frequency
from tallyframe.sources.files import read_csv_as_strings
from tallyframe.sources.tables import select_columns

# The most common embarkation port, used to impute missing values.
DEFAULT_PORT = "S"

CLEANING_INPUT_COLUMNS = (
    "survived",
    "pclass",
    "sex",
    "age",
    "sibsp",
    "parch",
    "embarked",
)


def read_passenger_csv(
    spark: SparkSession, path: str, columns: tuple[str, ...], splittable: bool = False
) -> DataFrame:
    """Read a CSV with a header, returning ``passenger_id`` as a bigint and ``columns`` as strings."""
    raw_df = select_columns(
        read_csv_as_strings(spark, path, splittable), ["passenger_id", *columns]
    )
    return raw_df.select(F.col("passenger_id").cast("bigint"), *columns)


def typed_passengers(passengers: DataFrame) -> DataFrame:
    """Cast numeric columns, encode sex as booleans ``m`` and ``w``, and add family size including the passenger."""
    sibsp = parse_int("sibsp")
    parch = parse_int("parch")
    sex = filled("sex")
    return passengers.select(
        "passenger_id",
        parse_int("survived").alias("survived"),
        parse_int("pclass").alias("pclass"),
        parse_double("age").alias("age"),
        sibsp.alias("sibsp"),
        parch.alias("parch"),
        filled("embarked").alias("embarked"),
        (sibsp + parch + 1).alias("family_size"),
        (sex == "male").alias("m"),
        (sex == "female").alias("w"),
    )


def build_features(passengers: DataFrame) -> DataFrame:
    """Impute age (with the rounded mean) and port, and add the number of relatives aboard and an ``alone`` flag."""
    sibsp = parse_int("sibsp")
    parch = parse_int("parch")
    features_df = passengers.select(
        "passenger_id",
        parse_double("age").alias("age"),
        _imputed_port().alias("embarked"),
        sibsp.alias("sibsp"),
        parch.alias("parch"),
        (sibsp + parch).alias("family_size"),
        flag(sibsp + parch == 0).alias("alone"),
    )
    return impute_mean(features_df, "age", digits=0)


def index_categories(passengers: DataFrame) -> DataFrame:
    """Encode sex and port as zero-based indexes in descending order of frequency."""
    categories = passengers.select(
        "passenger_id", filled("sex").alias("sex"), _imputed_port().alias("embarked")
    )
    output_cols = {"sex": "sex_index", "embarked": "embarked_index"}
    return index_by_frequency(categories, output_cols).select(
        "passenger_id", *output_cols.values()
    )


def _imputed_port() -> Column:
    return F.coalesce(filled("embarked"), F.lit(DEFAULT_PORT))
