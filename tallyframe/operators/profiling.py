"""Column profiling and type inference for DataFrames of string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.cells import parse_double, filled, named
from tallyframe.functions.numeric import sum_or_zero

# Ordered from narrowest to widest; a column gets the widest type required by any of its values.
TYPE_NAMES = ("integer", "decimal", "text")
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

_BIGINT_DIGITS = 18
_DECIMAL_DIGITS = 38


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per string column: non-missing, missing and exact distinct counts, min, max and numeric stats.

    Nulls and empty strings count as missing. The mean and sample standard deviation cover only numeric values.
    """
    # Pre-aggregate by value so each distinct value is shuffled, parsed and compared only once. A zero-count
    # placeholder row per column keeps every column in the report when the input is empty.
    values_df = df.select(
        F.posexplode(F.array(*map(filled, columns))).alias("place", "cell")
    )
    placeholders_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "null", "0"
    )
    counts_df = (
        values_df.groupBy("place", "cell")
        .agg(F.count("*").alias("copies"))
        .union(placeholders_df)
    )
    counts_df = counts_df.withColumn("number", parse_double("cell"))

    value = F.col("cell")
    freq = F.col("copies")
    number = F.col("number")
    numeric_count = F.sum(F.when(number.isNotNull(), freq))
    # The means are only one row per column. Two-pass variance is numerically stable, unlike a raw sum of squares.
    means_df = counts_df.groupBy("place").agg(
        (F.sum(freq * number) / numeric_count).alias("mean")
    )
    return (
        counts_df.join(F.broadcast(means_df), "place")
        .groupBy(F.get(F.lit(list(columns)), "place").alias("column_name"))
        .agg(
            sum_or_zero(F.when(value.isNotNull(), freq)).alias("filled_cells"),
            sum_or_zero(F.when(value.isNull(), freq)).alias("missing_cells"),
            F.count(value).alias("distinct_values"),
            F.min(value).alias("min_text"),
            F.max(value).alias("max_text"),
            F.min("mean").alias("mean_value"),
            F.sqrt(
                F.try_divide(
                    F.sum(freq * (number - F.col("mean")) ** 2), numeric_count - 1
                )
            ).alias("stddev_value"),
        )
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Return one row per string column with the narrowest of ``TYPE_NAMES`` that fits all non-missing values.

    Scans all rows instead of sampling. A column with only missing values is inferred as text.
    """
    return _compute_type_stats(df).drop("longest_cell")


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to its inferred type and convert empty strings to null. Triggers one full scan."""
    spark_types = {
        row.column_name: _to_spark_type(row.inferred_type, row.longest_cell)
        for row in _compute_type_stats(df).collect()
    }
    return df.select(
        *(filled(name).cast(spark_types[name]).alias(name) for name in df.columns)
    )


def _compute_type_stats(df: DataFrame) -> DataFrame:
    def build_column_stats(ordinal: int, name: str) -> Column:
        value = filled(name)
        rank = (
            F.when(value.rlike(INTEGER_PATTERN), 0)
            .when(value.rlike(DECIMAL_PATTERN), 1)
            .when(value.isNotNull(), 2)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.coalesce(
                F.get(F.lit(list(TYPE_NAMES)), F.max(rank)), F.lit("text")
            ).alias("inferred_type"),
            F.count(value).alias("filled_cells"),
            F.max(F.octet_length(named(name))).alias("longest_cell"),
        )

    column_stats = F.array(
        *(build_column_stats(*column) for column in enumerate(df.columns, start=1))
    )
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))


def _to_spark_type(type_name: str, max_length: int | None) -> str:
    """Return the Spark SQL type. Integers too long for an exact type stay strings, as a double would lose precision."""
    if type_name == "integer" and max_length <= _DECIMAL_DIGITS:
        return (
            "bigint"
            if max_length <= _BIGINT_DIGITS
            else f"decimal({_DECIMAL_DIGITS},0)"
        )
    return "double" if type_name == "decimal" else "string"
