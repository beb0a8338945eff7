"""Schemas and readers for the input tables. Timestamps are timezone-naive and represent UTC."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tallyframe.functions.cells import named

SCHEMAS = {
    "ads_data": """
        event_date date, event_time timestamp_ntz, event string, platform string, ad_id bigint,
        client_union_id bigint, campaign_union_id bigint, ad_cost_type string, ad_cost double,
        has_video int, target_audience_count bigint""",
    "ctr_examples": """
        ad_id bigint, target_audience_count bigint, has_video int, is_cpm int, is_cpc int, ad_cost double,
        day_count int, ctr double, source_file string""",
    "taxi_trips": """
        taxi_id bigint, trip_start_timestamp timestamp_ntz, trip_end_timestamp timestamp_ntz,
        trip_seconds int, trip_miles double, fare double, tips double, trip_total double,
        payment_type string""",
    "taxi_cars": "taxi_id bigint, car_model string",
    "employee": "id bigint, name string, surname string, salary bigint",
    "company": "id bigint, name string",
    "office": "id bigint, company_id bigint, country string",
    "passengers": """
        passenger_id bigint, survived string, pclass string, name string, sex string, age string,
        sibsp string, parch string, ticket string, fare string, cabin string, embarked string""",
    "wines": """
        sample_id bigint, alcohol double, acidity double, ash double, alkalinity double, magnesium double,
        phenols double, flavonoids double, sulphates double, tannins double, colour double, hue double,
        sugar double, proline double, customer_segment int""",
    "flowers": """
        sample_id bigint, sepal_length double, sepal_width double, petal_length double, petal_width double,
        species string""",
    "regression_points": "sample_id bigint, label double, features array<double>",
    "pet_images": "image_id bigint, folder string, content binary",
    "documents": "doc_id bigint, text string",
}

# Alternative column names used by some clickstream exports.
COLUMN_ALIASES = {"event_date": "date", "event_time": "time"}


class SchemaError(ValueError):
    """Raised when an input is missing a required column or does not match the expected schema."""


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` using ``read_as_table``."""
    return read_as_table(spark, table_path(data_dir, table_name), table_name)


def read_as_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet with the schema declared for ``table_name``. Raise ``SchemaError`` if a column is missing."""
    declared_schema = StructType.fromDDL(SCHEMAS[table_name])
    source_names = resolve_column_names(
        spark.read.parquet(path).columns, declared_schema.names
    )
    read_schema = StructType(
        [
            StructField(source_names[field.name], field.dataType)
            for field in declared_schema
        ]
    )
    return select_columns(
        spark.read.schema(read_schema).parquet(path), declared_schema.names
    )


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str, partition_key: str
) -> DataFrame:
    """Read a table with enough partitions to parallelize expensive per-row work."""
    return ensure_min_partitions(read_table(spark, data_dir, table_name), partition_key)


def ensure_min_partitions(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a freshly read DataFrame to the default parallelism if it has fewer input partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_columns(spark: SparkSession, path: str, columns: Iterable[str]) -> DataFrame:
    """Read ``columns`` from Parquet with no declared schema, using ``select_columns``."""
    return select_columns(spark.read.parquet(path), columns)


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns``, matching them to source columns with ``resolve_column_names``."""
    name_pairs = resolve_column_names(df.columns, columns).items()
    # A redundant alias can prevent Spark from reusing a scan across two branches of a plan.
    return df.select(
        *(
            named(name) if source == name else named(source).alias(name)
            for name, source in name_pairs
        )
    )


def resolve_column_names(
    available: Sequence[str], required: Iterable[str]
) -> dict[str, str]:
    """Map each required column to its name in ``available``, or raise ``SchemaError`` listing all missing columns.

    Matching ignores case and underscores, so ``PassengerId`` matches ``passenger_id``; see also ``COLUMN_ALIASES``.
    """

    def normalize_name(name: str) -> str:
        return name.replace("_", "").lower()

    lookup = {normalize_name(name): name for name in available} | {
        name: name for name in available
    }
    source_names = {
        name: lookup.get(name)
        or lookup.get(normalize_name(name))
        or lookup.get(COLUMN_ALIASES.get(name))
        for name in required
    }
    missing = [name for name, source in source_names.items() if source is None]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    return source_names


def require_schema(df: DataFrame, schema: str) -> None:
    """Raise ``SchemaError`` unless ``df`` has exactly the column names and types of ``schema``, in any order."""
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    actual = dict(df.dtypes)
    mismatches = [
        f"{name}: expected {expected.get(name, 'no such column')}, found {actual.get(name, 'no such column')}"
        for name in expected | actual
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
