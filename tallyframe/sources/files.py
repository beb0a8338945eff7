"""Readers and writers for CSV, JSON Lines, Parquet and text files, configured for lossless round trips.

Every writer fails if the output path already exists.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyframe.functions.sampling import DEFAULT_SEED, assign_split
from tallyframe.sources.folders import checkpoint, require_paths_absent

FORMATS = ("csv", "json", "parquet")

# Spark's default timestamp formats truncate to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable across tasks, so cap their size.
CSV_ROWS_PER_FILE = 1_000_000

SPLITTABLE_HELP = "no cell holds a line break, so many tasks may share one large file"


def write_csv(
    df: DataFrame, path: str, header: bool, rows_per_file: int = CSV_ROWS_PER_FILE
) -> None:
    """Write RFC 4180 CSV, with nulls as empty fields and empty strings as ``""``. ``rows_per_file=0`` means no limit."""
    df.write.options(
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=rows_per_file,
        **_TIMESTAMP_OPTIONS,
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool,
    schema: StructType | str,
    splittable: bool = False,
) -> DataFrame:
    """Read CSV written by ``write_csv``, failing on any value or header that does not match the schema.

    Files can be split across tasks if the schema has no string column, or if ``splittable`` guarantees that no field
    contains a line break. Caveat: U+FEFF at the very start of a file is read as a byte order mark, not as data.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    has_strings = any(isinstance(field.dataType, StringType) for field in spark_schema)
    # Set lineSep explicitly: Spark's auto-detection uses the first line ending it finds, even inside a quoted field.
    return _csv_reader(spark, splittable or not has_strings).csv(
        path, schema=spark_schema, header=header, lineSep="\n"
    )


def read_csv_as_strings(
    spark: SparkSession, path: str, splittable: bool = False
) -> DataFrame:
    """Read any RFC 4180 CSV with all columns as strings. The header determines the column names and line ending.

    Each file is read by a single task, unless ``splittable`` guarantees that no field contains a line break.
    """
    return _csv_reader(spark, splittable).csv(path, header=True)


def write_as(
    df: DataFrame, path: str, file_format: str, files: int | None = None
) -> None:
    """Write ``df`` in one of ``FORMATS``. CSV is written without a header.

    By default each task writes its own files. Set ``files`` to repartition into that many output files; unlike
    ``coalesce``, this preserves upstream parallelism. Use a single file only for small extracts.
    """
    _validate_format(file_format)
    if files is not None:
        df = df.repartition(files)
    if file_format == "csv":
        write_csv(
            df, path, header=False, rows_per_file=0 if files else CSV_ROWS_PER_FILE
        )
    elif file_format == "json":
        df.write.options(**_TIMESTAMP_OPTIONS).json(path)
    else:
        df.write.parquet(path)


def read_as(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read files written by ``write_as``."""
    _validate_format(file_format)
    if file_format == "csv":
        return read_csv(spark, path, header=False, schema=schema)
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .format(file_format)
        .load(path)
    )


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Return every ``line`` of the UTF-8 text files under ``directory``, with its ``file_path``."""
    text_df = spark.read.option("recursiveFileLookup", True).text(directory)
    return text_df.select(F.col("value").alias("line"), "_metadata.file_path")


def write_splits(
    df: DataFrame,
    root: str,
    key: str,
    weights: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> None:
    """Materialize ``df`` once, split it by a hash of ``key``, and write each split to ``root/<name>``."""
    require_paths_absent(df.sparkSession, *(f"{root}/{name}" for name in weights))
    split = assign_split(key, weights, seed)
    checkpointed_df = checkpoint(df)
    for name in weights:
        checkpointed_df.filter(split == name).write.parquet(f"{root}/{name}")


def read_splits(
    spark: SparkSession, root: str, names: tuple[str, ...] = ("train", "test")
) -> DataFrame:
    """Read the output of ``write_splits`` as one DataFrame, with each row's directory name in ``split``."""
    df = spark.read.parquet(*(f"{root}/{name}" for name in names))
    return df.withColumn(
        "split", F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
    )


def _csv_reader(spark: SparkSession, splittable: bool) -> DataFrameReader:
    # Spark reads every field equal to nullValue as null, which by default includes quoted empty strings.
    # With a unique sentinel, only unquoted empty fields are read as null.
    null_sentinel = f"null-{uuid.uuid4().hex}"
    reader = spark.read.options(
        escape='"', nullValue=null_sentinel, enforceSchema=False, mode="FAILFAST"
    )
    return reader.option("multiLine", not splittable)


def _validate_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
