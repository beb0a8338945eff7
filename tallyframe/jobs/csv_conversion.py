"""Convert a Parquet table to CSV with a header, compare the sizes, and verify that types and values round-trip."""

import argparse
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.verification import verify_copies
from tallyframe.session import job_session
from tallyframe.sources.files import SPLITTABLE_HELP, read_csv, write_csv
from tallyframe.sources.folders import (
    get_data_size_bytes,
    require_paths_absent,
    create_scratch_dir,
)
from tallyframe.sources.tables import table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConversionResult:
    """The CSV output read back with the source schema, and the size of each format in bytes."""

    restored: DataFrame
    parquet_bytes: int
    csv_bytes: int


def run(
    spark: SparkSession, input_path: str, output_dir: str, splittable: bool = False
) -> ConversionResult:
    """Write CSV to ``output_dir``, which must not already exist, and fail if the data does not round-trip."""
    require_paths_absent(spark, output_dir)
    source_df = spark.read.parquet(input_path)
    write_csv(source_df, output_dir, header=True)
    restored_df = read_csv(
        spark, output_dir, header=True, schema=source_df.schema, splittable=splittable
    )
    verify_copies(source_df, restored_df)
    result = ConversionResult(
        restored_df,
        get_data_size_bytes(spark, input_path),
        get_data_size_bytes(spark, output_dir),
    )
    log.info("Parquet: %d bytes, CSV: %d bytes", result.parquet_bytes, result.csv_bytes)
    return result


def taxi_csv_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the taxi trips in ``data_dir`` and return the rows read back from the CSV."""
    return run(
        spark,
        table_path(data_dir, "taxi_trips"),
        f"{create_scratch_dir(spark, 'trips')}/csv",
    ).restored


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="a Parquet file or folder")
    parser.add_argument("output", help="a new folder for the CSV")
    parser.add_argument("--splittable", action="store_true", help=SPLITTABLE_HELP)
    args = parser.parse_args(argv)
    with job_session("CSV conversion") as spark:
        run(spark, args.input, args.output, args.splittable)


if __name__ == "__main__":
    main()
