"""Read a CSV with a header, infer its schema, and write it as Parquet."""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.profiling import infer_types, with_inferred_types
from tallyframe.session import job_session
from tallyframe.sources.files import SPLITTABLE_HELP, read_csv_as_strings
from tallyframe.sources.folders import require_paths_absent

log = logging.getLogger(__name__)


def build_type_report(
    spark: SparkSession, input_path: str, splittable: bool = False
) -> DataFrame:
    """Return each column's position, inferred type and count of non-empty values."""
    return infer_types(read_csv_as_strings(spark, input_path, splittable))


def read_typed(
    spark: SparkSession, input_path: str, splittable: bool = False
) -> DataFrame:
    """Read the CSV and cast each column to its inferred type."""
    return with_inferred_types(read_csv_as_strings(spark, input_path, splittable))


def run(
    spark: SparkSession, input_path: str, output_dir: str, splittable: bool = False
) -> None:
    """Write the typed rows to ``output_dir``, which must not already exist."""
    require_paths_absent(spark, output_dir)
    typed_df = read_typed(spark, input_path, splittable)
    log.info("inferred %s", typed_df.schema.toDDL())
    typed_df.write.parquet(output_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="CSV with a header")
    parser.add_argument("output", help="a new folder for the Parquet table")
    parser.add_argument("--splittable", action="store_true", help=SPLITTABLE_HELP)
    args = parser.parse_args(argv)
    with job_session("CSV typing") as spark:
        run(spark, args.input, args.output, args.splittable)


if __name__ == "__main__":
    main()
