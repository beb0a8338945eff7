"""Clean a passenger CSV: drop unused columns, add family size, fill missing ages and encode sex."""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.passengers.cleaning import (
    CLEANING_INPUT_COLUMNS,
    read_passenger_csv,
    typed_passengers,
)
from tallyframe.session import job_session
from tallyframe.sources.files import SPLITTABLE_HELP, read_csv, write_csv
from tallyframe.sources.folders import require_paths_absent, stored

log = logging.getLogger(__name__)

CLEANED_SCHEMA = """
    passenger_id bigint, survived int, pclass int, age double, sibsp int, parch int, embarked string,
    family_size int, m boolean, w boolean"""


def run(
    spark: SparkSession, input_path: str, output_dir: str, splittable: bool = False
) -> int:
    """Write the cleaned CSV to ``output_dir``, which must not already exist, and return the number of missing ages."""
    require_paths_absent(spark, output_dir)
    raw_df = read_passenger_csv(spark, input_path, CLEANING_INPUT_COLUMNS, splittable)
    # Computing the mean age takes an extra pass, so materialize as Parquet to parse the CSV only once.
    passengers_df = stored(typed_passengers(raw_df), "typed-passengers")
    missing_age_count, mean_age = passengers_df.agg(
        F.count_if(F.isnull("age")), F.avg("age")
    ).first()
    log.info("%d missing ages are filled with %s", missing_age_count, mean_age)
    write_csv(
        passengers_df.withColumn("age", F.coalesce("age", F.lit(mean_age))),
        output_dir,
        header=True,
    )
    return missing_age_count


def read_cleaned(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the CSV written by ``run`` using ``CLEANED_SCHEMA``."""
    return read_csv(spark, output_dir, header=True, schema=CLEANED_SCHEMA)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="the passenger list, as CSV with a header")
    parser.add_argument("output", help="a new folder for the cleaned CSV")
    parser.add_argument("--splittable", action="store_true", help=SPLITTABLE_HELP)
    args = parser.parse_args(argv)
    with job_session("passenger cleaning") as spark:
        run(spark, args.input, args.output, args.splittable)


if __name__ == "__main__":
    main()
