"""Score an unlabelled passenger CSV with the saved survival model, and write the predictions as CSV."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyframe.ml.persistence import load_model
from tallyframe.plans.passengers import survival
from tallyframe.plans.passengers.cleaning import read_passenger_csv
from tallyframe.session import job_session
from tallyframe.sources.files import SPLITTABLE_HELP, read_csv, write_csv
from tallyframe.sources.folders import require_paths_absent


def run(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    output_dir: str,
    splittable: bool = False,
) -> None:
    """Write a row per passenger to ``output_dir``, which must not already exist. Incomplete rows get no prediction."""
    require_paths_absent(spark, output_dir)
    model = load_model(spark, model_dir)
    passengers_df = read_passenger_csv(
        spark, input_path, survival.MODEL_INPUT_COLUMNS, splittable
    )
    write_csv(survival.predict(model, passengers_df), output_dir, header=True)


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions written by ``run``."""
    return read_csv(
        spark, output_dir, header=True, schema="passenger_id bigint, prediction int"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="the passenger list, as CSV with a header")
    parser.add_argument("model", help="the folder that the survival_model job saved to")
    parser.add_argument("output", help="a new folder for the predictions")
    parser.add_argument("--splittable", action="store_true", help=SPLITTABLE_HELP)
    args = parser.parse_args(argv)
    with job_session("survival prediction") as spark:
        run(spark, args.input, args.model, args.output, args.splittable)


if __name__ == "__main__":
    main()
