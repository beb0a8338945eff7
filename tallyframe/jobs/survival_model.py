"""Train a survival model on a passenger CSV, save it, load it again and validate the loaded copy."""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.ml.persistence import load_model, publish_model
from tallyframe.plans.passengers import survival
from tallyframe.plans.passengers.cleaning import read_passenger_csv
from tallyframe.session import job_session
from tallyframe.sources.files import SPLITTABLE_HELP
from tallyframe.sources.folders import checkpoint

log = logging.getLogger(__name__)


def run(
    spark: SparkSession, input_path: str, model_dir: str, splittable: bool = False
) -> DataFrame:
    """Train and publish a model as the current version in ``model_dir``; return its predictions and test accuracy."""
    passengers_df = read_passenger_csv(
        spark, input_path, ("survived", *survival.MODEL_INPUT_COLUMNS), splittable
    )
    # Fitting and scoring take four passes, so checkpoint to parse the CSV only once.
    examples_df = checkpoint(survival.prepare_examples(passengers_df))
    publish_model(
        spark,
        survival.fit_forest(examples_df.filter(F.col("split") == "train")),
        model_dir,
    )
    return survival.validate(load_model(spark, model_dir), examples_df)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="the passenger list, as CSV with a header")
    parser.add_argument(
        "model", help="the model's folder; a model that is already there is superseded"
    )
    parser.add_argument("--splittable", action="store_true", help=SPLITTABLE_HELP)
    args = parser.parse_args(argv)
    with job_session("survival model") as spark:
        log.info(
            "test accuracy: %s",
            run(spark, args.input, args.model, args.splittable).first().test_accuracy,
        )


if __name__ == "__main__":
    main()
