"""Check the calibration of the scoring job's CTR predictions against observed CTR."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.jobs.ctr_predict import ctr_predict_job, read_predictions
from tallyframe.plans.ctr.calibration import calibration_by_decile
from tallyframe.plans.ctr.model import TRAINING_INPUTS
from tallyframe.session import job_session
from tallyframe.sources.tables import read_columns, read_table


def run(spark: SparkSession, predictions_dir: str, observed_path: str) -> DataFrame:
    """Return calibration by decile for ads in the predictions CSV that have an observed CTR in the Parquet input."""
    observed_df = read_columns(spark, observed_path, TRAINING_INPUTS)
    return calibration_by_decile(read_predictions(spark, predictions_dir), observed_df)


def ctr_prediction_check_job(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Run the scoring job on the examples in ``data_dir`` and evaluate its CSV output against the test split."""
    test_df = read_table(spark, data_dir, "ctr_examples").filter(
        F.col("source_file") == "test"
    )
    return calibration_by_decile(ctr_predict_job(spark, data_dir, model_dir), test_df)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("predictions", help="the folder that the scoring job wrote")
    parser.add_argument("observed", help="held-out ads with their rates, as Parquet")
    args = parser.parse_args(argv)
    with job_session("click-rate check") as spark:
        run(spark, args.predictions, args.observed).show()


if __name__ == "__main__":
    main()
