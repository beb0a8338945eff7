"""Build features from a raw clickstream, train and save a CTR model, and write predictions as CSV in one run."""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from tallyframe.jobs.ad_features import SPLIT_FRACTIONS
from tallyframe.jobs.ctr_predict import read_predictions, write_predictions
from tallyframe.ml.metrics import rmse
from tallyframe.plans.ads.features import TRAINING_INPUT_COLUMNS, build_training_set
from tallyframe.plans.ctr import model
from tallyframe.session import job_session
from tallyframe.sources.files import read_splits, write_splits
from tallyframe.sources.folders import require_paths_absent, create_scratch_dir
from tallyframe.sources.tables import read_columns, table_path

log = logging.getLogger(__name__)


def run(spark: SparkSession, input_path: str, output_dir: str) -> float | None:
    """Write ``train``, ``test``, ``model`` and ``predictions`` under ``output_dir``; return the test RMSE."""
    require_paths_absent(spark, f"{output_dir}/model", f"{output_dir}/predictions")
    examples = model.usable(
        build_training_set(read_columns(spark, input_path, TRAINING_INPUT_COLUMNS))
    )
    write_splits(examples, output_dir, "ad_id", SPLIT_FRACTIONS)

    fitted_model = model.fit(spark.read.parquet(f"{output_dir}/train"), model.tree())
    fitted_model.save(f"{output_dir}/model")
    test_rmse = (
        fitted_model.transform(spark.read.parquet(f"{output_dir}/test"))
        .agg(rmse(model.LABEL))
        .first()[0]
    )
    log.info("test RMSE: %s", test_rmse)

    write_predictions(
        read_splits(spark, output_dir),
        f"{output_dir}/predictions",
        f"{output_dir}/model",
    )
    return test_rmse


def clickstream_to_ctr_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on the clickstream in ``data_dir`` and return each ad's observed and predicted CTR."""
    output_dir = create_scratch_dir(spark, "clickstream-scores")
    run(spark, table_path(data_dir, "ads_data"), output_dir)
    examples = read_splits(spark, output_dir).select(
        "ad_id", "day_count", "ctr", "split"
    )
    return examples.join(read_predictions(spark, f"{output_dir}/predictions"), "ad_id")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="the clickstream, as Parquet")
    parser.add_argument(
        "target", help="the folder that receives train/, test/, model/ and predictions/"
    )
    args = parser.parse_args(argv)
    with job_session("clickstream scores") as spark:
        run(spark, args.input, args.target)


if __name__ == "__main__":
    main()
