"""Score ads with the saved CTR model, and write ad id and prediction as CSV without a header."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.ml.persistence import load_model
from tallyframe.plans.ctr import model
from tallyframe.session import job_session
from tallyframe.sources.files import read_csv, write_csv
from tallyframe.sources.folders import require_paths_absent, create_scratch_dir
from tallyframe.sources.tables import read_columns, read_table, table_path


def run(spark: SparkSession, input_path: str, output_dir: str, model_dir: str) -> None:
    """Score the Parquet data at ``input_path`` and write to ``output_dir``, which must not already exist."""
    write_predictions(
        read_columns(spark, input_path, model.SCORING_INPUTS), output_dir, model_dir
    )


def write_predictions(ads: DataFrame, output_dir: str, model_dir: str) -> None:
    """Write one CSV row per ad; the prediction is empty if any of the ad's features is missing."""
    spark = ads.sparkSession
    require_paths_absent(spark, output_dir)
    predictions = model.score(load_model(spark, model_dir), ads)
    write_csv(predictions.select("ad_id", "prediction"), output_dir, header=False)


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions written by this job or the streaming scoring job."""
    return read_csv(
        spark, output_dir, header=False, schema="ad_id bigint, prediction double"
    )


def ctr_predict_job(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score the examples in ``data_dir`` and return the predictions read back from the CSV.

    If ``model_dir`` is omitted, a regression tree is first fitted on the training split and saved.
    """
    scratch_dir = create_scratch_dir(spark, "ctr-predictions")
    if model_dir is None:
        model_dir = f"{scratch_dir}/model"
        train_df = read_table(spark, data_dir, "ctr_examples").filter(
            F.col("source_file") == "train"
        )
        model.fit(train_df, model.tree()).save(model_dir)
    run(
        spark,
        table_path(data_dir, "ctr_examples"),
        f"{scratch_dir}/predictions",
        model_dir,
    )
    return read_predictions(spark, f"{scratch_dir}/predictions")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="the ads, as Parquet")
    parser.add_argument("output", help="a new folder for the predictions")
    parser.add_argument(
        "--model", default=model.DEFAULT_MODEL_DIR, help="the saved model's folder"
    )
    args = parser.parse_args(argv)
    with job_session("click-rate prediction") as spark:
        run(spark, args.input, args.output, args.model)


if __name__ == "__main__":
    main()
