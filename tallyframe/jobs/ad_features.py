"""Aggregate a clickstream into one feature row per ad and write train and test splits."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.sampling import DEFAULT_SEED
from tallyframe.plans.ads.features import FEATURE_INPUT_COLUMNS, ad_features
from tallyframe.session import job_session
from tallyframe.sources.files import read_splits, write_splits
from tallyframe.sources.folders import create_scratch_dir
from tallyframe.sources.tables import read_columns, table_path

SPLIT_FRACTIONS = {"train": 0.75, "test": 0.25}


def run(
    spark: SparkSession, input_path: str, output_dir: str, seed: int = DEFAULT_SEED
) -> None:
    """Write ``output_dir/train`` and ``output_dir/test``, which must not already exist."""
    ads = read_columns(spark, input_path, FEATURE_INPUT_COLUMNS)
    write_splits(ad_features(ads), output_dir, "ad_id", SPLIT_FRACTIONS, seed)


def ad_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on the clickstream in ``data_dir`` and return both written splits."""
    output_dir = create_scratch_dir(spark, "ad-features")
    run(spark, table_path(data_dir, "ads_data"), output_dir)
    return read_splits(spark, output_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="the clickstream, as Parquet")
    parser.add_argument("target", help="the folder that receives train/ and test/")
    args = parser.parse_args(argv)
    with job_session("ad features") as spark:
        run(spark, args.input, args.target)


if __name__ == "__main__":
    main()
