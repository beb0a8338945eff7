"""Extract a feature vector for each image with a pretrained network and save it for reuse by downstream models."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyframe.ml.image_features import extract_features
from tallyframe.ml.networks import NetworkExtractor
from tallyframe.session import job_session
from tallyframe.sources.folders import require_paths_absent
from tallyframe.sources.images import read_class_folders


def extract_image_features(
    images_df: DataFrame, network_path: str, layer: str | None = None
) -> DataFrame:
    """Replace the decoded ``image`` column with the ``features`` computed by the ONNX network."""
    return extract_features(
        images_df, NetworkExtractor(images_df.sparkSession, network_path, layer)
    )


def run(
    spark: SparkSession,
    image_dir: str,
    network_path: str,
    output_dir: str,
    layer: str | None = None,
    any_format: bool = False,
) -> None:
    """Write folder, file name and features as Parquet to ``output_dir``, which must not already exist."""
    require_paths_absent(spark, output_dir)
    extract_image_features(
        read_class_folders(spark, image_dir, any_format), network_path, layer
    ).write.parquet(output_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("images", help="the folder that holds the pictures")
    parser.add_argument(
        "network", help="an ONNX file, such as InceptionV3 without its top layer"
    )
    parser.add_argument("output", help="a new folder for the vectors")
    parser.add_argument(
        "--layer", help="the network output to keep; by default the first"
    )
    parser.add_argument(
        "--any-format", action="store_true", help="also read JPEG, PNG and GIF"
    )
    args = parser.parse_args(argv)
    with job_session("image embeddings") as spark:
        run(spark, args.images, args.network, args.output, args.layer, args.any_format)


if __name__ == "__main__":
    main()
