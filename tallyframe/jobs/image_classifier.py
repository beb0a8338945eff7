"""Train an image classifier from one directory per class, and report its accuracy on held-out images."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyframe.ml.image_features import Extractor
from tallyframe.ml.networks import NetworkExtractor
from tallyframe.plans.pets.classifier import DEFAULT_EXTRACTOR, train_and_validate
from tallyframe.plans.pets.pictures import CLASSES
from tallyframe.session import job_session
from tallyframe.sources.images import read_class_folders

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    image_dir: str,
    model_dir: str | None = None,
    extractor: Extractor = DEFAULT_EXTRACTOR,
    classes: Sequence[str] = CLASSES,
    any_format: bool = False,
) -> DataFrame:
    """Return each readable image's prediction and the test accuracy. Save the model if ``model_dir`` is given."""
    model, predictions = train_and_validate(
        read_class_folders(spark, image_dir, any_format), extractor, classes
    )
    if model_dir is not None:
        model.publish(spark, model_dir)
    return predictions


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("images", help="the folder that holds one folder per class")
    parser.add_argument(
        "--classes",
        nargs="+",
        default=CLASSES,
        help="the class folders, in label order",
    )
    parser.add_argument(
        "--network",
        help="an ONNX network that extracts the features, instead of a thumbnail",
    )
    parser.add_argument(
        "--any-format", action="store_true", help="also read JPEG, PNG and GIF"
    )
    parser.add_argument(
        "--model", help="a folder to save extractor, classifier and class names in"
    )
    args = parser.parse_args(argv)
    with job_session("image classifier") as spark:
        extractor = (
            NetworkExtractor(spark, args.network) if args.network else DEFAULT_EXTRACTOR
        )
        predictions = run(
            spark, args.images, args.model, extractor, args.classes, args.any_format
        )
        log.info("test accuracy: %s", predictions.first().test_accuracy)


if __name__ == "__main__":
    main()
