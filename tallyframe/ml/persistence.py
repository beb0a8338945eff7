"""Model persistence. Models contain only built-in MLlib stages, so any Spark application can load them."""

import importlib
import re

from pyspark.ml import Model
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession

from tallyframe.sources.folders import exists
from tallyframe.sources.versions import VersionedDirectory

_MLLIB_CLASS = re.compile(
    r"(?:org\.apache\.spark|pyspark)\.(?P<module>ml(?:\.\w+)?)\.(?P<name>\w+)"
)


def publish_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Publish a new model version in ``model_dir``. Readers see the previous version until the write completes."""
    with VersionedDirectory(spark, model_dir).new_version() as path:
        model.save(path)


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load a single model, pipeline or tuned model saved by ``model.save`` or ``publish_model``."""
    path = VersionedDirectory(spark, model_dir).current() or model_dir
    if not exists(spark, f"{path}/metadata"):
        raise FileNotFoundError(f"there is no saved model in {model_dir}")
    class_name = DefaultParamsReader.loadMetadata(path, spark)["class"]
    match = _MLLIB_CLASS.fullmatch(class_name)
    if match is None:
        raise ValueError(f"{model_dir} holds a {class_name}, which is no MLlib model")
    return getattr(
        importlib.import_module(f"pyspark.{match['module']}"), match["name"]
    ).load(path)
