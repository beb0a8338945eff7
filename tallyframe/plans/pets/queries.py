"""Image queries over the ``pet_images`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.pets import pictures
from tallyframe.sources.tables import read_table, read_table_repartitioned


def image_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's label and size, and whether it can be decoded."""
    return pictures.build_catalog(read_table(spark, data_dir, "pet_images"))


def image_batch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean colour of each cell in a 4x4 grid for every readable image."""
    return pictures.compute_cell_colours(
        read_table_repartitioned(spark, data_dir, "pet_images", "image_id")
    )
