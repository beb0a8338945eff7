"""Metadata and colour features for the image files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.ml.image_features import make_colour_grid_extractor, extract_features
from tallyframe.sources.images import decode_bitmaps

# Class directory names. Each name's index is its label.
CLASSES = ("cat", "dog")

_CHANNELS = ("red", "green", "blue")


def folder_label(classes: Sequence[str] = CLASSES) -> Column:
    """Return the index of the row's ``folder`` in ``classes``, or null if it is not listed."""
    return F.coalesce(
        *(F.when(F.col("folder") == name, label) for label, name in enumerate(classes))
    ).alias("label")


def build_catalog(files: DataFrame) -> DataFrame:
    """Return each file's label, size in bytes, whether it is a readable bitmap and, if so, its dimensions."""
    return decode_bitmaps(files).select(
        "image_id",
        folder_label(),
        F.length("content").cast("bigint").alias("byte_count"),
        F.col("image").isNotNull().alias("readable"),
        "image.width",
        "image.height",
        "image.channels",
    )


def compute_cell_colours(files: DataFrame, grid_size: int = 4) -> DataFrame:
    """Compute the mean colour of each non-empty grid cell for every readable bitmap."""
    features_df = extract_features(
        decode_bitmaps(files).select("image_id", "image"),
        make_colour_grid_extractor(grid_size),
    )
    cells_df = features_df.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.lit(grid_size * grid_size - 1)))
    )
    channel_means = (
        F.get("features", F.col("cell") * 3 + offset).alias(name)
        for offset, name in enumerate(_CHANNELS)
    )
    return cells_df.select("image_id", "cell", *channel_means).filter(~F.isnan("red"))
