"""Image feature extraction on the executors, with pluggable extractors."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.folders import read_text_file, write_note

# Maps uint8 RGB images of shape (height, width, 3), top row first, to one feature vector each.
Extractor = Callable[[Sequence[np.ndarray]], Sequence[np.ndarray]]

DEFAULT_BATCH_SIZE = 64


def extract_features(
    df: DataFrame,
    extractor: Extractor,
    batch_size: int = DEFAULT_BATCH_SIZE,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Replace the ``image`` column with ``features``, an array of doubles.

    Rows without a decoded image are dropped, or get null features if ``keep_unreadable`` is set.
    """
    schema = (
        df.drop("image")
        .withColumn("features", F.lit(None).cast("array<double>"))
        .schema
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                chunk = batch.slice(start, batch_size)
                images = chunk["image"].to_pylist()
                pixel_arrays = [_decode_pixels(**image) for image in images if image]
                vectors = iter(extractor(pixel_arrays) if pixel_arrays else ())
                features = [
                    np.asarray(next(vectors), float) if image else None
                    for image in images
                ]
                yield chunk.append_column(
                    "features", pa.array(features, pa.list_(pa.float64()))
                ).drop_columns("image")

    return (
        df if keep_unreadable else df.filter(F.col("image").isNotNull())
    ).mapInArrow(extract, schema)


def make_colour_grid_extractor(grid_size: int) -> Extractor:
    """Build an extractor of mean RGB values per cell of a square grid, in row-major order. Empty cells are NaN."""
    return lambda images: [_cell_means(pixels, grid_size).ravel() for pixels in images]


@dataclass(frozen=True)
class Thumbnail:
    """Extractor that resizes each image to ``size`` x ``size`` and flattens it into a fixed-length vector."""

    size: int

    def __call__(self, images: Sequence[np.ndarray]) -> list[np.ndarray]:
        return [resize(pixels, self.size, self.size).ravel() for pixels in images]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the thumbnail size to a new directory."""
        write_note(spark, f"{folder}/size", str(self.size))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Thumbnail":
        """Load an extractor written by ``save``."""
        return cls(int(read_text_file(spark, f"{folder}/size")))


def resize(pixels: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize with bilinear interpolation. Downsampling widens the kernel so every source pixel contributes."""

    def build_weights(source_size: int, target_size: int) -> np.ndarray:
        scale = source_size / target_size
        offsets = (np.arange(target_size)[:, None] + 0.5) * scale - (
            np.arange(source_size) + 0.5
        )
        kernel = np.maximum(1 - np.abs(offsets) / max(scale, 1), 0)
        return kernel / kernel.sum(axis=1, keepdims=True)

    return _apply_separable_weights(
        pixels,
        build_weights(pixels.shape[0], height),
        build_weights(pixels.shape[1], width),
    )


def _cell_means(pixels: np.ndarray, grid_size: int) -> np.ndarray:
    row_weights, col_weights = (
        np.eye(grid_size)[:, np.arange(dim) * grid_size // dim]
        for dim in pixels.shape[:2]
    )
    counts = np.outer(row_weights.sum(axis=1), col_weights.sum(axis=1))
    return (
        _apply_separable_weights(pixels, row_weights, col_weights)
        / np.where(counts > 0, counts, np.nan)[..., None]
    )


def _apply_separable_weights(
    pixels: np.ndarray, row_weights: np.ndarray, col_weights: np.ndarray
) -> np.ndarray:
    """Compute weighted sums over the pixel rows, then over the columns."""
    return col_weights @ (row_weights @ pixels.reshape(len(pixels), -1)).reshape(
        len(row_weights), -1, 3
    )


def _decode_pixels(
    width: int, height: int, channels: int, row_bytes: int, bottom_up: bool, data: bytes
) -> np.ndarray:
    rows = np.frombuffer(data, np.uint8).reshape(height, row_bytes)[
        :: -1 if bottom_up else 1
    ]
    raw_pixels = rows[:, : width * channels].reshape(height, width, channels)
    return raw_pixels[..., [2, 1, 0] if channels >= 3 else [0, 0, 0]]
