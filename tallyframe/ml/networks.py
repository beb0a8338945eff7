"""Image feature extraction with a pretrained ONNX network, such as InceptionV3, for transfer learning."""

import json
from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import SparkSession

from tallyframe.ml.image_features import resize
from tallyframe.sources.folders import read_text_file, write_note

# The weights are broadcast once to each executor. InceptionV3 is about 90 MB.
MAX_NETWORK_BYTES = 512 * 2**20

# InceptionV3 expects 299 x 299 images with channel values in [-1, 1].
INCEPTION_SIZE = 299
INCEPTION_MEAN = INCEPTION_SCALE = 127.5


class NetworkExtractor:
    """Extractor that runs an ONNX network and flattens one of its outputs. Requires ``onnxruntime`` on the executors.

    The input size and layout (channels first or last) are read from the network; ``size`` is the fallback for
    dynamic dimensions. Pixels are normalized as ``(value - centre) / scale``, where each parameter is a scalar or
    three per-channel values. ``output`` names the layer to extract and defaults to the network's first output.
    """

    def __init__(
        self,
        spark: SparkSession,
        network_path: str,
        output: str | None = None,
        size: int = INCEPTION_SIZE,
        centre: float | Sequence[float] = INCEPTION_MEAN,
        scale: float | Sequence[float] = INCEPTION_SCALE,
    ):
        file_df = spark.read.format("binaryFile").load(network_path)
        file_sizes = [length for (length,) in file_df.select("length").take(2)]
        if len(file_sizes) != 1 or file_sizes[0] > MAX_NETWORK_BYTES:
            raise ValueError(
                f"{network_path} must be one file of at most {MAX_NETWORK_BYTES} bytes"
            )
        self._weights = spark.sparkContext.broadcast(bytes(file_df.first().content))
        self._output = output
        self._size = size
        self._centre = centre
        self._scale = scale

    def __call__(self, images: Sequence[np.ndarray]) -> np.ndarray:
        [input_spec] = self._session.get_inputs()
        channels_first = input_spec.shape[1] == 3
        spatial_dims = input_spec.shape[2:] if channels_first else input_spec.shape[1:3]
        height, width = (
            dim if isinstance(dim, int) else self._size for dim in spatial_dims
        )
        normalized = (
            (resize(pixels, height, width) - self._centre) / self._scale
            for pixels in images
        )
        batch = np.stack([image.astype(np.float32) for image in normalized])
        if channels_first:
            batch = batch.transpose(0, 3, 1, 2)

        # Many exported networks have a fixed batch size of 1.
        input_tensors = batch[:, None] if input_spec.shape[0] == 1 else [batch]
        output_name = self._output or self._session.get_outputs()[0].name
        results = [
            self._session.run([output_name], {input_spec.name: tensor})[0]
            for tensor in input_tensors
        ]
        return np.concatenate(results).reshape(len(images), -1)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the weights and settings to a new directory."""
        centre, scale = (
            np.asarray(values).tolist() for values in (self._centre, self._scale)
        )
        settings = {
            "output": self._output,
            "size": self._size,
            "centre": centre,
            "scale": scale,
        }
        write_note(spark, f"{folder}/network.onnx", self._weights.value)
        write_note(spark, f"{folder}/settings.json", json.dumps(settings))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NetworkExtractor":
        """Load an extractor written by ``save``."""
        return cls(
            spark,
            f"{folder}/network.onnx",
            **json.loads(read_text_file(spark, f"{folder}/settings.json")),
        )

    @cached_property
    def _session(self):
        """Inference session, created once per task and single-threaded to match the task's CPU allocation."""
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self._weights.value, options, providers=["CPUExecutionProvider"]
        )
