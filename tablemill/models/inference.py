"""Batch inference on image DataFrames, and model persistence."""

import io
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tablemill.functions.pixels import Shape, map_images
from tablemill.functions.scores import argmax_class
from tablemill.models.network import Network
from tablemill.session import limit_arrow_batch_size
from tablemill.sources import files
from tablemill.sources.versions import resolve_current_version, new_version

# A model maps a batch of raw images with shape (n, height, width, channels) to scores with shape (n, classes).
Model = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LinearModel:
    """Linear model computing ``pixels @ weights / divisor``. Integer weights give exact scores for any batching."""

    weights: np.ndarray
    divisor: float = 1.0

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        return (
            batch.reshape(len(batch), -1).astype(np.float64)
            @ self.weights
            / self.divisor
        )


class OnnxModel:
    """An externally trained ONNX model. It must accept unscaled channels-first floats with a dynamic batch size."""

    def __init__(self, content: bytes):
        self.content = content

    def __getstate__(self) -> dict:
        return {"content": self.content}

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        tensors = batch.transpose(0, 3, 1, 2).astype(np.float32, order="C")
        return self._runtime.run(None, {self._runtime.get_inputs()[0].name: tensors})[0]

    @cached_property
    def _runtime(self):
        import onnxruntime

        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(self.content, options)


_MODEL_CLASSES = {
    model_class.__name__: model_class for model_class in (LinearModel, Network)
}
_MODEL_FILE = "model.npz"


def batch_inference(images_df: DataFrame, model: Model, shape: Shape) -> DataFrame:
    """Replace ``pixels`` with the class ``scores`` and the top-1 ``prediction``. Both are null for null pixels."""
    limit_arrow_batch_size(images_df.sparkSession)
    scores = map_images(
        lambda batch: np.asarray(model(batch), np.float64),
        "array<double>",
        shape,
        "pixels",
    )
    return (
        images_df.withColumn("scores", scores)
        .withColumn("prediction", argmax_class("scores"))
        .drop("pixels")
    )


def persist_model(spark: SparkSession, model: LinearModel | Network, path: str) -> None:
    """Save the model as a new version of ``path``. Only plain arrays are stored, so loading executes no code."""
    buffer = io.BytesIO()
    np.savez(buffer, kind=type(model).__name__, **asdict(model))
    with new_version(spark, path) as version_dir:
        files.write_bytes(spark, f"{version_dir}/{_MODEL_FILE}", buffer.getvalue())


def load_model(spark: SparkSession, path: str, allow_untrained: bool = False) -> Model:
    """Load the latest model saved to ``path`` by ``persist_model``, or a ``.onnx`` file.

    Raises ``ValueError`` if the network had no training images, unless ``allow_untrained`` is set.
    """
    if path.endswith(".onnx"):
        return OnnxModel(files.read_bytes(spark, path))
    arrays = dict(
        np.load(
            io.BytesIO(
                files.read_bytes(
                    spark, f"{resolve_current_version(spark, path)}/{_MODEL_FILE}"
                )
            )
        )
    )
    if arrays.get("epochs") == 0 and not allow_untrained:
        raise ValueError(
            f"The model at {path} is untrained: it had no training pictures, so its weights are random"
        )
    return _MODEL_CLASSES[str(arrays.pop("kind"))](**arrays)
