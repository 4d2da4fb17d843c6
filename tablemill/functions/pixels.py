"""Image transforms that run on Arrow batches, since Spark has no vectorised expressions for them.

Each row stores one flattened image in height, width, channel (HWC) order, either as a numeric array or as ``binary``
with uint8 or int16 values. The NumPy functions operate on batches of shape
``(batch_size, height, width, channels)``.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    lit,
    sort_array,
    when,
)

from tablemill.functions.arrow import to_list_array

# Standard ImageNet RGB means and standard deviations, on a scale of 0 to 1.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_DEVIATIONS = (0.229, 0.224, 0.225)

_STACK_HEIGHT = 64


class Shape(NamedTuple):
    """The dimensions of an image."""

    height: int
    width: int
    channels: int

    @property
    def size(self) -> int:
        """The number of values in a flattened image."""
        return self.height * self.width * self.channels


def is_valid_image(pixels: str, shape: Shape) -> Column:
    """Check that an array has exactly ``shape.size`` values, all non-null and between 0 and 255."""
    in_range = (array_min(pixels) >= 0) & (array_max(pixels) <= 255)
    return (F.size(pixels) == shape.size) & in_range & has_no_nulls(pixels)


def has_no_nulls(pixels: Column | str) -> Column:
    """Check that a numeric array is non-null and has no null elements."""
    # Unlike ``forall``, ``array_contains`` supports codegen. With no match, it returns null iff it encountered a null.
    has_sentinel = array_contains(pixels, lit(-1).cast("tinyint"))
    return when(has_sentinel, sort_array(pixels)[0].isNotNull()).otherwise(
        has_sentinel.isNotNull()
    )


def to_image_batch(images: pa.Array, shape: Shape) -> np.ndarray:
    """Convert an Arrow array of complete images to a NumPy batch."""
    if pa.types.is_binary(images.type) or pa.types.is_large_binary(images.type):
        buffer = b"".join(images.to_pylist())
        dtype = "u1" if len(buffer) == len(images) * shape.size else "<i2"
        return np.frombuffer(buffer, dtype).reshape(len(images), *shape)
    return images.flatten().to_numpy().reshape(len(images), *shape)


def in_low_stacks(
    transform: Callable[..., np.ndarray], stack: np.ndarray, *settings: np.ndarray
) -> np.ndarray:
    """Apply ``transform(stack, *settings)`` in small chunks so that intermediate arrays fit in the CPU cache."""
    chunks = [
        slice(start, start + _STACK_HEIGHT)
        for start in range(0, len(stack), _STACK_HEIGHT)
    ]
    return np.concatenate(
        [
            transform(stack[chunk], *[values[chunk] for values in settings])
            for chunk in chunks
        ]
    )


def map_images(
    transform: Callable[..., np.ndarray],
    return_type: str,
    shape: Shape,
    pixels: Column | str,
    *settings: Column | str
) -> Column:
    """Apply a NumPy ``transform(stack, *settings)`` as an Arrow UDF, with one value of each setting per image.

    Images must be complete or null, and nulls propagate. ``return_type`` is an array type or ``binary``.
    """

    def apply(images: pa.Array, *columns: pa.Array) -> pa.Array:
        not_null = images.is_valid().to_numpy(zero_copy_only=False)
        if not not_null.any():
            return pa.nulls(len(images))
        values = [column.to_numpy(zero_copy_only=False)[not_null] for column in columns]
        results = in_low_stacks(
            transform, to_image_batch(images.drop_null(), shape), *values
        )
        column = (
            pa.array([result.tobytes() for result in results])
            if return_type == "binary"
            else to_list_array(results)
        )
        return (
            column
            if not_null.all()
            else column.take(pa.array(np.cumsum(not_null) - 1, mask=~not_null))
        )

    return arrow_udf(apply, return_type)(pixels, *settings)


def pixels_to_binary(pixels: Column | str, shape: Shape, wide: bool = False) -> Column:
    """Pack images as ``binary``, a compact format for data that is shuffled or read repeatedly.

    Values must be 0 to 255, or fit a ``smallint`` if ``wide`` is set. Others fail the job rather than being clipped.
    """
    arrow_type = pa.int16() if wide else pa.uint8()

    def downcast(stack: np.ndarray) -> np.ndarray:
        return pa.array(stack.ravel()).cast(arrow_type).to_numpy().reshape(stack.shape)

    return map_images(downcast, "binary", shape, pixels)


def normalize(
    stack: np.ndarray,
    means: Sequence[float] = CHANNEL_MEANS,
    deviations: Sequence[float] = CHANNEL_DEVIATIONS,
) -> np.ndarray:
    """Return channels-first ``float32`` tensors normalized as ``(value / 255 - mean) / std``."""
    tensors = stack.transpose(0, 3, 1, 2).astype(np.float64, order="C")
    tensors -= 255 * np.reshape(means, (-1, 1, 1))
    tensors *= 1 / (255 * np.reshape(deviations, (-1, 1, 1)))
    return tensors.astype(np.float32)


def rotate(stack: np.ndarray, degrees: np.ndarray) -> np.ndarray:
    """Rotate each image counter-clockwise about its centre, with nearest-neighbour interpolation and zero fill."""
    batch_size, height, width, channels = stack.shape
    angle = np.radians(degrees).reshape(-1, 1, 1)
    centre_row = (height - 1) / 2
    centre_column = (width - 1) / 2
    y = np.arange(height).reshape(-1, 1) - centre_row
    x = np.arange(width) - centre_column
    row = np.rint(centre_row + x * np.sin(angle) + y * np.cos(angle)).astype(np.intp)
    column = np.rint(centre_column + x * np.cos(angle) - y * np.sin(angle)).astype(
        np.intp
    )

    in_bounds = (row >= 0) & (row < height) & (column >= 0) & (column < width)
    source_index = (
        np.arange(batch_size).reshape(-1, 1, 1) * height + row
    ) * width + column
    padded = np.concatenate(
        [stack.reshape(-1, channels), np.zeros((1, channels), stack.dtype)]
    )
    return padded.take(np.where(in_bounds, source_index, -1), axis=0)


def jitter(
    stack: np.ndarray,
    brightness: np.ndarray,
    hue_shift: np.ndarray,
    hue_first: np.ndarray,
) -> np.ndarray:
    """Scale RGB brightness (clipped at 255) and shift hue by a fraction of a turn. ``hue_first`` sets the order."""

    def broadcast_per_image(values: np.ndarray) -> np.ndarray:
        return values.astype(np.float32).reshape(-1, 1, 1)

    planes = np.moveaxis(stack, -1, 0).astype(np.float32, order="C")
    planes = np.minimum(
        planes * broadcast_per_image(np.where(hue_first, 1, brightness)), 255
    )
    planes = _shift_hue(planes, broadcast_per_image(hue_shift))
    planes = np.minimum(
        planes * broadcast_per_image(np.where(hue_first, brightness, 1)), 255
    )
    return np.stack(np.rint(planes).astype(stack.dtype), axis=-1)


def _shift_hue(planes: np.ndarray, hue_shift: np.ndarray) -> np.ndarray:
    """Shift the HSV hue of RGB planes by a fraction of a turn. Hue is computed in units of 60-degree sectors."""
    red, green, blue = planes
    value = planes.max(axis=0)
    chroma = value - planes.min(axis=0)
    red_sector = green - blue
    green_sector = blue - red + 2 * chroma
    blue_sector = red - green + 4 * chroma
    hue_times_chroma = np.where(
        red == value, red_sector, np.where(green == value, green_sector, blue_sector)
    )
    hue = hue_times_chroma / np.maximum(chroma, 1e-6) + 6 * hue_shift

    # A channel equals the HSV value within one sector of its own hue, then drops by the chroma over the next sector.
    distance = hue - np.float32([0, 2, 4]).reshape(-1, 1, 1, 1)
    distance = np.abs(distance - 6 * np.rint(distance / 6))
    return value - chroma * np.clip(distance - 1, 0, 1)
