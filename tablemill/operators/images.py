"""Image preprocessing and augmentation for DataFrames with one image per row in the ``pixels`` column."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tablemill.functions import pixels
from tablemill.functions.columns import quoted
from tablemill.functions.draws import DEFAULT_SEED, random_between, random_long
from tablemill.functions.pixels import (
    CHANNEL_DEVIATIONS,
    CHANNEL_MEANS,
    Shape,
    map_images,
)
from tablemill.session import limit_arrow_batch_size

# Augmentation limits in either direction: rotation in degrees, relative brightness, and fraction of the hue circle.
MAX_DEGREES = 30
MAX_BRIGHTNESS = 0.5
MAX_HUE = 0.3


def pixels_to_image(
    wide_df: DataFrame,
    columns: Sequence[str],
    shape: Shape,
    complete_only: bool = False,
) -> DataFrame:
    """Replace the individual pixel value columns with image shape columns and a ``pixels`` array.

    Rows with any missing pixel value get a null array, or are dropped if ``complete_only`` is set.
    """
    # Building one SQL expression is much faster than building hundreds of Column objects.
    pixel_array = expr(f"array({', '.join(map(quoted, columns))})")
    other_cols = sorted(set(wide_df.columns) - set(columns), key=wide_df.columns.index)
    output_cols = [
        *other_cols,
        *[lit(size).alias(name) for name, size in shape._asdict().items()],
        pixel_array.alias("pixels"),
    ]
    if complete_only:
        return wide_df.dropna(subset=list(columns)).select(output_cols)
    return wide_df.select(output_cols).withColumn(
        "pixels", when(pixels.has_no_nulls("pixels"), col("pixels"))
    )


def normalize_images(
    images: DataFrame,
    shape: Shape,
    means: Sequence[float] = CHANNEL_MEANS,
    deviations: Sequence[float] = CHANNEL_DEVIATIONS,
) -> DataFrame:
    """Replace ``pixels`` with a channel-first ``tensor``, scaled to [0, 1] and then standardised per channel."""
    limit_arrow_batch_size(images.sparkSession)
    normalize_fn = partial(pixels.normalize, means=means, deviations=deviations)
    return images.withColumn(
        "tensor", map_images(normalize_fn, "array<float>", shape, "pixels")
    ).drop("pixels")


def random_rotation_params(
    key: str, seed: int, epoch: int, degrees: float = MAX_DEGREES
) -> dict[str, Column]:
    """Return the expression for each image's random rotation ``angle`` in the given epoch."""
    return {"angle": random_between(-degrees, degrees, "angle", seed, lit(epoch), key)}


def random_jitter_params(
    key: str,
    seed: int,
    epoch: int,
    brightness: float = MAX_BRIGHTNESS,
    hue: float = MAX_HUE,
) -> dict[str, Column]:
    """Return each image's random ``brightness`` factor, ``hue_shift`` and ``hue_first`` flag for the given epoch."""
    return {
        "brightness": random_between(
            1 - brightness, 1 + brightness, "brightness", seed, lit(epoch), key
        ),
        "hue_shift": random_between(-hue, hue, "hue", seed, lit(epoch), key),
        "hue_first": random_long("hue first", seed, lit(epoch), key) < 0,
    }


def rotate_images(
    images: DataFrame,
    shape: Shape,
    key: str,
    only: Column,
    degrees: float = MAX_DEGREES,
    seed: int = DEFAULT_SEED,
    epoch: int = 1,
) -> DataFrame:
    """Rotate images matching ``only`` by a seeded random ``angle``. All other images get an angle of 0."""
    limit_arrow_batch_size(images.sparkSession)
    with_params_df = _add_augmentation_params(
        images, random_rotation_params(key, seed, epoch, degrees), only, otherwise=[0.0]
    )
    return with_params_df.withColumn(
        "pixels",
        map_images(pixels.rotate, _pixel_type(images), shape, "pixels", "angle"),
    )


def jitter_images(
    images: DataFrame,
    shape: Shape,
    key: str,
    only: Column,
    brightness: float = MAX_BRIGHTNESS,
    hue: float = MAX_HUE,
    seed: int = DEFAULT_SEED,
    epoch: int = 1,
) -> DataFrame:
    """Apply seeded brightness and hue jitter to RGB images matching ``only``, adding the parameters as columns."""
    limit_arrow_batch_size(images.sparkSession)
    params = random_jitter_params(key, seed, epoch, brightness, hue)
    with_params_df = _add_augmentation_params(
        images, params, only, otherwise=[1.0, 0.0, False]
    )
    return with_params_df.withColumn(
        "pixels",
        map_images(pixels.jitter, _pixel_type(images), shape, "pixels", *params),
    )


def _add_augmentation_params(
    images: DataFrame,
    params: dict[str, Column],
    only: Column,
    otherwise: Sequence[object],
) -> DataFrame:
    return images.withColumns(
        {
            name: when(only, param).otherwise(default)
            for (name, param), default in zip(params.items(), otherwise)
        }
    )


def _pixel_type(images: DataFrame) -> str:
    return images.schema["pixels"].dataType.simpleString()
