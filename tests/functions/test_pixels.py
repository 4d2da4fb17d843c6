"""Test the vectorised image transforms against per-pixel reference implementations."""

import colorsys
import math

import numpy as np
import pytest

from tablemill.functions.pixels import (
    Shape,
    pixels_to_binary,
    has_no_nulls,
    is_valid_image,
    jitter,
    map_images,
    normalize,
    rotate,
)
from tests.support import evaluate_expression


def rotate_by_hand(picture, degrees):
    height, width, _ = picture.shape
    sine = math.sin(math.radians(degrees))
    cosine = math.cos(math.radians(degrees))
    rotated = np.zeros_like(picture)
    for row, column in np.ndindex(height, width):
        x = column - (width - 1) / 2
        y = row - (height - 1) / 2
        source = round((height - 1) / 2 + x * sine + y * cosine), round(
            (width - 1) / 2 + x * cosine - y * sine
        )
        if 0 <= source[0] < height and 0 <= source[1] < width:
            rotated[row, column] = picture[source]
    return rotated


def jitter_by_hand(picture, brightness, hue_shift, hue_first):
    def adjust_brightness(rgb):
        return [min(value * brightness, 255) for value in rgb]

    def shift_hue(rgb):
        hue, saturation, value = colorsys.rgb_to_hsv(*rgb)
        return colorsys.hsv_to_rgb((hue + hue_shift) % 1, saturation, value)

    pixels = picture.reshape(-1, 3).tolist()
    return np.reshape(
        [
            (
                adjust_brightness(shift_hue(rgb))
                if hue_first
                else shift_hue(adjust_brightness(rgb))
            )
            for rgb in pixels
        ],
        picture.shape,
    )


@pytest.fixture
def stack():
    images = np.random.default_rng(0).integers(0, 256, (4, 6, 10, 3), dtype=np.uint8)
    images[:, 0, :4] = [[0, 0, 0], [255, 255, 255], [90, 90, 90], [255, 255, 0]]
    return images


def test_rotate_uses_nearest_neighbour_interpolation(stack):
    angles = np.array([0, 29.3, -11.7, 180])
    assert np.array_equal(
        rotate(stack, angles), list(map(rotate_by_hand, stack, angles))
    )


def test_positive_angles_rotate_counter_clockwise(stack):
    square = stack[:1, :, :6]
    assert np.array_equal(rotate(square, np.array([90]))[0], np.rot90(square[0]))


def test_jitter_matches_reference_within_rounding_error(stack):
    params = (
        np.array([0.5, 1.5, 1.4, 1.2]),
        np.array([0.3, -0.3, 0.11, -0.07]),
        np.array([True, False, True, False]),
    )
    assert (
        np.abs(jitter(stack, *params) - list(map(jitter_by_hand, stack, *params))).max()
        <= 0.501
    )


def test_zero_strength_jitter_is_noop(stack):
    assert np.array_equal(
        jitter(stack, np.ones(4), np.zeros(4), np.zeros(4, bool)), stack
    )


def test_tensors_are_channel_first_and_standardised(stack):
    assert normalize(stack)[3, 2, 5, 7] == pytest.approx(
        (stack[3, 5, 7, 2] / 255 - 0.406) / 0.225
    )


def test_image_validation_checks_length_range_and_nulls(spark):
    arrays = [[0, 255], [0], [0, 256], [-1, 0], [None, 0], [-1, None], []]
    assert (
        evaluate_expression(
            spark, is_valid_image("x", Shape(1, 2, 1)), arrays, "array<smallint>"
        )
        == [True] + [False] * 6
    )
    assert evaluate_expression(spark, has_no_nulls("x"), arrays, "array<smallint>") == [
        None not in array for array in arrays
    ]


@pytest.mark.parametrize(
    "pictures", [[[1, 2], None, [3, 4]] * 50, [None, None]], ids=["some", "all"]
)
def test_null_images_return_null(spark, pictures):
    doubled = map_images(
        lambda images: 2 * images, "array<smallint>", Shape(1, 2, 1), "x"
    )
    assert evaluate_expression(spark, doubled, pictures, "array<smallint>") == [
        p and [2 * p[0], 2 * p[1]] for p in pictures
    ]
    packed = pixels_to_binary("x", Shape(1, 2, 1))
    assert evaluate_expression(spark, packed, pictures, "array<smallint>") == [
        p and bytes(p) for p in pictures
    ]
