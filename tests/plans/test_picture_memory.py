"""Tests that images reach Python in batches of a few megabytes, regardless of partition size."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit, size

from tablemill.functions import pixels
from tablemill.models.inference import batch_inference
from tablemill.operators.images import jitter_images
from tablemill.plans.images.classification import COLOUR_TASK

MEMORY_LIMIT_BYTES = 5 * 2**20


@pytest.fixture
def one_task_of_pictures(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    pixels_col = array_repeat(
        (col("id") % 256).cast("smallint"), COLOUR_TASK.shape.size
    )
    return spark.range(2000, numPartitions=1).withColumn("pixels", pixels_col)


@pytest.fixture
def large_stacks_fail(monkeypatch):
    original_fn = pixels.in_low_stacks

    def enforce_memory_limit(transform, batch, *args):
        if batch.nbytes > MEMORY_LIMIT_BYTES:
            raise MemoryError(f"{len(batch)} pictures arrived at once")
        return original_fn(transform, batch, *args)

    monkeypatch.setattr(pixels, "in_low_stacks", enforce_memory_limit)


def test_colour_jitter_batches_stay_within_memory_limit(
    one_task_of_pictures, large_stacks_fail
):
    jittered_df = jitter_images(
        one_task_of_pictures, COLOUR_TASK.shape, "id", lit(True)
    )
    assert (
        jittered_df.agg(F.sum(size("pixels"))).first()[0]
        == 2000 * COLOUR_TASK.shape.size
    )


def test_inference_batches_stay_within_memory_limit(
    one_task_of_pictures, large_stacks_fail
):
    scored_df = batch_inference(
        one_task_of_pictures,
        lambda batch: np.eye(2)[batch[:, 0, 0, 0] % 2],
        COLOUR_TASK.shape,
    )
    assert scored_df.select("id", "prediction").collect() == [
        (i, i % 2) for i in range(2000)
    ]
