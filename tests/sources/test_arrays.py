"""Tests for reading NumPy shards. The malformed shards are synthetic."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from tablemill.sources.arrays import read_arrays
from tests.support import assert_same_rows

IMAGES = np.random.default_rng(0).integers(0, 256, (37, 2, 4, 3), dtype=np.uint8)
IDS = 2**60 + np.arange(37)


def write_shard(shard_dir, name, **arrays):
    shard_dir.mkdir(exist_ok=True)
    for role, array in arrays.items():
        np.save(shard_dir / f"{name}.{role}.npy", array)


@pytest.mark.parametrize(
    "piece_bytes", [2**20, 100, 10], ids=["whole", "in pieces", "with empty pieces"]
)
def test_shards_round_trip(spark, tmp_path, piece_bytes):
    shard_dir = tmp_path / "my shards"
    write_shard(shard_dir, "train.0", images=IMAGES, ids=IDS, labels=np.arange(37) // 2)
    write_shard(shard_dir, "grey 50%", images=IMAGES[:2, ..., 0], ids=np.int32([5, 6]))
    write_shard(shard_dir, "void", images=IMAGES[:0], ids=IDS[:0])
    expected = [
        (int(IDS[n]), "train.0", n, n // 2, 2, 4, 3, IMAGES[n].ravel().tolist())
        for n in range(37)
    ]
    expected += [
        (5 + n, "grey 50%", n, None, 2, 4, 1, IMAGES[n, ..., 0].ravel().tolist())
        for n in range(2)
    ]
    assert_same_rows(
        read_arrays(spark, str(shard_dir), piece_bytes).collect(), expected
    )


@pytest.mark.parametrize(
    ("arrays", "complaint"),
    [
        ({"images": IMAGES, "ids": IDS, "labels": np.arange(36)}, "differ in length"),
        ({"ids": IDS}, "no images"),
        ({"images": IMAGES / 255, "ids": IDS}, "unsigned bytes"),
        ({"images": IMAGES, "ids": IDS.astype(object)}, "array of numbers"),
    ],
)
def test_malformed_shard_fails_job(spark, tmp_path, arrays, complaint):
    write_shard(tmp_path, "damaged", **arrays)
    with pytest.raises(PythonException, match=complaint):
        read_arrays(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("name", ["pictures.npy", "grids.NPY", "images.npz"])
def test_unrecognized_array_file_name_raises(spark, tmp_path, name):
    write_shard(tmp_path, "good", images=IMAGES, ids=IDS)
    (tmp_path / name).write_bytes((tmp_path / "good.images.npy").read_bytes())
    with pytest.raises(ValueError, match=name):
        read_arrays(spark, str(tmp_path))
