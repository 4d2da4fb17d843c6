"""Tests for the neural network, distributed training and inference with saved models."""

from dataclasses import replace

import numpy as np
import pytest

from tablemill.functions.pixels import Shape, pixels_to_binary
from tablemill.models.inference import (
    LinearModel,
    batch_inference,
    load_model,
    persist_model,
)
from tablemill.models.network import Network
from tablemill.models.training import TrainingSettings, shard_images, train_epochs
from tests.support import assert_same_rows, table

SHAPE = Shape(6, 6, 1)
LABELS = np.arange(900) % 3
SETTINGS = TrainingSettings(epochs=3, min_shard_images=50, shards=4, rate=0.01)


@pytest.fixture
def stack():
    """Return random-noise images with a bright row whose position encodes the class."""
    images = np.random.default_rng(0).integers(
        0, 120, (len(LABELS), *SHAPE), dtype=np.uint8
    )
    images[np.arange(len(LABELS)), 2 * LABELS] += 130
    return images


@pytest.fixture
def network():
    return Network.untrained(
        SHAPE, classes=3, hidden=16, means=[0], deviations=[1], seed=1
    )


def train(spark, images, network, settings, partitions=3):
    rows = [
        (image_id, int(LABELS[image_id]), images[image_id].tobytes(), "train")
        for image_id in range(600)
    ]
    images_df = table(
        spark, rows, "id int, label int, pixels binary, split string", partitions
    )
    return list(
        train_epochs(
            shard_images(images_df, "id", len(rows), settings),
            "id",
            SHAPE,
            network,
            settings,
        )
    )


def test_first_update_follows_negative_numerical_gradient(stack, network):
    network = replace(network, weights=network.weights.astype(np.float64))
    features = network.features(stack[:16]).astype(np.float64)
    labels = LABELS[:16]

    def compute_loss(weights):
        return replace(network, weights=weights).trained(features, labels, 16, rate=0)[
            1
        ]

    perturbations = 1e-6 * np.eye(len(network.weights))
    gradient = (
        np.array(
            [
                compute_loss(network.weights + eps)
                - compute_loss(network.weights - eps)
                for eps in perturbations
            ]
        )
        / 2e-6
    )
    update = (
        network.trained(features, labels, 16, rate=1e-3)[0].weights - network.weights
    )
    is_significant = np.abs(gradient) > 1e-3
    assert is_significant.mean() > 0.8 and np.array_equal(
        np.sign(update[is_significant]), -np.sign(gradient[is_significant])
    )


@pytest.mark.parametrize(
    "settings",
    [SETTINGS, replace(SETTINGS, max_shard_images=60, max_collected=2)],
    ids=["one wave", "many waves"],
)
def test_network_learns_synthetic_pattern(spark, stack, network, settings):
    epoch_models = train(spark, stack, network, settings)
    assert len(epoch_models) == 3
    assert (epoch_models[-1](stack[600:]).argmax(axis=1) == LABELS[600:]).mean() > 0.95


def test_training_is_independent_of_partitioning_and_core_count(
    spark, stack, network, monkeypatch, request
):
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.minPartitionNum"))
    weights = []
    for num_cores in (1, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        spark.conf.set("spark.sql.files.minPartitionNum", num_cores)
        weights.append(
            train(
                spark,
                stack,
                network,
                replace(SETTINGS, shards=None),
                partitions=num_cores,
            )[-1].weights
        )
    assert np.array_equal(*weights)


def test_pixels_to_binary_never_clips_values(spark):
    images_df = table(spark, [([-7, 300],)], "pixels array<smallint>")
    shape = Shape(1, 2, 1)
    packed_df = images_df.select(
        pixels_to_binary("pixels", shape, wide=True).alias("pixels")
    )
    assert batch_inference(
        packed_df, lambda batch: batch.reshape(-1, 2), shape
    ).first().scores == [-7, 300]
    with pytest.raises(Exception, match="not in range"):
        images_df.select(pixels_to_binary("pixels", shape)).collect()


def test_training_raises_on_nan_loss(spark, stack, network):
    with pytest.raises(FloatingPointError, match="epoch 1"):
        train(spark, stack, network, replace(SETTINGS, rate=1e30))


def test_save_load_round_trip_preserves_scores(spark, stack, network, tmp_path):
    for model in (
        replace(network, epochs=1),
        LinearModel(np.arange(72.0).reshape(36, 2), 10),
    ):
        persist_model(spark, model, str(tmp_path))
        assert np.array_equal(load_model(spark, str(tmp_path))(stack), model(stack))
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "absent"))


@pytest.fixture
def pairs(spark):
    return table(
        spark, [(1, [3, 9]), (2, [4, 4]), (3, None)], "id int, pixels array<smallint>"
    )


def test_batch_inference_accepts_any_callable(pairs):
    scored_df = batch_inference(
        pairs, lambda batch: -batch.reshape(len(batch), 2), Shape(1, 2, 1)
    )
    assert_same_rows(
        scored_df.collect(),
        [(1, [-3.0, -9.0], 0), (2, [-4.0, -4.0], 0), (3, None, None)],
    )


def build_flatten_onnx_model():
    """Return a serialized ONNX model with a single Flatten node, so each pixel becomes a class score."""

    def encode_field(field_number, *chunks):
        payload = b"".join(chunks)
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    float_type = encode_field(2, encode_field(1, b"\x08\x01"))
    node = encode_field(
        1, encode_field(1, b"x"), encode_field(2, b"y"), encode_field(4, b"Flatten")
    )
    graph = encode_field(
        7,
        node,
        encode_field(2, b"g"),
        encode_field(11, encode_field(1, b"x"), float_type),
        encode_field(12, encode_field(1, b"y"), float_type),
    )
    return b"\x08\x08" + graph + encode_field(8, b"\x10\x0d")


def test_batch_inference_accepts_onnx_model(spark, pairs, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "model.onnx").write_bytes(build_flatten_onnx_model())
    scored_df = batch_inference(
        pairs, load_model(spark, str(tmp_path / "model.onnx")), Shape(1, 2, 1)
    )
    assert_same_rows(
        scored_df.collect(), [(1, [3.0, 9.0], 1), (2, [4.0, 4.0], 0), (3, None, None)]
    )
