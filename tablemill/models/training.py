"""Data-parallel training with local SGD: tasks train network replicas on their shards, and Spark averages the weights.

Images are partitioned into waves (synchronization rounds) of bounded size. Replicas are averaged after each wave, which
limits drift regardless of table size. A task depends only on stored images and the last average, so it can be retried.
"""

import logging
import math
import random
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from tablemill.functions.draws import DEFAULT_SEED, random_long
from tablemill.functions.pixels import (
    Shape,
    in_low_stacks,
    jitter,
    rotate,
    to_image_batch,
)
from tablemill.models.network import Network
from tablemill.operators.images import random_jitter_params, random_rotation_params
from tablemill.operators.sampling import BATCH_SIZE, TRAIN, epoch_shuffle_key
from tablemill.sources.files import escape_glob, glob_paths
from tablemill.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

_REPLICA_SCHEMA = "shard int, images bigint, loss double, weights binary"
_AUGMENTATION_COLUMNS = ("angle", "brightness", "hue_shift", "hue_first")


@dataclass(frozen=True)
class TrainingSettings:
    """Network training hyperparameters.

    Each of a wave's ``shards`` trains a replica on up to ``max_shard_images`` images. The shard count defaults to
    ``sqrt(image count / min_shard_images)``, so shard count and size grow at the same rate. Sharding is independent of
    the cluster, so the same images and settings give the same weights anywhere. With more than ``max_collected``
    replicas, they are first averaged in groups on the executors.
    """

    epochs: int
    augment: bool = False
    hidden: int = 128
    batch_size: int = BATCH_SIZE
    rate: float = 0.003
    seed: int = DEFAULT_SEED
    shards: int | None = None
    min_shard_images: int = 128
    max_shard_images: int = 8192
    max_collected: int = 32


@dataclass(frozen=True)
class ShardedImages:
    """The stored ``rows`` of all splits, and the partition directory of each wave of training images."""

    rows: DataFrame
    waves: list[str]
    shards: int


def shard_images(
    images_df: DataFrame, key: str, training_count: int, settings: TrainingSettings
) -> ShardedImages:
    """Shard the images and write them to Parquet once, so that epochs need no Spark shuffle.

    ``images_df`` must have a unique ``key`` and ``label``, ``pixels`` and ``split`` columns. The output is partitioned
    by split and wave, with one file per shard in each partition.
    """
    spark = images_df.sparkSession
    path = new_scratch_path(images_df.sparkSession, "pictures")
    num_shards = settings.shards or max(
        1, math.isqrt(training_count // settings.min_shard_images)
    )
    num_waves = max(
        1, math.ceil(training_count / (num_shards * settings.max_shard_images))
    )
    num_buckets = {"shard": num_shards, "wave": num_waves}
    sharded_df = images_df.withColumns(
        {
            name: pmod(random_long(name, settings.seed, key), count).cast("int")
            for name, count in num_buckets.items()
        }
    )
    partitioned_df = sharded_df.repartitionById(
        num_waves * num_shards, col("wave") * num_shards + col("shard")
    )
    partitioned_df.write.parquet(path, partitionBy=["split", "wave"])
    stored_df = spark.read.schema(sharded_df.schema).parquet(escape_glob(path))
    return ShardedImages(
        stored_df,
        glob_paths(spark, f"{escape_glob(path)}/split={TRAIN}/wave=*"),
        num_shards,
    )


def train_epochs(
    dataset: ShardedImages,
    key: str,
    shape: Shape,
    network: Network,
    settings: TrainingSettings,
) -> Iterator[Network]:
    """Yield the network after each epoch. With no training images, its ``epochs`` stays 0, marking it as untrained.

    Raises ``FloatingPointError`` as soon as the loss or weights become NaN or infinite.
    """
    if not dataset.waves:
        logger.warning("There are no training pictures, so the network stays untrained")
    reader = dataset.rows.sparkSession.read.schema(
        dataset.rows.drop("split", "wave").schema
    )
    rng = random.Random(settings.seed)
    for epoch in range(1, settings.epochs + 1):
        for wave_path in rng.sample(dataset.waves, len(dataset.waves)):
            wave_df = _prepare_epoch(
                reader.parquet(escape_glob(wave_path)), key, epoch, settings
            )
            replicas_df = wave_df.mapInArrow(
                partial(_train_shards, network, shape, settings), _REPLICA_SCHEMA
            )
            if dataset.shards > settings.max_collected:
                replicas_df = replicas_df.groupBy(
                    col("shard") % settings.max_collected
                ).applyInArrow(_average_replicas, _REPLICA_SCHEMA)

            (averaged,) = _average_replicas(replicas_df.toArrow()).to_pylist()
            network = replace(
                network,
                weights=np.frombuffer(averaged["weights"], np.float32),
                epochs=epoch,
            )
            if not (
                math.isfinite(averaged["loss"]) and np.isfinite(network.weights).all()
            ):
                raise FloatingPointError(
                    f"The training loss became NaN or infinite in epoch {epoch}"
                )
        yield network


def _prepare_epoch(
    wave_df: DataFrame, key: str, epoch: int, settings: TrainingSettings
) -> DataFrame:
    """Sort each shard by the epoch's shuffle key and, if enabled, add the epoch's random augmentation parameters."""
    sorted_df = wave_df.sortWithinPartitions(
        "shard", epoch_shuffle_key(key, lit(epoch), settings.seed), key
    )
    if not settings.augment:
        return sorted_df
    return sorted_df.withColumns(
        random_rotation_params(key, settings.seed, epoch)
        | random_jitter_params(key, settings.seed, epoch)
    )


def _train_shards(
    network: Network,
    shape: Shape,
    settings: TrainingSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train one replica per shard, even if Spark packs several shard files into the same partition."""

    def extract_features(images: np.ndarray, *aug_params: np.ndarray) -> np.ndarray:
        if aug_params:
            angle, brightness, hue_shift, hue_first = aug_params
            images = jitter(rotate(images, angle), brightness, hue_shift, hue_first)
        return network.features(images)

    def build_examples(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        params = (
            [np.asarray(chunk[name]) for name in _AUGMENTATION_COLUMNS]
            if settings.augment
            else []
        )
        return in_low_stacks(
            extract_features, to_image_batch(chunk["pixels"], shape), *params
        ), np.array(chunk["label"])

    chunks = (
        batch.filter(pc.equal(batch["shard"], shard))
        for batch in batches
        for shard in batch["shard"].unique()
    )
    for shard, shard_chunks in groupby(
        chunks, key=lambda chunk: chunk["shard"][0].as_py()
    ):
        features, labels = map(np.concatenate, zip(*map(build_examples, shard_chunks)))
        replica, loss = network.trained(
            features, labels, settings.batch_size, settings.rate
        )
        yield from _copy(shard, len(labels), loss, replica.weights).to_batches()


def _average_replicas(copies: pa.Table) -> pa.Table:
    """Average the replicas, weighted by image count. Sorting by shard makes the summation order deterministic."""
    columns = copies.sort_by("shard").to_pydict()
    weights = [np.frombuffer(buffer, np.float32) for buffer in columns["weights"]]
    mean_weights = np.average(weights, axis=0, weights=columns["images"]).astype(
        np.float32
    )
    return _copy(
        columns["shard"][0], sum(columns["images"]), sum(columns["loss"]), mean_weights
    )


def _copy(shard: int, count: int, loss: float, weights: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "shard": np.int32([shard]),
            "images": [count],
            "loss": [loss],
            "weights": [weights.tobytes()],
        }
    )
