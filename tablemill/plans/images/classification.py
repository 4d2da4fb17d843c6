"""Image classifier training, per-epoch evaluation and inference on unlabelled images."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, struct, transform, when

from tablemill.functions.pixels import (
    CHANNEL_DEVIATIONS,
    CHANNEL_MEANS,
    Shape,
    pixels_to_binary,
    map_images,
)
from tablemill.functions.scores import argmax_class, cross_entropy
from tablemill.models.inference import batch_inference, load_model, persist_model
from tablemill.models.network import Network
from tablemill.models.training import (
    ShardedImages,
    TrainingSettings,
    shard_images,
    train_epochs,
)
from tablemill.operators.joins import attach_predictions
from tablemill.operators.metrics import accuracy, epoch_metrics
from tablemill.operators.sampling import (
    TRAIN,
    VALIDATION,
    assign_ordered_batches,
    stratified_split,
)
from tablemill.operators.sequences import mark_best_steps
from tablemill.parallel import prefetch
from tablemill.session import limit_arrow_batch_size, create_local_dataframe
from tablemill.sources.csv_files import write_csv
from tablemill.sources.scratch import materialize

logger = logging.getLogger(__name__)

KEY = "image_id"
TEST, SKIPPED = "test", "skipped"


@dataclass(frozen=True)
class ImageTask:
    """Configuration for a classification task: image shape, normalisation, training settings and submission column.

    If ``wide_values`` is set, pixel values may fall outside the range 0 to 255.
    """

    shape: Shape
    classes: int
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    training: TrainingSettings
    submission_column: str
    held_out: float = 0.1
    wide_values: bool = False


GREY_TASK = ImageTask(
    Shape(28, 28, 1),
    10,
    (0.0,),
    (1.0,),
    TrainingSettings(epochs=20),
    "label",
    wide_values=True,
)
COLOUR_TASK = ImageTask(
    Shape(32, 32, 3),
    26,
    CHANNEL_MEANS,
    CHANNEL_DEVIATIONS,
    TrainingSettings(epochs=30, augment=True),
    "Category",
)


def split_images(images_df: DataFrame, task: ImageTask) -> ShardedImages:
    """Assign each image a ``split`` and write the images once as binary shards for training.

    Images with a valid class label are stratified into ``train`` and ``validation``. Unlabelled images are ``test``.
    Images with null pixels or an out-of-range label are ``skipped``, and their pixels are set to null.
    """
    limit_arrow_batch_size(images_df.sparkSession)
    has_valid_label = col("label").between(0, task.classes - 1)
    valid_pixels = when(has_valid_label | col("label").isNull(), col("pixels"))
    cleaned_df = images_df.select(KEY, "label", valid_pixels.alias("pixels"))
    # Filter after the checkpoint; otherwise predicate pushdown would inline the whole pixel-packing expression.
    valid_label = when(col("pixels").isNotNull(), col("label"))
    labels_df = materialize(cleaned_df.select(KEY, valid_label.alias("label"))).dropna(
        subset="label"
    )
    split_df = stratified_split(
        cleaned_df, "label", KEY, task.held_out, task.training.seed, labels_df
    )
    split_col = (
        when(col("pixels").isNull(), SKIPPED)
        .when(col("label").isNull(), TEST)
        .otherwise(col("split"))
    )
    packed_df = split_df.withColumn(
        "pixels", pixels_to_binary("pixels", task.shape, task.wide_values)
    ).withColumn("split", split_col)
    return shard_images(
        packed_df, KEY, round(labels_df.count() * (1 - task.held_out)), task.training
    )


def train_image_classifier(images: ShardedImages, task: ImageTask) -> Iterator[Network]:
    """Train on the ``train`` rows from ``split_images``, yielding the classifier after each epoch."""
    settings = task.training
    network = Network.untrained(
        task.shape,
        task.classes,
        settings.hidden,
        task.means,
        task.deviations,
        settings.seed,
    )
    return train_epochs(images, KEY, task.shape, network, settings)


def train_best_checkpoint(
    images: ShardedImages, task: ImageTask, model_path: str
) -> Network:
    """Train, save a checkpoint whenever validation accuracy strictly improves, and reload the best checkpoint.

    If the validation split is empty, epochs cannot be compared and the last one is used.
    """
    spark = images.rows.sparkSession
    validation_df = images.rows.filter(col("split") == VALIDATION)
    best_accuracy = None
    for epoch, network in enumerate(
        prefetch(spark, train_image_classifier(images, task)), 1
    ):
        val_accuracy = accuracy(batch_inference(validation_df, network, task.shape))
        if best_accuracy is None or val_accuracy > best_accuracy:
            best_accuracy = val_accuracy
            persist_model(spark, network, model_path)
            logger.info(
                "Saved the model of epoch %d, with validation accuracy %s",
                epoch,
                val_accuracy,
            )
    return load_model(spark, model_path, allow_untrained=True)


def predict_and_write_submission(
    images: ShardedImages, network: Network, task: ImageTask, submission_path: str
) -> DataFrame:
    """Score all rows from ``split_images`` and write the ``test`` predictions as CSV, reporting validation accuracy."""
    scored_df = batch_inference(images.rows, network, task.shape)
    predictions_df = materialize(scored_df.select(KEY, "split", "label", "prediction"))
    val_accuracy = accuracy(predictions_df.filter(col("split") == VALIDATION))
    logger.info("Validation accuracy: %s", val_accuracy)
    submission_df = predictions_df.filter(col("split") == TEST).select(
        KEY, col("prediction").alias(task.submission_column)
    )
    write_csv(
        submission_df,
        submission_path,
        report={"validation_accuracy": val_accuracy, "epochs": int(network.epochs)},
    )
    return predictions_df


def fill_submission(
    template_df: DataFrame, predictions_df: DataFrame, column: str, path: str
) -> DataFrame:
    """Replace the template's placeholder ``column`` with predictions joined on image ID, and write it as CSV."""
    submission_df = materialize(
        attach_predictions(template_df, predictions_df, KEY, column)
    )
    write_csv(submission_df, path)
    return submission_df


def compute_learning_curves(images: ShardedImages, task: ImageTask) -> DataFrame:
    """Train and return ``images``, ``loss`` and ``accuracy`` per ``epoch`` for the train and validation splits."""
    checkpoints = list(train_image_classifier(images, task))
    labelled_df = images.rows.filter(col("split").isin(TRAIN, VALIDATION))
    metrics_df = evaluate_checkpoints(
        _score_checkpoints(labelled_df, checkpoints, task), by=("split",)
    )

    epoch_split_pairs = product(range(1, len(checkpoints) + 1), (TRAIN, VALIDATION))
    grid_df = create_local_dataframe(
        labelled_df.sparkSession, epoch_split_pairs, "epoch int, split string"
    )
    return grid_df.join(metrics_df, ["epoch", "split"], "left").fillna({"images": 0})


def evaluate_checkpoints(scored_df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Compute ``epoch_metrics`` for images with a ``label`` and one ``scores`` array per epoch, batched in ID order.

    Batch assignments are the same in every epoch, so images are ranked once, before exploding to one row per epoch.
    """

    def evaluate_scores(scores: Column) -> Column:
        is_correct = argmax_class(scores) == col("label")
        return struct(
            cross_entropy(scores, "label").alias("loss"), is_correct.alias("correct")
        )

    evaluated_df = materialize(
        scored_df.select(
            KEY, *by, transform("scores", evaluate_scores).alias("verdicts")
        )
    )
    batched_df = assign_ordered_batches(evaluated_df, KEY, by=by).select(
        *by, "batch", posexplode("verdicts")
    )
    return epoch_metrics(
        batched_df.select(*by, "batch", (col("pos") + 1).alias("epoch"), "col.*"),
        ["epoch", *by],
    )


def split_scores_by_epoch(
    scores: Column | str, num_epochs: int, num_classes: int
) -> Column:
    """Split a flat array of concatenated class scores into one array per epoch."""
    return array(
        *[
            F.slice(scores, epoch * num_classes + 1, num_classes)
            for epoch in range(num_epochs)
        ]
    )


def select_checkpoint(scored_df: DataFrame) -> DataFrame:
    """Return each epoch's ``loss`` and ``accuracy``, flagging new bests (``improved``) and the ``selected`` epoch."""
    return mark_best_steps(
        evaluate_checkpoints(scored_df).drop("images"), "epoch", "accuracy"
    )


def _score_checkpoints(
    images_df: DataFrame, checkpoints: Sequence[Network], task: ImageTask
) -> DataFrame:
    """Score each image with every epoch's checkpoint in a single pass."""

    def score_batch(batch: np.ndarray) -> np.ndarray:
        features = checkpoints[0].features(batch)
        return np.hstack([network.scores(features) for network in checkpoints]).astype(
            np.float64
        )

    scored_df = images_df.withColumn(
        "scores", map_images(score_batch, "array<double>", task.shape, "pixels")
    )
    return scored_df.withColumn(
        "scores", split_scores_by_epoch("scores", len(checkpoints), task.classes)
    )
