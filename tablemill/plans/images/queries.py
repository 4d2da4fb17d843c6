"""Jobs over ``grey_images`` and ``colour_images``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tablemill.functions.pixels import is_valid_image
from tablemill.models.inference import persist_model
from tablemill.models.training import ShardedImages
from tablemill.operators.filters import drop_last, is_last
from tablemill.operators.images import (
    jitter_images,
    normalize_images,
    pixels_to_image,
    rotate_images,
)
from tablemill.operators.sampling import assign_ordered_batches, assign_shuffled_batches
from tablemill.parallel import ensure_parallelism
from tablemill.plans.images.classification import (
    COLOUR_TASK,
    GREY_TASK,
    KEY,
    compute_learning_curves,
    predict_and_write_submission,
    split_images,
    train_image_classifier,
    train_best_checkpoint,
)
from tablemill.sources.schemas import GREY_PIXEL_COLUMNS
from tablemill.sources.scratch import new_scratch_path
from tablemill.sources.tables import read_table


def grey_image_classify(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the 10-class classifier and score every greyscale image. Writes ``model`` and ``submission``.

    Incomplete images are skipped, as is the last labelled image, which may be truncated in the source data.
    """
    output = output or new_scratch_path(spark, "grey-classifier")
    images = _split_grey_images(spark, data_dir)
    *_, network = train_image_classifier(images, GREY_TASK)
    persist_model(spark, network, f"{output}/model")
    return predict_and_write_submission(
        images, network, GREY_TASK, f"{output}/submission"
    )


def colour_image_classify(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the 26-class classifier with augmentation and predict with the best checkpoint. Writes ``model`` and ``submission``."""
    output = output or new_scratch_path(spark, "colour-classifier")
    images = _split_colour_images(spark, data_dir)
    best_network = train_best_checkpoint(images, COLOUR_TASK, f"{output}/model")
    return predict_and_write_submission(
        images, best_network, COLOUR_TASK, f"{output}/submission"
    )


def image_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grey classifier's loss and accuracy on its training and validation pictures after each epoch."""
    return compute_learning_curves(_split_grey_images(spark, data_dir), GREY_TASK)


def colour_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the colour classifier's per-epoch loss and accuracy, measured on unaugmented images."""
    return compute_learning_curves(_split_colour_images(spark, data_dir), COLOUR_TASK)


def image_epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign greyscale images to batches of 16: reshuffled per epoch if labelled, otherwise in order as epoch 0."""
    images_df = read_table(spark, data_dir, "grey_images", [KEY, "label"])
    train_batches_df = assign_shuffled_batches(
        images_df.filter(_is_labelled()).select(KEY), KEY, GREY_TASK.training.epochs
    )
    test_batches_df = assign_ordered_batches(
        images_df.filter(~_is_labelled()).select(KEY), KEY
    )
    return train_batches_df.unionByName(test_batches_df.withColumn("epoch", lit(0)))


def grey_image_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each complete greyscale image into an array, dropping the last labelled row as it may be truncated."""
    wide_df = read_table(spark, data_dir, "grey_images")
    filtered_df = drop_last(wide_df, KEY, among=_is_labelled())
    packed_df = pixels_to_image(
        filtered_df, GREY_PIXEL_COLUMNS, GREY_TASK.shape, complete_only=True
    )
    return packed_df.withColumn("pixels", col("pixels").cast("array<float>"))


def image_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the complete colour images to standardised channel-first tensors."""
    return normalize_images(
        _read_complete_colour_images(spark, data_dir), COLOUR_TASK.shape
    )


def image_rotate(spark: SparkSession, data_dir: str, epoch: int = 1) -> DataFrame:
    """Return the complete colour images, applying the training rotation for ``epoch`` to the labelled ones."""
    rotated_df = rotate_images(
        _read_complete_colour_images(spark, data_dir),
        COLOUR_TASK.shape,
        KEY,
        only=_is_labelled(),
        epoch=epoch,
    )
    return rotated_df.select(KEY, "label", "angle", "pixels")


def image_colour_jitter(
    spark: SparkSession, data_dir: str, epoch: int = 1
) -> DataFrame:
    """Return the complete colour images, applying the training colour jitter for ``epoch`` to the labelled ones."""
    jittered_df = jitter_images(
        _read_complete_colour_images(spark, data_dir),
        COLOUR_TASK.shape,
        KEY,
        only=_is_labelled(),
        epoch=epoch,
    )
    return jittered_df.select(
        KEY, "label", "brightness", "hue_shift", "hue_first", "pixels"
    )


def _is_labelled() -> Column:
    return col("label").isNotNull()


def _read_complete_colour_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "colour_images"), KEY).filter(
        is_valid_image("pixels", COLOUR_TASK.shape)
    )


def _split_colour_images(spark: SparkSession, data_dir: str) -> ShardedImages:
    valid_pixels = when(is_valid_image("pixels", COLOUR_TASK.shape), col("pixels"))
    return split_images(
        read_table(spark, data_dir, "colour_images").withColumn("pixels", valid_pixels),
        COLOUR_TASK,
    )


def _split_grey_images(spark: SparkSession, data_dir: str) -> ShardedImages:
    packed_df = pixels_to_image(
        read_table(spark, data_dir, "grey_images"), GREY_PIXEL_COLUMNS, GREY_TASK.shape
    )
    valid_pixels = when(~is_last(packed_df, KEY, among=_is_labelled()), col("pixels"))
    return split_images(packed_df.withColumn("pixels", valid_pixels), GREY_TASK)
