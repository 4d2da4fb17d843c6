"""Jobs that read NumPy array files instead of a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, when, zeroifnull

from tablemill.functions.pixels import Shape
from tablemill.models.inference import batch_inference, load_model
from tablemill.operators.filters import require_columns
from tablemill.operators.sampling import TRAIN
from tablemill.plans.images.classification import COLOUR_TASK, KEY, TEST, ImageTask
from tablemill.sources.arrays import list_shards, read_shard_rows
from tablemill.sources.csv_files import read_csv_with_row_numbers, write_csv
from tablemill.sources.files import escape_glob
from tablemill.sources.scratch import materialize
from tablemill.sources.versions import new_version


def ingest_arrays(
    spark: SparkSession, arrays_dir: str, output: str, table: str = "colour_images"
) -> DataFrame:
    """Ingest a directory of arrays as ``table`` in a new version of ``output``, which can then serve as a ``data_dir``.

    ``image_set`` is ``train`` for labelled images and ``test`` otherwise. ``image_number`` is the index within a set,
    ordered by file name and then position. ``image_id`` is twice that, plus one for ``test``. Returns the written rows.
    """
    images_df = read_shard_rows(list_shards(spark, arrays_dir, by=["labelled"]))
    output_df = images_df.select(
        (2 * col("number") + (~col("labelled")).cast("int")).alias(KEY),
        when(col("labelled"), TRAIN).otherwise(TEST).alias("image_set"),
        col("number").alias("image_number"),
        "label",
        *Shape._fields,
        "pixels",
    )
    with new_version(spark, output) as version_dir:
        output_df.write.parquet(f"{version_dir}/{table}.parquet")
    return spark.read.schema(output_df.schema).parquet(
        escape_glob(f"{version_dir}/{table}.parquet")
    )


def predict_arrays(
    spark: SparkSession,
    model_path: str,
    arrays_dir: str,
    template_path: str,
    output: str,
    task: ImageTask = COLOUR_TASK,
    allow_untrained: bool = False,
) -> DataFrame:
    """Score a directory of arrays with a saved model and write the filled CSV template, preserving its row order.

    The nth image, ordered by file name and then position, fills the nth row. No training is performed. Returns the
    template's columns as strings, plus a 0-based ``template_row`` and the ``prediction``.
    """
    model = load_model(spark, model_path, allow_untrained)
    shards_df = list_shards(spark, arrays_dir)
    template_df = require_columns(
        read_csv_with_row_numbers(spark, template_path, "template_row"),
        [task.submission_column],
    )
    shape_mismatch_agg = count_if(array(*Shape._fields) != lit(list(task.shape)))
    num_images, num_mismatched_shards = shards_df.agg(
        zeroifnull(F.sum("count")), shape_mismatch_agg
    ).first()
    if num_mismatched_shards:
        raise ValueError(
            f"{num_mismatched_shards} arrays at {arrays_dir} hold pictures that are not of {task.shape}"
        )
    if num_images != (num_template_rows := template_df.count()):
        raise ValueError(
            f"There are {num_images} pictures but {num_template_rows} template rows"
        )

    scored_df = batch_inference(
        read_shard_rows(shards_df).select("number", "pixels"), model, task.shape
    )
    predictions_df = scored_df.select(col("number").alias("template_row"), "prediction")
    joined_df = template_df.join(predictions_df, "template_row")
    submission_df = materialize(
        joined_df.withColumn(task.submission_column, col("prediction"))
    )
    write_csv(
        submission_df.orderBy("template_row").drop("template_row", "prediction"), output
    )
    return submission_df
