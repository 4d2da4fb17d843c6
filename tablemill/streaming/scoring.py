"""Score CSV files of raw visits as they are uploaded."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode
from pyspark.sql.streaming import StreamingQuery

from tablemill.parallel import ensure_parallelism
from tablemill.plans.conversion.model import ConversionModel
from tablemill.plans.conversion.training import VISIT_FILES
from tablemill.plans.sessions.preparation import KEY, REQUIRED_COLUMNS
from tablemill.sources import files
from tablemill.sources.schemas import WEB_SESSIONS_SCHEMA, schema_to_ddl
from tablemill.sources.uploads import validate_headers, read_valid_uploads
from tablemill.sources.versions import list_committed_versions, new_version
from tablemill.streaming.runner import LandingZone

logger = logging.getLogger(__name__)

PREDICTIONS_SCHEMA = {"session_id": "string", "probability": "double", "target": "int"}

_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def start_scoring_stream(
    spark: SparkSession, landing_zone: LandingZone, work_dir: str, model_path: str
) -> StreamingQuery:
    """Validate, preprocess and score each incoming CSV file with a saved model.

    Spark's streaming CSV source maps columns by position, but column order can vary between uploads. The stream
    therefore contains only file paths, and each micro-batch reads its files by header into the declared visit schema.
    Files that lack a required column or are not CSV produce no rows and are reported by ``read_rejected_files``. Only
    in-progress files, whose names start with ``_`` or ``.``, are ignored.
    """
    model = ConversionModel.load(spark, model_path)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        uploads = validate_headers(
            spark,
            [row.path for row in batch_df.collect()],
            REQUIRED_COLUMNS,
            VISIT_FILES,
        )
        rejected_files = {
            upload.path: upload.missing for upload in uploads if upload.missing
        }
        for path, missing_columns in rejected_files.items():
            logger.warning(
                "Refused %s, which lacks: %s", path, ", ".join(missing_columns)
            )
        visits = ensure_parallelism(
            read_valid_uploads(spark, uploads, WEB_SESSIONS_SCHEMA, VISIT_FILES), KEY
        )
        predictions = model.score(visits, saved_donors=True).toDF(*PREDICTIONS_SCHEMA)
        with new_version(spark, f"{work_dir}/batches", batch_id) as batch_dir:
            predictions.write.parquet(f"{batch_dir}/predictions")
            files.write_json(
                spark, f"{batch_dir}/refused.json", {"refused": rejected_files}
            )

    paths_df = landing_zone.read_as(
        spark, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    ).select("path")
    return landing_zone.start(
        spark, paths_df.writeStream.foreachBatch(score_batch), work_dir
    )


def read_predictions(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return the conversion ``probability`` and predicted ``target`` of each visit scored so far."""
    return spark.read.load(
        _list_batch_output_paths(spark, work_dir, "predictions"),
        "parquet",
        schema_to_ddl(PREDICTIONS_SCHEMA),
    )


def read_rejected_files(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return the ``path`` and ``missing_columns`` of each file rejected so far."""
    paths = _list_batch_output_paths(spark, work_dir, "refused.json")
    reports = spark.read.json(
        paths, "refused map<string, array<string>>", multiLine=True
    )
    return reports.select(explode("refused").alias("path", "missing_columns"))


def _list_batch_output_paths(
    spark: SparkSession, work_dir: str, output_name: str
) -> list[str]:
    batch_dirs = list_committed_versions(spark, f"{work_dir}/batches")
    return [
        f"{files.escape_glob(batch_dir)}/{output_name}"
        for batch_dir in batch_dirs.values()
    ]
