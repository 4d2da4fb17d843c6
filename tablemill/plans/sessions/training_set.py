"""Build, write and read the labelled training set for the conversion model."""

from pyspark.sql import DataFrame, SparkSession

from tablemill.functions.missing import MISSING_CATEGORY
from tablemill.plans.sessions.labels import label_conversions
from tablemill.plans.sessions.preparation import (
    PREPARED_VISITS_SCHEMA,
    VisitStatistics,
    prepare_sessions,
)
from tablemill.sources import files
from tablemill.sources.csv_files import CsvFormat, append_csv, read_csv_typed
from tablemill.sources.scratch import store
from tablemill.sources.versions import resolve_current_version, new_version

TRAINING_SET_SCHEMA = {**PREPARED_VISITS_SCHEMA, "target": "int"}

# Spark's readers skip directories whose name starts with an underscore.
_STATISTICS_FOLDER = "_statistics"


def build_training_set(
    visits: DataFrame, hits: DataFrame
) -> tuple[DataFrame, VisitStatistics]:
    """Preprocess and label raw visits. Return the materialized DataFrame and the preprocessing statistics."""
    prepared_df, statistics = prepare_sessions(visits)
    return store(label_conversions(prepared_df, hits)), statistics


def write_training_set(df: DataFrame, statistics: VisitStatistics, path: str) -> str:
    """Write ``df`` as CSV, with its statistics, to a new version of ``path``. Return the version directory."""
    with new_version(df.sparkSession, path) as version_dir:
        append_csv(df, version_dir)
        statistics.save(f"{version_dir}/{_STATISTICS_FOLDER}")
    return version_dir


def read_training_set(
    spark: SparkSession, path: str, csv_format: CsvFormat = CsvFormat(missing_tokens=())
) -> tuple[DataFrame, VisitStatistics | None]:
    """Read a CSV training set and its saved statistics, if any. By default, no tokens are converted to null."""
    version_dir = resolve_current_version(spark, path)
    df = read_csv_typed(spark, version_dir, TRAINING_SET_SCHEMA, csv_format).fillna(
        MISSING_CATEGORY
    )
    stats_path = f"{version_dir}/{_STATISTICS_FOLDER}"
    return df, (
        VisitStatistics.load(spark, stats_path)
        if files.exists(spark, stats_path)
        else None
    )
