"""Streaming ingestion of resumes into a deduplicated feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tablemill.functions.columns import fingerprint
from tablemill.plans.resumes.features import FEATURES, KEY, parse_resumes
from tablemill.sources.schemas import RESUMES_SCHEMA
from tablemill.streaming.runner import LandingZone
from tablemill.streaming.upserts import UpsertTable

# Features are nullable, so the table is keyed on their hash.
_FEATURE_TABLE_SCHEMA = {"digest": "binary", KEY: RESUMES_SCHEMA[KEY], **FEATURES}


def read_resume_intake(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return the distinct feature rows ingested so far, each with its smallest resume id from its first micro-batch."""
    return _get_feature_table(spark, work_dir).read().drop("digest")


def follow_resumes(
    spark: SparkSession, landing: LandingZone, work_dir: str, rates: DataFrame
) -> StreamingQuery:
    """Start a query that parses incoming resume files and inserts previously unseen feature rows.

    Deduplicates by aggregation, since streaming ``dropDuplicates`` would shuffle every copy of a resume to one task.
    The state tracks each feature row's first and last batch timestamps; the row is new while they are equal.
    """
    parsed_df = parse_resumes(landing.read(spark, RESUMES_SCHEMA), rates).withColumn(
        "arrived", current_timestamp()
    )
    deduplicated_df = parsed_df.groupBy(*FEATURES).agg(
        F.min(KEY).alias(KEY), (F.min("arrived") == F.max("arrived")).alias("new")
    )
    new_features_df = deduplicated_df.filter("new").withColumn(
        "digest", fingerprint(*FEATURES)
    )
    writer = new_features_df.writeStream.outputMode("update").foreachBatch(
        _get_feature_table(spark, work_dir).upsert
    )
    return landing.start(spark, writer, work_dir)


def _get_feature_table(spark: SparkSession, work_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{work_dir}/features", _FEATURE_TABLE_SCHEMA, ["digest"])
