"""Streaming conversion labels that handle arbitrarily late hits."""

from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from tablemill.plans.sessions.labels import CONVERSION_ACTIONS
from tablemill.sources.schemas import WEB_HITS_SCHEMA
from tablemill.streaming.runner import LandingZone
from tablemill.streaming.upserts import UpsertTable

LABELS_SCHEMA = {
    "session_id": "string",
    "hits": "bigint",
    "target": "int",
    "converted_at": "timestamp_ntz",
}


def get_label_table(spark: SparkSession, work_dir: str) -> UpsertTable:
    """Return the table of hit count, conversion label and first conversion time per session."""
    return UpsertTable(spark, f"{work_dir}/labels", LABELS_SCHEMA, ["session_id"])


def follow_hits(
    spark: SparkSession,
    landing: LandingZone,
    work_dir: str,
    actions: Collection[str] = CONVERSION_ACTIONS,
) -> StreamingQuery:
    """Start a query that aggregates incoming hit files by session and upserts into the label table."""
    is_conversion = col("event_action").isin(*actions)
    labels_df = (
        landing.read(spark, WEB_HITS_SCHEMA)
        .filter(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            count("*").alias("hits"),
            F.max(when(is_conversion, 1).otherwise(0)).alias("target"),
            F.min(when(is_conversion, col("hit_ts"))).alias("converted_at"),
        )
    )
    writer = labels_df.writeStream.outputMode("update").foreachBatch(
        get_label_table(spark, work_dir).upsert
    )
    return landing.start(spark, writer, work_dir)
