"""Streaming progress metrics per learner and test part, aggregated from the learner log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablemill.plans.learners.enrichment import learner_progress
from tablemill.sources.schemas import LEARNER_LOG_SCHEMA
from tablemill.streaming.runner import LandingZone
from tablemill.streaming.upserts import UpsertTable

PROGRESS_SCHEMA = {
    "user_id": "bigint",
    "test_part": "int",
    "answers": "bigint",
    "correct": "bigint",
    "watched_lecture": "int",
}


def get_progress_table(spark: SparkSession, work_dir: str) -> UpsertTable:
    """Return the table of answer count, correct answer count and watched-lecture flag per learner and test part."""
    return UpsertTable(
        spark, f"{work_dir}/progress", PROGRESS_SCHEMA, ["user_id", "test_part"]
    )


def follow_learner_log(
    spark: SparkSession,
    landing: LandingZone,
    work_dir: str,
    questions: DataFrame,
    lectures: DataFrame,
) -> StreamingQuery:
    """Start a query that updates the progress table from incoming log files. The lookup tables are static."""
    progress_df = learner_progress(
        landing.read(spark, LEARNER_LOG_SCHEMA), questions, lectures
    )
    writer = progress_df.writeStream.outputMode("update").foreachBatch(
        get_progress_table(spark, work_dir).upsert
    )
    return landing.start(spark, writer, work_dir)
