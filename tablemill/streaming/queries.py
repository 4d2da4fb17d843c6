"""Streaming jobs that each process all available data for a table in the data directory and then stop.

Rerunning a job with the same ``output`` directory reads only the files added to the table since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from tablemill.sources.files import escape_glob
from tablemill.sources.scratch import new_scratch_path
from tablemill.sources.tables import get_csv_format, resolve_table_path, read_table
from tablemill.streaming.intake import follow_resumes, read_resume_intake
from tablemill.streaming.labels import follow_hits, get_label_table
from tablemill.streaming.leaderboard import follow_game_rounds, get_standings_table
from tablemill.streaming.progress import follow_learner_log, get_progress_table
from tablemill.streaming.runner import LandingZone


def stream_conversion_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the conversion label table from the web hits."""
    output = output or new_scratch_path(spark, "label-stream")
    follow_hits(
        spark, _get_landing_zone(spark, data_dir, "web_hits"), output
    ).awaitTermination()
    return get_label_table(spark, output).read()


def stream_learner_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the metrics per learner and test part from the learner log."""
    output = output or new_scratch_path(spark, "progress-stream")
    questions, lectures = (
        read_table(spark, data_dir, name) for name in ("questions", "lectures")
    )
    follow_learner_log(
        spark,
        _get_landing_zone(spark, data_dir, "learner_log"),
        output,
        questions,
        lectures,
    ).awaitTermination()
    return get_progress_table(spark, output).read()


def stream_resume_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the resumes that are not yet in the feature table."""
    output = output or new_scratch_path(spark, "resume-stream")
    rates = read_table(spark, data_dir, "exchange_rates")
    follow_resumes(
        spark, _get_landing_zone(spark, data_dir, "resumes"), output, rates
    ).awaitTermination()
    return read_resume_intake(spark, output)


def stream_standings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the leaderboard from the game rounds, counting both players of each match."""
    output = output or new_scratch_path(spark, "standings-stream")
    follow_game_rounds(
        spark, _get_landing_zone(spark, data_dir, "game_rounds"), output
    ).awaitTermination()
    return get_standings_table(spark, output).read()


def _get_landing_zone(spark: SparkSession, data_dir: str, table: str) -> LandingZone:
    basename = resolve_table_path(spark, data_dir, table).rpartition("/")[2]
    csv_format = get_csv_format(table) if basename.endswith(".csv") else None
    # Use a glob pattern so that the source can be either a single file or a directory.
    return LandingZone(
        f"{escape_glob(str(data_dir))}/{{{basename}}}", csv_format=csv_format
    )
