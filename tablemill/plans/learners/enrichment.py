"""Learner log enrichment: catalogue lookups, and self-joins that flag the lectures each learner watched."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tablemill.functions.missing import nan_to_null
from tablemill.operators.joins import lookup_join

# The values of content_type_id.
QUESTION, LECTURE = 0, 1
# Sentinel value used in the enrichment columns for non-question rows.
NOT_A_QUESTION = -1


def is_question() -> Column:
    """Return a predicate for rows that record an answer."""
    return col("content_type_id") == QUESTION


def is_lecture() -> Column:
    """Return a predicate for rows that record a lecture view."""
    return col("content_type_id") == LECTURE


def is_correct() -> Column:
    """Return a predicate for rows that record a correct answer."""
    return is_question() & (col("answered_correctly") == 1)


def question_parts(questions_df: DataFrame) -> DataFrame:
    """Build a ``test_part`` lookup table for questions, using the log's join keys."""
    return _to_content_lookup(questions_df, "question_id", QUESTION)


def lecture_parts(lectures_df: DataFrame) -> DataFrame:
    """Build a ``test_part`` lookup table for lectures, using the log's join keys."""
    return _to_content_lookup(lectures_df, "lecture_id", LECTURE)


def content_parts(questions_df: DataFrame, lectures_df: DataFrame) -> DataFrame:
    """Union the question and lecture lookup tables. Their IDs overlap, so the join key includes the content type."""
    return question_parts(questions_df).unionByName(lecture_parts(lectures_df))


def with_test_part(log_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Add each row's ``test_part``, null for unknown content. Also supports streaming DataFrames."""
    return log_df.join(parts_df, ["content_type_id", "content_id"], "left").select(
        *log_df.columns, "test_part"
    )


def content_counts(log_df: DataFrame) -> DataFrame:
    """Aggregate the log into row counts (``rows``) per question, and per lecture and ``user_id``."""
    viewer_id = when(is_lecture(), col("user_id")).alias("user_id")
    return log_df.groupBy("content_type_id", "content_id", viewer_id).agg(
        count("*").alias("rows")
    )


def with_exposure_flag(
    log_df: DataFrame, lecture_views_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: whether the learner has a lecture for the row's ``test_part`` in ``lecture_views_df``.

    The lookup side of the join has one row per learner, with an array bounded by the number of parts in the catalogue.
    """
    watched_parts_df = (
        lecture_views_df.filter(is_lecture())
        .groupBy("user_id")
        .agg(collect_set("test_part").alias("watched_parts"))
    )
    has_watched = coalesce(
        array_contains("watched_parts", col("test_part")), lit(False)
    )
    return lookup_join(
        log_df, watched_parts_df, ["user_id"], spread_by=["row_id"]
    ).select(*log_df.columns, has_watched.alias(output_col))


def with_prior_exposure_flag(log_df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``: whether the learner watched a lecture for the row's ``test_part`` strictly earlier."""
    join_keys = ["user_id", "test_part"]
    lecture_views_df = log_df.filter(is_lecture()).dropna(subset="test_part")
    first_views_df = lecture_views_df.groupBy(*join_keys).agg(
        F.min("timestamp_ms").alias("first_watched")
    )
    has_watched = col("first_watched").isNotNull() & (
        col("first_watched") < col("timestamp_ms")
    )
    return lookup_join(log_df, first_views_df, join_keys, spread_by=["row_id"]).select(
        *log_df.columns, has_watched.alias(output_col)
    )


def enrich_learner_log(
    log_df: DataFrame,
    questions_df: DataFrame,
    lectures_df: DataFrame,
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Add each question's test part (``parts``) and ``watched_lecture``; non-question rows get -1 in both.

    Lectures watched after the answer also count. If ``counts_df`` (precomputed ``content_counts``) is given, lecture
    views are read from it instead of the log.
    """
    lecture_views_df = with_test_part(
        log_df if counts_df is None else counts_df, lecture_parts(lectures_df)
    )
    flagged_df = with_exposure_flag(
        with_test_part(log_df, question_parts(questions_df)),
        lecture_views_df,
        "watched",
    )
    return flagged_df.withColumns(
        {
            "prior_question_elapsed_time": nan_to_null("prior_question_elapsed_time"),
            "parts": when(is_question(), col("test_part")).otherwise(NOT_A_QUESTION),
            "watched_lecture": when(
                is_question(), col("watched").cast("int")
            ).otherwise(NOT_A_QUESTION),
        }
    ).drop("test_part", "watched")


def count_answers(
    log_df: DataFrame, questions_df: DataFrame, lectures_df: DataFrame
) -> DataFrame:
    """Count the enriched log's question rows as ``answers`` per learner, part, lecture flag and correctness.

    Aggregating first avoids a self-join and shuffles only a few rows per learner.
    """
    group_cols = ["user_id", "test_part", "content_type_id", "answered_correctly"]
    counts_df = (
        with_test_part(log_df, content_parts(questions_df, lectures_df))
        .groupBy(group_cols)
        .agg(count("*").alias("answers"))
    )
    has_watched = F.max(is_lecture() & col("test_part").isNotNull()).over(
        Window.partitionBy("user_id", "test_part")
    )
    flagged_df = counts_df.withColumn("watched_lecture", has_watched.cast("int"))
    return flagged_df.filter(is_question()).withColumnRenamed("test_part", "parts")


def lookup_coverage(
    log_df: DataFrame,
    questions_df: DataFrame,
    lectures_df: DataFrame,
    weight: str | None = None,
) -> DataFrame:
    """Count log rows, rows matched in the catalogue and unknown IDs, with one row each for questions and lectures.

    If the log is pre-aggregated, ``weight`` names the column that holds the row counts.
    """
    counts_df = log_df.groupBy("content_type_id", "content_id").agg(
        F.sum(weight or lit(1)).alias("count")
    )
    joined_df = with_test_part(counts_df, content_parts(questions_df, lectures_df))
    is_matched = col("test_part").isNotNull()

    def build_coverage_struct(content_kind: str, condition: Column) -> Column:
        return struct(
            lit(content_kind).alias("content_kind"),
            zeroifnull(F.sum(when(condition, col("count")))).alias("log_rows"),
            zeroifnull(F.sum(when(condition & is_matched, col("count")))).alias(
                "matched_rows"
            ),
            count_if(condition & ~is_matched).alias("unknown_ids"),
        )

    coverage_df = joined_df.agg(
        array(
            build_coverage_struct("question", is_question()),
            build_coverage_struct("lecture", is_lecture()),
        ).alias("kinds")
    )
    return coverage_df.select(inline("kinds")).withColumn(
        "complete", col("matched_rows") == col("log_rows")
    )


def learner_progress(
    log_df: DataFrame, questions_df: DataFrame, lectures_df: DataFrame
) -> DataFrame:
    """Aggregate ``answers``, ``correct`` and ``watched_lecture`` per learner and test part. Also supports streaming."""
    matched_df = with_test_part(
        log_df, content_parts(questions_df, lectures_df)
    ).filter(col("test_part").isNotNull())
    return matched_df.groupBy("user_id", "test_part").agg(
        count_if(is_question()).alias("answers"),
        count_if(is_correct()).alias("correct"),
        F.max(is_lecture().cast("int")).alias("watched_lecture"),
    )


def _to_content_lookup(
    catalogue_df: DataFrame, id_col: str, content_type: int
) -> DataFrame:
    content_type_col = lit(content_type).cast("tinyint").alias("content_type_id")
    return catalogue_df.select(
        content_type_col, col(id_col).alias("content_id"), "test_part"
    )
