"""Jobs over ``learner_log``, ``questions`` and ``lectures``. Duplicate events are not deduplicated."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tablemill.functions.numbers import rounded_ratio
from tablemill.operators.distributions import histogram
from tablemill.operators.filters import filter_by_value
from tablemill.operators.frequencies import rate_by_group, collect_set_by_key
from tablemill.operators.metrics import approximate_roc_auc
from tablemill.operators.profiling import (
    weighted_target_correlation,
    target_correlation,
)
from tablemill.plans.learners.enrichment import (
    QUESTION,
    count_answers,
    content_counts,
    content_parts,
    enrich_learner_log,
    is_correct,
    is_question,
    lecture_parts,
    lookup_coverage,
    with_prior_exposure_flag,
    question_parts,
    with_test_part,
)
from tablemill.sources.scratch import materialize
from tablemill.sources.tables import read_table

logger = logging.getLogger(__name__)

ELAPSED_TIME = "prior_question_elapsed_time"
# Two bins for each of the seven test parts, and the default of ten for correctness.
PART_BINS, CORRECTNESS_BINS = 14, 10


def learner_log_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the full log with each question's test part and lecture flag. Warns if rows have no lookup match."""
    log, questions, lectures = _read_tables(spark, data_dir)
    counts = materialize(content_counts(log))
    for coverage in lookup_coverage(
        counts, questions, lectures, weight="rows"
    ).collect():
        logger.log(
            logging.INFO if coverage.complete else logging.WARNING,
            "%d of %d %s rows got a test part; %d content ids are unknown",
            coverage.matched_rows,
            coverage.log_rows,
            coverage.content_kind,
            coverage.unknown_ids,
        )
    return enrich_learner_log(log, questions, lectures, counts)


def learner_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log's question and lecture rows that have a match in the lookup tables."""
    return lookup_coverage(*_read_tables(spark, data_dir))


def correctness_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer count, correct count and correct rate (rounded to two decimals) per test part."""
    answers = _read_answers(spark, data_dir).filter(col("test_part").isNotNull())
    rates = rate_by_group(
        answers, ["test_part"], is_correct(), ("answers", "correct", "correct_rate")
    )
    return rates.withColumn("correct_rate", rounded_ratio("correct", "answers"))


def correctness_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of test part, elapsed time and the watched-lecture flag with answer correctness."""
    log, questions, lectures = _read_tables(spark, data_dir)
    answer_counts = count_answers(log, questions, lectures)
    part_corr = weighted_target_correlation(
        answer_counts,
        ["parts", "watched_lecture"],
        "answered_correctly",
        weight="answers",
    )
    time_corr = target_correlation(
        log.filter(is_question()), [ELAPSED_TIME], "answered_correctly"
    )
    return part_corr.unionByName(time_corr).withColumnRenamed("column_name", "feature")


def learner_lecture_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect, for each learner, the distinct test parts for which they watched a lecture."""
    lectures = lecture_parts(read_table(spark, data_dir, "lectures"))
    log = with_test_part(read_table(spark, data_dir, "learner_log"), lectures)
    return collect_set_by_key(log, "user_id", "test_part", "watched_parts")


def learner_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of correctness (overall and per test part) and of answers by test part."""
    part = col("test_part")
    outcome = col("answered_correctly").cast("int")
    series = [
        (lit("correct"), outcome),
        (concat(lit("correct_"), part), outcome),
        (lit("parts"), part),
    ]
    points = array(
        *[struct(name.alias("series"), value.alias("value")) for name, value in series]
    )
    counts = (
        _read_answers(spark, data_dir)
        .groupBy("test_part", "answered_correctly")
        .count()
    )
    values = counts.select(inline(points), "count").dropna(subset="series")
    bins = when(col("series") == "parts", PART_BINS).otherwise(CORRECTNESS_BINS)
    return histogram(values, "value", bins, by=["series"], weight="count")


def prior_lecture_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the correct rate per test part with and without a prior lecture on that part."""
    log, questions, lectures = _read_tables(spark, data_dir)
    flagged = with_prior_exposure_flag(
        with_test_part(log, content_parts(questions, lectures)), "watched_before"
    )
    answers = flagged.filter(is_question() & col("test_part").isNotNull())
    return answers.groupBy("test_part", "watched_before").agg(
        count("*").alias("answers"),
        count_distinct("user_id").alias("learners"),
        count_if(is_correct()).alias("correct"),
        (count_if(is_correct()) / count("*")).alias("correct_rate"),
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC, within 0.001, of time in the course and elapsed time as predictors of correctness."""
    answers = filter_by_value(
        read_table(spark, data_dir, "learner_log"), "content_type_id", QUESTION
    )
    return approximate_roc_auc(
        answers, ["timestamp_ms", ELAPSED_TIME], "answered_correctly"
    )


def _read_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("learner_log", "questions", "lectures")
    ]


def _read_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    answers = filter_by_value(
        read_table(spark, data_dir, "learner_log"), "content_type_id", QUESTION
    )
    return with_test_part(
        answers, question_parts(read_table(spark, data_dir, "questions"))
    )
