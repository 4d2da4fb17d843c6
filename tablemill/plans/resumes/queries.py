"""Jobs over ``resumes`` and ``exchange_rates``. Reposted resumes are included unless a job deduplicates them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log, when

from tablemill.operators.distributions import (
    approximate_quartiles,
    box_plot,
    box_stats,
    describe_numeric_columns,
    histogram,
    median_by_group,
    median_pivot,
    unpivot_numeric_columns,
)
from tablemill.operators.filters import filter_out_of_range
from tablemill.operators.frequencies import group_counts
from tablemill.operators.integrity import find_duplicate_rows
from tablemill.operators.outliers import log_zscore_outliers
from tablemill.operators.profiling import column_info, describe_text
from tablemill.operators.tokens import (
    multi_hot_encode,
    build_token_vocabulary,
    wide_flags,
)
from tablemill.plans.resumes.cleaning import (
    HIGHEST_SALARY,
    LOWEST_SALARY,
    clean_resumes,
    find_experience_anomalies,
    excess_experience_months,
)
from tablemill.plans.resumes.features import (
    KEY,
    LOCATION_FIELDS,
    PERSON_FIELDS,
    median_salary_thousands,
    prepare_resumes,
    with_location_fields,
    with_person_fields,
    with_salary,
)
from tablemill.sources.csv_files import append_csv
from tablemill.sources.scratch import materialize, new_scratch_path, store
from tablemill.sources.tables import read_table
from tablemill.sources.versions import new_version

logger = logging.getLogger(__name__)

MEASURES = ("age", "experience_months", "salary_rub")
TOKEN_COLUMNS = ("employment", "schedule")
EDUCATION_TITLES = {
    "высшее": "higher",
    "неоконченное высшее": "incomplete_higher",
    "среднее специальное": "vocational",
    "среднее": "secondary",
}

_SALARY_TITLES = {
    "value_count": "resume_count",
    "min_value": "min_salary",
    "median_value": "median_salary",
    "max_value": "max_salary",
}


def resume_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the typed, deduplicated feature table with salaries in roubles. Reports the median salary of all resumes."""
    features = store(
        prepare_resumes(
            _read_resumes(spark, data_dir),
            _read_rates(spark, data_dir),
            copies="copies",
        )
    )
    median = median_salary_thousands(features, "copies")
    with new_version(
        spark,
        output or new_scratch_path(spark, "resume-report"),
        report={"median_salary_thousands": median},
    ):
        logger.info("Median wanted salary: %s thousand roubles", median)
    return features.drop("copies")


def resume_clean_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the cleaned analysis table. Writes CSV reports of null counts before cleaning and dropped age outliers."""
    features = store(
        prepare_resumes(_read_resumes(spark, data_dir), _read_rates(spark, data_dir))
    )
    cleaned = clean_resumes(features)
    with new_version(
        spark, output or new_scratch_path(spark, "cleaning-reports")
    ) as version_dir:
        append_csv(column_info(features), f"{version_dir}/nulls_per_column")
        append_csv(cleaned.age_outliers, f"{version_dir}/age_outliers")
    return cleaned.rows


def resume_feature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each feature column, to show which values could not be parsed."""
    return column_info(
        prepare_resumes(_read_resumes(spark, data_dir), _read_rates(spark, data_dir))
    )


def resume_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw text column: row counts, distinct count and most frequent value."""
    return describe_text(_read_resumes(spark, data_dir).drop(KEY))


def resume_person_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resume's education level, gender, age and months of experience."""
    return with_person_fields(_read_resumes(spark, data_dir)).select(
        KEY, *PERSON_FIELDS
    )


def resume_location_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resume's city group and its relocation and travel flags."""
    return with_location_fields(_read_resumes(spark, data_dir)).select(
        KEY, *LOCATION_FIELDS
    )


def resume_salary_rub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resume's desired salary in its original currency and in roubles, at the update date's rate."""
    return _read_resumes_with_salary(spark, data_dir).select(
        KEY, "amount", "currency", "updated_date", "salary_rub", "rate_missing"
    )


def resume_token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary of employment and schedule tokens, with each token's index and resume count."""
    return build_token_vocabulary(
        _read_resumes(spark, data_dir), TOKEN_COLUMNS
    ).withColumnRenamed("rows", "resume_count")


def resume_multi_hot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Multi-hot encode employment and schedule over the fitted vocabulary. Also writes the flags as a wide table."""
    resumes = _read_resumes(spark, data_dir)
    vocabulary = materialize(build_token_vocabulary(resumes, TOKEN_COLUMNS))
    flags = store(multi_hot_encode(resumes, TOKEN_COLUMNS, KEY, vocabulary))
    with new_version(
        spark, output or new_scratch_path(spark, "wide-flags")
    ) as version_dir:
        wide_flags(flags, KEY, vocabulary).write.parquet(version_dir)
    return flags


def resume_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resumes whose raw columns exactly duplicate those of a resume with a smaller id."""
    return find_duplicate_rows(_read_resumes(spark, data_dir), KEY)


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salaries below 1,000 or above 1,000,000 roubles, flagging a missing exchange rate as a possible cause."""
    outliers = filter_out_of_range(
        resume_salary_rub(spark, data_dir), "salary_rub", LOWEST_SALARY, HIGHEST_SALARY
    )
    side = when(col("salary_rub") < LOWEST_SALARY, "low").otherwise("high")
    return outliers.select(KEY, "salary_rub", side.alias("side"), "rate_missing")


def experience_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resumes whose experience equals or exceeds the candidate's age, flagging those that cleaning drops."""
    return find_experience_anomalies(resume_person_fields(spark, data_dir)).select(
        KEY,
        "age",
        (col("experience_months") / 12).alias("experience_years"),
        (excess_experience_months() > 0).alias("to_remove"),
    )


def experience_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resumes per distinct (age, experience) pair for a scatter plot, flagging anomalous pairs."""
    points = group_counts(
        resume_person_fields(spark, data_dir),
        ["age", "experience_months"],
        "resume_count",
    )
    years = (col("experience_months") / 12).alias("experience_years")
    return points.select(
        "age",
        years,
        "resume_count",
        (excess_experience_months() >= 0).alias("anomalous"),
    )


def age_log_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resumes whose log-age z-score is below -3 or above 4. The output includes the skewness of log age."""
    return log_zscore_outliers(
        resume_person_fields(spark, data_dir).select(KEY, "age"), "age"
    )


def resume_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, standard deviation, quartiles, min, max and mode of age, experience and salary."""
    summary = describe_numeric_columns(
        with_person_fields(_read_resumes_with_salary(spark, data_dir)),
        MEASURES,
        above=HIGHEST_SALARY,
    )
    stat_columns = [
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        "q1",
        "median_value",
        "q3",
        "max_value",
    ]
    return summary.select(
        "measure",
        *stat_columns,
        "mode_value",
        col("count_above").alias("above_million"),
    )


def resume_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-bin histograms of age, experience and salary."""
    return histogram(
        unpivot_numeric_columns(
            with_person_fields(_read_resumes_with_salary(spark, data_dir)), MEASURES
        ),
        "value",
        by=["measure"],
    )


def resume_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for age, experience and salary."""
    return box_plot(
        unpivot_numeric_columns(
            with_person_fields(_read_resumes_with_salary(spark, data_dir)), MEASURES
        ),
        "value",
        "measure",
    )


def log_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of log age, the scale used for age outlier detection."""
    return histogram(
        resume_person_fields(spark, data_dir).withColumn("log_age", log("age")),
        "log_age",
        bins=30,
    )


def salary_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median desired salary per education level, for salaries below 1,000,000 roubles."""
    resumes = with_person_fields(_read_resumes_with_salary(spark, data_dir)).filter(
        col("salary_rub") < HIGHEST_SALARY
    )
    medians = median_by_group(
        resumes.dropna(subset="education"), ["education"], "salary_rub"
    )
    return medians.withColumnsRenamed(_SALARY_TITLES)


def salary_by_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median desired salary by willingness to relocate and to travel."""
    medians = median_by_group(
        with_location_fields(_read_resumes_with_salary(spark, data_dir)),
        ["relocation", "travel"],
        "salary_rub",
    )
    return medians.withColumnsRenamed(_SALARY_TITLES)


def salary_box_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of desired salary per city group, for salaries below 1,000,000 roubles."""
    resumes = with_location_fields(_read_resumes_with_salary(spark, data_dir)).filter(
        col("salary_rub") < HIGHEST_SALARY
    )
    return box_stats(resumes, "salary_rub", ["city"]).withColumnsRenamed(_SALARY_TITLES)


def salary_age_education_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the median desired salary into one row per age and one column per education level."""
    resumes = with_person_fields(_read_resumes_with_salary(spark, data_dir)).dropna(
        subset=["age", "education"]
    )
    return median_pivot(resumes, "age", "education", EDUCATION_TITLES, "salary_rub")


def approx_salary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quartiles per city group and education level in one pass, with a rank error of at most 0.01%."""
    resumes = with_person_fields(
        with_location_fields(_read_resumes_with_salary(spark, data_dir))
    ).dropna(subset="education")
    return approximate_quartiles(
        resumes, "salary_rub", ["city", "education"]
    ).withColumnsRenamed(_SALARY_TITLES)


def _read_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "resumes")


def _read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exchange_rates")


def _read_resumes_with_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_salary(_read_resumes(spark, data_dir), _read_rates(spark, data_dir))
