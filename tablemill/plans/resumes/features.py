"""Parse raw resumes into the typed feature table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index

from tablemill.functions import resume_text
from tablemill.functions.dates import parse_day_first
from tablemill.functions.missing import tokens_to_null
from tablemill.operators.distributions import exact_median
from tablemill.operators.duplicates import drop_full_duplicates
from tablemill.operators.scaling import convert_currency
from tablemill.operators.tokens import token_flags

KEY = "resume_id"
PERSON_FIELDS = {
    "education": "string",
    "gender": "string",
    "age": "int",
    "experience_months": "int",
}
LOCATION_FIELDS = {"city": "string", "relocation": "boolean", "travel": "boolean"}
LAST_JOB_FIELDS = ("last_employer", "last_position")

# Map each flag column of the feature table to the employment or schedule token that sets it.
EMPLOYMENT_FLAGS = {
    "emp_full": "полная занятость",
    "emp_partial": "частичная занятость",
    "emp_project": "проектная работа",
    "emp_volunteer": "волонтерство",
    "emp_intern": "стажировка",
}
SCHEDULE_FLAGS = {
    "sched_full_day": "полный день",
    "sched_shifts": "сменный график",
    "sched_flexible": "гибкий график",
    "sched_remote": "удаленная работа",
    "sched_rotation": "вахтовый метод",
}

FEATURES = {
    **PERSON_FIELDS,
    **LOCATION_FIELDS,
    **dict.fromkeys(EMPLOYMENT_FLAGS | SCHEDULE_FLAGS, "int"),
    "updated_date": "date",
    "salary_rub": "double",
    **dict.fromkeys(LAST_JOB_FIELDS, "string"),
}


def with_person_fields(resumes: DataFrame) -> DataFrame:
    """Add ``education``, ``gender``, ``age`` and ``experience_months``."""
    return resumes.withColumns(
        {
            "education": resume_text.education_level("education_raw"),
            "gender": resume_text.extract_gender("gender_age_raw"),
            "age": resume_text.extract_age("gender_age_raw"),
            "experience_months": resume_text.experience_months("experience_raw"),
        }
    )


def with_location_fields(resumes: DataFrame) -> DataFrame:
    """Add ``city``, ``relocation`` and ``travel``."""
    return resumes.withColumns(
        {
            "city": resume_text.resume_city("location_raw"),
            "relocation": resume_text.relocation_flag("location_raw"),
            "travel": resume_text.travel_flag("location_raw"),
        }
    )


def with_salary(resumes: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``amount``, ``currency``, ``updated_date``, ``salary_rub`` at that day's rate, and ``rate_missing``."""
    parsed = resumes.withColumns(
        {
            "amount": resume_text.salary_amount("salary_raw"),
            "currency": resume_text.salary_currency("salary_raw"),
            "updated_date": parse_day_first(substring_index("updated_raw", " ", 1)),
        }
    )
    parsed_rates = rates.withColumn("rate_date", parse_day_first("rate_date", "/"))
    return convert_currency(
        parsed, parsed_rates, "amount", "currency", "updated_date", "salary_rub"
    )


def parse_resumes(resumes: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the key and parsed features of every resume, without deduplicating. Supports streaming DataFrames."""
    return (
        with_salary(resumes, rates)
        .transform(with_person_fields)
        .transform(with_location_fields)
        .withColumns(
            token_flags("employment", EMPLOYMENT_FLAGS)
            | token_flags("schedule", SCHEDULE_FLAGS)
        )
        .withColumns({name: tokens_to_null(name) for name in LAST_JOB_FIELDS})
        .select(KEY, *FEATURES)
    )


def prepare_resumes(
    resumes: DataFrame, rates: DataFrame, copies: str | None = None
) -> DataFrame:
    """Build the feature table, deduplicating resumes with identical features and keeping the smallest id.

    Deduplication runs after parsing, so it also catches reposts that differ only in wording or time of day.
    ``copies`` names an optional output column holding the number of resumes merged into each row.
    """
    return drop_full_duplicates(parse_resumes(resumes, rates), KEY, copies)


def median_salary_thousands(
    features: DataFrame, copies: str | None = None
) -> int | None:
    """Return the median desired salary in thousands of roubles, rounded. ``copies`` is an optional weight column."""
    median = exact_median(features, "salary_rub", weight=copies)
    return None if median is None else round(median / 1000)
