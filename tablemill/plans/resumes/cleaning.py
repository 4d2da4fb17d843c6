"""Build the analysis table from the feature table by imputing missing values and dropping implausible resumes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tablemill.operators.filters import drop_out_of_range, filter_by_value
from tablemill.operators.imputation import drop_and_fill_median
from tablemill.operators.outliers import LOG_SCORE_COLUMNS, with_log_zscores
from tablemill.plans.resumes.features import LAST_JOB_FIELDS

# Valid range for the desired salary, in roubles.
LOWEST_SALARY, HIGHEST_SALARY = 1_000, 1_000_000


@dataclass(frozen=True)
class CleanedResumes:
    """The cleaned rows, and the age outliers dropped in the final step along with their z-scores."""

    rows: DataFrame
    age_outliers: DataFrame


def excess_experience_months() -> Column:
    """Return experience minus age, in months. Negative for any plausible resume."""
    return col("experience_months") - 12 * col("age")


def find_experience_anomalies(features: DataFrame, inclusive: bool = True) -> DataFrame:
    """Return resumes whose experience exceeds the candidate's age, or also equals it if ``inclusive`` is set."""
    return features.filter(
        excess_experience_months() >= 0 if inclusive else excess_experience_months() > 0
    )


def clean_resumes(features: DataFrame) -> CleanedResumes:
    """Clean a materialized feature table. Each step runs on the output of the previous one.

    Drops resumes without a last job, imputes missing experience with the median, then drops rows with an invalid
    salary, experience or age. Nulls always pass these validity checks.
    """
    valid_df = (
        drop_and_fill_median(features, LAST_JOB_FIELDS, "experience_months")
        .transform(drop_out_of_range, "salary_rub", LOWEST_SALARY, HIGHEST_SALARY)
        .filter(coalesce(excess_experience_months() <= 0, lit(True)))
        .transform(filter_by_value, "age", 0, negate=True)
    )
    scored_df = with_log_zscores(valid_df, "age")
    return CleanedResumes(
        scored_df.filter(col("side").isNull()).drop(*LOG_SCORE_COLUMNS),
        scored_df.dropna(subset="side"),
    )
