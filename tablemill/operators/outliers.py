"""Outlier detection for right-skewed columns, using z-scores on a log scale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, log, stddev_samp, when

LOG_SCORE_COLUMNS = ("z_score", "side", "log_skewness")


def with_log_zscores(
    df: DataFrame, column: str, low_threshold: float = 3, high_threshold: float = 4
) -> DataFrame:
    """Add the ``z_score`` of the column's logarithm, the ``side`` on which it is an outlier, and ``log_skewness``.

    ``side`` is ``low`` more than ``low_threshold`` sample standard deviations below the mean, ``high`` more than
    ``high_threshold`` above it, and otherwise null. The z-score is null for null or non-positive values, and for all
    values of a constant column.
    """
    log_value = log(column)
    stddev_agg = when(F.min(log_value) < F.max(log_value), stddev_samp(log_value))
    moments = df.agg(avg(log_value), stddev_agg, F.skewness(log_value)).first()
    mean, stddev, skewness = (lit(moment).cast("double") for moment in moments)

    z_score = (log_value - mean) / stddev
    side = when(z_score < -low_threshold, "low").when(z_score > high_threshold, "high")
    return df.withColumns(dict(zip(LOG_SCORE_COLUMNS, (z_score, side, skewness))))


def log_zscore_outliers(
    df: DataFrame, column: str, low_threshold: float = 3, high_threshold: float = 4
) -> DataFrame:
    """Return the rows that ``with_log_zscores`` flags as low or high outliers."""
    return with_log_zscores(df, column, low_threshold, high_threshold).dropna(
        subset="side"
    )
