"""Deduplication. Map-side partial aggregation keeps heavily duplicated rows from inflating the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tablemill.functions.columns import as_column


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``keys``. Nulls compare as equal."""
    return df.select(*keys).distinct()


def drop_full_duplicates(
    df: DataFrame, key: str | None = None, count_col: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except ``key``, keeping the smallest key of each group. Nulls compare as equal.

    ``count_col`` names an optional output column for the number of rows in each group.
    """
    aggregates = ([F.min(key).alias(key)] if key else []) + (
        [count("*").alias(count_col)] if count_col else []
    )
    if not aggregates:
        return df.distinct()
    deduplicated_df = df.groupBy(
        [as_column(name) for name in df.columns if name != key]
    ).agg(*aggregates)
    return deduplicated_df.select(
        [as_column(name) for name in [*df.columns, count_col] if name]
    )
