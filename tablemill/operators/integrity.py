"""Checks for constraints that Parquet tables cannot enforce: row uniqueness, primary keys and foreign keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, lit, when

from tablemill.functions.columns import fingerprint
from tablemill.functions.missing import any_null
from tablemill.operators.duplicates import distinct_keys
from tablemill.operators.frequencies import group_counts
from tablemill.operators.joins import lookup_join
from tablemill.sources.scratch import store


def find_primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null or duplicate key values, with their ``problem`` and ``row_count``."""
    violation_type = when(any_null(keys), "null").when(
        col("row_count") > 1, "duplicate"
    )
    counts = df.groupBy(*keys).agg(count("*").alias("row_count"))
    return counts.withColumn("problem", violation_type).dropna(subset="problem")


def find_foreign_key_orphans(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the non-null key values in ``child_df`` with no match in ``parent_df``, with their ``row_count``."""
    parent_keys_df = distinct_keys(parent_df, keys).withColumn("_found", lit(True))
    # Use an outer join: Spark may push an anti join below the aggregation, where hot keys would still cause skew.
    counts = group_counts(child_df, keys, "row_count").join(
        parent_keys_df, list(keys), "left"
    )
    return counts.filter(col("_found").isNull()).drop("_found")


def filter_unique_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is non-null and occurs exactly once, so they can't cause join fan-out."""
    aggregates = [any_value(name).alias(name) for name in df.columns if name != key]
    grouped_df = (
        df.dropna(subset=key).groupBy(key).agg(count("*").alias("_rows"), *aggregates)
    )
    return grouped_df.filter(col("_rows") == 1).drop("_rows")


def find_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Find rows that duplicate a row with a smaller ``key`` in all other columns. ``key`` must be unique.

    Returns ``key``, the duplicate group's smallest key as ``kept_id``, and the group's size as ``copies``. Rows are
    compared by a SHA-256 digest of their content, so long strings are read once and never shuffled.
    """
    row_digest = fingerprint(*[name for name in df.columns if name != key])
    digests_df = store(df.select(key, row_digest.alias("_digest")))
    groups_df = digests_df.groupBy("_digest").agg(
        F.min(key).alias("kept_id"), count("*").alias("copies")
    )
    duplicates_df = lookup_join(
        digests_df,
        groups_df.filter(col("copies") > 1),
        ["_digest"],
        spread_by=[key],
        how="inner",
    )
    return duplicates_df.filter(col(key) != col("kept_id")).select(
        key, "kept_id", "copies"
    )
