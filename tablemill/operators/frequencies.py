"""Counts, rates, modes and most frequent values. Ties are always broken in favour of the smallest value."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    row_number,
    sort_array,
    struct,
    when,
)

from tablemill.functions.columns import as_column, bucket_values
from tablemill.functions.missing import MISSING_CATEGORY

OTHER = "Other"


def group_counts(
    rows: DataFrame, keys: Sequence[str], output_col: str = "rows"
) -> DataFrame:
    """Count rows per combination of ``keys``, excluding rows with a missing key."""
    return (
        rows.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias(output_col))
    )


def rate_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    condition: Column,
    output_cols: tuple[str, str, str],
) -> DataFrame:
    """Return each group's row count, count of rows matching ``condition`` and match rate, named by ``output_cols``."""
    total_col, matching_col, rate_col = output_cols
    counts = rows.groupBy(*keys).agg(
        count("*").alias(total_col), count_if(condition).alias(matching_col)
    )
    return counts.withColumn(rate_col, col(matching_col) / col(total_col))


def collect_set_by_key(
    rows: DataFrame, key: str, value: Column | str, output_col: str
) -> DataFrame:
    """Collect a low-cardinality column's distinct non-null values into a sorted, possibly empty array per key."""
    distinct_df = rows.select(key, as_column(value).alias(output_col)).distinct()
    return distinct_df.groupBy(key).agg(
        sort_array(collect_list(output_col)).alias(output_col)
    )


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Aggregate precomputed value counts into the non-null value with the highest count.

    Unlike ``mode``, this keeps only one candidate per group in memory instead of every value.
    """
    candidate = struct((-col(count_col)).alias("rarity"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull(), candidate))["value"]


def group_mode(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Return the most frequent non-null value of the column for each non-null key."""
    return (
        group_counts(rows, [key, column], "_rows")
        .groupBy(key)
        .agg(most_frequent_value(column, "_rows").alias(column))
    )


def unpivot_as_strings(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)`` rows of strings, so a single scan covers all of them."""
    string_cols = [as_column(name).cast("string").alias(name) for name in columns]
    return rows.select(*keep, *string_cols).unpivot(
        list(keep), None, "column_name", "value"
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count (``rows``) per ``column_name`` and ``value``. Null is counted as a value."""
    return (
        unpivot_as_strings(rows, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )


def top_values(counts: DataFrame, limits: Mapping[str, int]) -> dict[str, list[str]]:
    """Return each column's top non-null values from ``value_counts`` output, up to its limit, most frequent first."""
    top_rows = _top_n_per_column(
        counts.dropna(subset="value"), max(limits.values())
    ).collect()
    top_rows.sort(key=lambda row: row.position)
    return {
        name: [row.value for row in top_rows if row.column_name == name][:limit]
        for name, limit in limits.items()
    }


def keep_values(
    rows: DataFrame, kept: Mapping[str, Collection[str]], other: str = OTHER
) -> DataFrame:
    """Replace nulls and values not listed in ``kept`` with ``other``, for each column in ``kept``."""
    return rows.withColumns(
        {name: bucket_values(name, values, other) for name, values in kept.items()}
    )


def collapse_rare(
    rows: DataFrame, limits: Mapping[str, int], other: str = OTHER
) -> DataFrame:
    """Keep each column's most frequent values, up to its limit, and replace the rest and nulls with ``other``."""
    return keep_values(
        rows, top_values(value_counts(rows, list(limits)), limits), other
    )


def top_n_summary(rows: DataFrame, columns: Sequence[str], n: int = 10) -> DataFrame:
    """Summarise string columns by their ``n`` most frequent values, grouping the long tail as ``Other``.

    Null is ranked as the string ``NaN``. Returns ``rows`` and ``unique_values`` per ``column_name`` and
    ``value_group``.
    """
    counts = value_counts(rows.fillna(MISSING_CATEGORY, list(columns)), columns)
    # Safe to broadcast: there are at most n top values per column.
    ranked_df = counts.join(
        broadcast(_top_n_per_column(counts, n).drop("rows")),
        ["column_name", "value"],
        "left",
    )
    value_group = when(col("position").isNotNull(), col("value")).otherwise(OTHER)
    return ranked_df.groupBy("column_name", value_group.alias("value_group")).agg(
        F.sum("rows").alias("rows"), count("*").alias("unique_values")
    )


def _top_n_per_column(counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` values per column. Spark applies this limit in each task before the window shuffle."""
    position = row_number().over(
        Window.partitionBy("column_name").orderBy(desc("rows"), "value")
    )
    return counts.withColumn("position", position).filter(col("position") <= n)
