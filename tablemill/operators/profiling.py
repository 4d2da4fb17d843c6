"""Data profiling with one output row per column. All columns are profiled in a single table scan."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    covar_pop,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    sha2,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tablemill.functions.columns import as_column
from tablemill.functions.missing import finite_or_null
from tablemill.functions.numbers import rounded_ratio, to_wide_decimal
from tablemill.operators.frequencies import (
    most_frequent_value,
    unpivot_as_strings,
    value_counts,
)
from tablemill.session import create_local_dataframe
from tablemill.sources.scratch import materialize

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_PRECISION = 14

# Longer strings are grouped by a prefix of this length plus the SHA-256 digest of the full value.
_PREFIX_LENGTH = 128


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's ``data_type``, ``present_rows`` and ``null_rows``."""
    dtypes = dict(df.dtypes)
    return _aggregate_per_column(
        df,
        df.columns,
        lambda name: {"data_type": lit(dtypes[name]), **_null_count_aggregates(name)},
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's ``present_rows``, ``null_rows`` and ``null_percent``."""
    return with_null_percent(
        _aggregate_per_column(df, df.columns, _null_count_aggregates)
    )


def with_null_percent(profile_df: DataFrame) -> DataFrame:
    """Add ``null_percent`` to a profile, rounded to two decimals. It is null for an empty table."""
    null_count = col("null_rows")
    return profile_df.withColumn(
        "null_percent",
        rounded_ratio(100 * null_count, null_count + col("present_rows")),
    )


def distinct_profile(df: DataFrame) -> DataFrame:
    """Return each column's ``present_rows``, ``null_rows`` and exact number of ``distinct_values``."""
    return _describe_truncated_text(df).drop("top_value", "top_rows")


def estimated_distinct_profile(df: DataFrame) -> DataFrame:
    """Return each column's ``present_rows`` and ``distinct_estimate``. Only fixed-size HLL sketches are shuffled."""

    def build_aggs(name: str) -> dict[str, Column]:
        value = as_column(name)
        # Hash first so the sketch accepts any data type and counts empty strings, which it would otherwise skip.
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _SKETCH_PRECISION
        )
        return {
            "present_rows": count(value),
            "distinct_estimate": hll_sketch_estimate(sketch),
        }

    return _aggregate_per_column(df, df.columns, build_aggs)


def describe_text(df: DataFrame) -> DataFrame:
    """Return each column's non-null, null and distinct counts, its ``top_value`` as a string, and ``top_rows``.

    Long strings are counted by digest. If one is a column's most frequent value, that column is scanned again, and
    only the strings that share its prefix are shuffled in full.
    """
    profile_df = materialize(_describe_truncated_text(df))
    prefixes = dict(
        profile_df.filter(length("top_value") == _PREFIX_LENGTH)
        .select("column_name", "top_value")
        .collect()
    )
    if not prefixes:
        return profile_df
    string_exprs = {name: as_column(name).cast("string") for name in prefixes}
    candidates_df = df.select(
        [
            when(value.startswith(prefixes[name]), value).alias(name)
            for name, value in string_exprs.items()
        ]
    )
    top_values_df = (
        value_counts(candidates_df, candidates_df.columns)
        .groupBy("column_name")
        .agg(most_frequent_value("value", "rows").alias("whole"))
    )
    joined_df = profile_df.join(top_values_df, "column_name", "left")
    return joined_df.withColumn("top_value", coalesce("whole", "top_value")).drop(
        "whole"
    )


def infer_text_column_kinds(df: DataFrame) -> DataFrame:
    """Return each string column's ``kind`` (``integer``, ``float`` or ``text``), ``present_rows`` and ``missing_rows``."""

    def build_aggs(name: str) -> dict[str, Column]:
        value = as_column(name)
        type_rank = when(~value.rlike(r"\A-?\d+(\.\d+)?\z"), 2).otherwise(
            value.contains(".").cast("int")
        )
        kind = (
            when(F.max(type_rank) == 0, "integer")
            .when(F.max(type_rank) == 1, "float")
            .otherwise("text")
        )
        return {
            "kind": kind,
            "present_rows": count(value),
            "missing_rows": count("*") - count(value),
        }

    return _aggregate_per_column(df, df.columns, build_aggs)


def infer_narrowest_types(df: DataFrame) -> dict[str, str]:
    """Infer each string column's type: ``bigint`` if all values fit, ``double`` if all are numeric, else ``string``."""

    def max_type_rank(name: str) -> Column:
        value = as_column(name)
        is_bigint = value.rlike(r"\A-?\d+\z") & value.try_cast("bigint").isNotNull()
        is_numeric = value.rlike(
            r"(?i)\A[-+]?((\d+(\.\d*)?|\.\d+)(e[-+]?\d+)?|inf|infinity)\z"
        )
        return F.max(when(is_bigint, 0).when(is_numeric, 1).when(~is_numeric, 2))

    type_ranks = df.agg(array(*map(max_type_rank, df.columns))).first()[0]
    return {
        name: {0: "bigint", 1: "double"}.get(type_rank, "string")
        for name, type_rank in zip(df.columns, type_ranks)
    }


def target_correlation(
    df: DataFrame, columns: Sequence[str], target_col: str
) -> DataFrame:
    """Return each column's Pearson ``correlation`` with the target, over the ``pairs`` in which both are finite.

    The correlation is null with fewer than two pairs or if either side is constant.
    """

    def build_aggs(name: str) -> dict[str, Column]:
        both_finite = (
            finite_or_null(name).isNotNull() & finite_or_null(target_col).isNotNull()
        )
        x = when(both_finite, as_column(name))
        y = when(both_finite, as_column(target_col))
        has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        return {"pairs": count(x), "correlation": when(has_variance, correlation)}

    return _aggregate_per_column(df, columns, build_aggs)


def weighted_target_correlation(
    counts_df: DataFrame, columns: Sequence[str], target_col: str, weight: str
) -> DataFrame:
    """Compute ``target_correlation`` of integer columns with ``weight`` as the frequency weight. Sums are exact."""

    def build_aggs(name: str) -> dict[str, Column]:
        x, y = as_column(name), as_column(target_col)
        freq = when(x.isNotNull() & y.isNotNull(), to_wide_decimal(weight))

        def comoment(left: Column, right: Column) -> Column:
            return (
                F.sum(freq) * F.sum(freq * left * right)
                - F.sum(freq * left) * F.sum(freq * right)
            ).cast("double")

        correlation = try_divide(comoment(x, y), sqrt(comoment(x, x) * comoment(y, y)))
        return {
            "pairs": zeroifnull(F.sum(freq).cast("long")),
            "correlation": correlation,
        }

    return _aggregate_per_column(counts_df, columns, build_aggs)


def _describe_truncated_text(df: DataFrame) -> DataFrame:
    """Return the ``describe_text`` profile with each ``top_value`` truncated to ``_PREFIX_LENGTH`` characters."""
    prefix = F.left("value", lit(_PREFIX_LENGTH))
    digest = when(prefix != col("value"), unhex(sha2("value", 256)))
    unpivoted_df = unpivot_as_strings(df, df.columns).select(
        "column_name", prefix.alias("value"), digest.alias("digest")
    )
    counts_df = unpivoted_df.groupBy(unpivoted_df.columns).agg(count("*").alias("rows"))
    # Add a zero-count row per column so that every column appears in the profile of an empty table.
    placeholder_df = create_local_dataframe(
        df.sparkSession,
        [(name, 0) for name in df.columns],
        "column_name string, rows bigint",
    )
    counts_df = counts_df.unionByName(placeholder_df, allowMissingColumns=True)
    non_null_count = when(col("value").isNotNull(), col("rows")).otherwise(0)
    return counts_df.groupBy("column_name").agg(
        F.sum(non_null_count).alias("present_rows"),
        F.sum(col("rows") - non_null_count).alias("null_rows"),
        count("value").alias("distinct_values"),
        most_frequent_value("value", "rows").alias("top_value"),
        F.max(non_null_count).alias("top_rows"),
    )


def _null_count_aggregates(name: str) -> dict[str, Column]:
    return {
        "present_rows": count(as_column(name)),
        "null_rows": count("*") - count(as_column(name)),
    }


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute the named aggregates of all columns in one pass, then unpivot to one row per column."""
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            *[agg.alias(agg_name) for agg_name, agg in build_aggs(name).items()]
        )
        for name in columns
    ]
    return df.agg(array(*column_structs).alias("records")).select(inline("records"))
