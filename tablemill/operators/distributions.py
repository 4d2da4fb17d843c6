"""Exact quantiles, summary statistics and histograms of numeric columns. Null and NaN are ignored.

Spark's exact ``percentile`` collects a group's distinct values in a single task. These functions count and rank the
values across tasks instead, so they scale to groups of any size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tablemill.functions.columns import as_column
from tablemill.operators.frequencies import most_frequent_value
from tablemill.operators.joins import SizedTable, lookup_join
from tablemill.operators.ranking import Ranking
from tablemill.session import create_local_dataframe
from tablemill.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


def box_stats(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return ``value_count``, ``min_value``, exact ``q1``, ``median_value`` and ``q3``, and ``max_value`` per group.

    ``weight`` names a frequency weight column: the number of observations each row represents.
    """
    ranking = Ranking.sorted(
        _count_values(df, column, by, weight), ["_value"], by, weights=["_rows"]
    )
    return ranking.running_totals().groupBy(*by).agg(*_box_stats_aggregates())


def box_plot(
    df: DataFrame, column: str, group_col: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return the quartiles, whiskers and outlier count (``fliers``) for each non-null group.

    Each whisker ends at the most extreme value within ``iqr_multiplier`` interquartile ranges of the box.
    """
    counts = materialize(_count_values(df, column, [group_col]))
    value = col("_value")
    margin = iqr_multiplier * (col("q3") - col("q1"))
    is_inlier = value.between(col("q1") - margin, col("q3") + margin)
    joined_df = lookup_join(
        counts,
        box_stats(counts, "_value", [group_col], weight="_rows"),
        [group_col],
        ["_value"],
        "inner",
    )
    return joined_df.groupBy(group_col, *QUARTILES).agg(
        F.min(when(is_inlier, value)).alias("low_whisker"),
        F.max(when(is_inlier, value)).alias("high_whisker"),
        F.sum(when(is_inlier, 0).otherwise(col("_rows"))).alias("fliers"),
    )


def median_by_group(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``value_count`` and the exact ``median_value`` per group."""
    return box_stats(df, column, keys).select(*keys, "value_count", "median_value")


def exact_median(df: DataFrame, column: str, weight: str | None = None) -> float | None:
    """Return the exact median of a column, or None if it has no values."""
    return (
        box_stats(df, column, weight=weight).select("median_value").first().median_value
    )


def median_pivot(
    df: DataFrame, index: str, pivot_col: str, aliases: Mapping[str, str], column: str
) -> DataFrame:
    """Pivot exact medians into one row per ``index`` value and one column per ``pivot_col`` value in ``aliases``."""
    medians = median_by_group(df, [index, pivot_col], column)
    return (
        medians.groupBy(index)
        .pivot(pivot_col, list(aliases))
        .max("median_value")
        .toDF(index, *aliases.values())
    )


def approximate_quartiles(
    df: DataFrame, column: str, by: Sequence[str], rank_error: float = 1e-4
) -> DataFrame:
    """Return ``value_count`` and approximate quartiles per group in one pass, with relative error ``rank_error``."""
    percentiles = percentile_approx(
        column, list(QUARTILES.values()), round(1 / rank_error)
    )
    quartiles = [percentiles[i].alias(name) for i, name in enumerate(QUARTILES)]
    return (
        df.dropna(subset=column)
        .groupBy(*by)
        .agg(count("*").alias("value_count"), *quartiles)
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``(measure, value)`` rows, casting the values to double."""
    double_cols = [as_column(name).cast("double").alias(name) for name in columns]
    return df.select(*keep, *double_cols).unpivot(list(keep), None, "measure", "value")


def describe_numeric_columns(
    df: DataFrame, columns: Sequence[str], above: float | None = None
) -> DataFrame:
    """Return one row per ``measure`` with its ``box_stats``, ``mean_value``, sample ``std_value`` and ``mode_value``.

    If ``above`` is given, ``count_above`` counts the values strictly greater than it.
    """
    value = col("_value")
    frequency = col("_rows")
    total_count = F.sum("_rows")
    counts = _count_values(
        unpivot_numeric_columns(df, columns), "value", ["measure"]
    ).withColumn("_mass", value * frequency)
    ranked_df = Ranking.sorted(
        counts, ["_value"], ["measure"], weights=["_rows", "_mass"]
    ).running_totals()

    mean = when(frequency == col("_rows_total"), value).otherwise(
        col("_mass_total") / col("_rows_total")
    )
    summary_df = ranked_df.groupBy("measure").agg(
        *_box_stats_aggregates(),
        F.max(mean).alias("mean_value"),
        sqrt(
            try_divide(
                F.sum(frequency * (value - mean) * (value - mean)), total_count - 1
            )
        ).alias("std_value"),
        most_frequent_value("_value", "_rows").alias("mode_value"),
        F.sum(when(value > above, frequency)).alias("count_above"),
    )
    measures_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in columns], "measure string"
    )
    result_df = measures_df.join(summary_df, "measure", "left").fillna(
        {"value_count": 0, "count_above": 0}
    )
    return result_df.drop("count_above") if above is None else result_df


def histogram(
    df: DataFrame,
    column: str,
    bins: int | Column = 10,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return equal-width bins over each group's value range as ``bin``, ``bin_low``, ``bin_high`` and ``row_count``.

    The last bin includes its upper edge, and empty bins are included. The range of a constant group is extended by
    0.5 on each side. ``bins`` may be an expression over the ``by`` columns.
    """
    # Wrap the group keys in a struct to make the join null-safe.
    group_key = struct(*by, lit(bins).alias("_bins")).alias("_group")
    counts = materialize(
        _count_values(df, column, by, weight).select(group_key, "_value", "_rows")
    )
    margin = when(F.min("_value") == F.max("_value"), 0.5).otherwise(0.0)
    bounds = (F.min("_value") - margin).alias("_low"), (F.max("_value") + margin).alias(
        "_high"
    )
    ranges = SizedTable.of(counts.groupBy("_group").agg(*bounds))

    num_bins = col("_group._bins")
    low = col("_low")
    span = col("_high") - col("_low")
    bin_index = least(
        floor(try_divide(num_bins * (col("_value") - low), span)), num_bins - 1
    ).cast("int")
    binned_df = (
        lookup_join(counts, ranges, ["_group"], spread_by=["_value"])
        .withColumn("bin", bin_index)
        .drop("_value")
    )
    empty_bins_df = ranges.rows.select(
        "*", lit(0).alias("_rows"), explode(sequence(lit(0), num_bins - 1)).alias("bin")
    )
    totals = (
        binned_df.unionByName(empty_bins_df)
        .groupBy("_group", "_low", "_high", "bin")
        .agg(F.sum("_rows").alias("row_count"))
    )
    return totals.select(
        *[col("_group")[name].alias(name) for name in by],
        "bin",
        (low + col("bin") * span / num_bins).alias("bin_low"),
        (low + (col("bin") + 1) * span / num_bins).alias("bin_high"),
        "row_count",
    )


def _count_values(
    df: DataFrame, column: str, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    values_df = df.withColumn("_value", as_column(column).cast("double"))
    counts = values_df.groupBy(*by, "_value").agg(
        (F.sum(weight) if weight else count("*")).alias("_rows")
    )
    return counts.dropna(subset="_value")


def _box_stats_aggregates() -> list[Column]:
    return [
        coalesce(F.sum("_rows"), lit(0)).alias("value_count"),
        F.min("_value").alias("min_value"),
        *[
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max("_value").alias("max_value"),
    ]


def _quantile(share: float) -> Column:
    """Aggregate ranked values into a quantile, interpolating linearly at zero-based rank ``share * (n - 1)``."""
    rank = share * (col("_rows_total") - 1)
    lower = F.max(when(col("_rows_before") <= floor(rank), col("_value")))
    upper = F.max(when(col("_rows_before") <= ceil(rank), col("_value")))
    fraction = F.max(rank - floor(rank))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
