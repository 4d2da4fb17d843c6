"""Normalization of amounts by group mean, and conversion to a base currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from tablemill.functions.missing import nan_to_null
from tablemill.functions.numbers import round_half_even, to_wide_decimal
from tablemill.operators.joins import SizedTable, lookup_join


def group_means(df: DataFrame, column: str, group_col: str) -> DataFrame:
    """Return the ``group_mean`` per non-null group. Integers are summed exactly, so row order doesn't matter."""
    is_integral = dict(df.dtypes)[column] in ("tinyint", "smallint", "int", "bigint")
    total = F.sum(to_wide_decimal(column) if is_integral else column).cast("double")
    return (
        df.dropna(subset=group_col)
        .groupBy(group_col)
        .agg(try_divide(total, count(column)).alias("group_mean"))
    )


def ratio_to_group_mean(
    df: DataFrame,
    column: str,
    group_col: str,
    key: str,
    output_col: str,
    means: DataFrame | SizedTable | None = None,
) -> DataFrame:
    """Add ``output_col``: the column divided by its group's mean, rounded to two decimals.

    Uses the fitted ``means`` if given. The ratio is 1 if the value, the group or its mean is missing, or if the mean
    is 0. ``key`` identifies a row.
    """
    lookup_table = group_means(df, column, group_col) if means is None else means
    ratio = coalesce(round_half_even(try_divide(column, "group_mean")), lit(1.0))
    return lookup_join(df, lookup_table, [group_col], spread_by=[key]).select(
        *df.columns, ratio.alias(output_col)
    )


def convert_currency(
    df: DataFrame,
    rates_df: DataFrame,
    amount_col: str,
    currency_col: str,
    date_col: str,
    output_col: str,
    base_currency: str = "RUB",
) -> DataFrame:
    """Add ``output_col``, the amount in the base currency at the same day's closing price, and ``rate_missing``.

    ``rates_df`` has ``currency``, a date ``rate_date``, ``proportion`` and ``close_price``, and may contain duplicate
    rows. A missing price or proportion defaults to 1, and ``rate_missing`` flags foreign amounts that had no price.
    """
    quotes_df = rates_df.select(
        col("currency").alias(currency_col),
        col("rate_date").alias(date_col),
        nan_to_null("close_price").alias("_price"),
        nan_to_null("proportion").alias("_units"),
    ).distinct()
    converted_amount = try_divide(
        coalesce("_price", lit(1.0)) * col(amount_col), coalesce("_units", lit(1))
    )
    has_currency = col(currency_col).isNotNull()
    return df.join(quotes_df, [currency_col, date_col], "left").select(
        *df.columns,
        when(has_currency, converted_amount).alias(output_col),
        (
            has_currency & (col(currency_col) != base_currency) & col("_price").isNull()
        ).alias("rate_missing"),
    )
