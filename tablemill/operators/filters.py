"""Column selection and row filtering."""

from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, when

from tablemill.functions.columns import as_column
from tablemill.functions.missing import any_null, nan_to_null


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"Missing required columns: {', '.join(missing)}")
        self.missing = list(missing)


def missing_columns(present: Iterable[str], required: Iterable[str]) -> list[str]:
    """Return the ``required`` names that are not in ``present``, preserving order. Matching is case-sensitive."""
    present_names = set(present)
    return [name for name in required if name not in present_names]


def require_columns(rows: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``rows`` unchanged, or raise ``MissingColumnsError`` listing every missing required column."""
    if missing := missing_columns(rows.columns, required):
        raise MissingColumnsError(missing)
    return rows


def project(
    rows: DataFrame, keep: Sequence[str] | None = None, drop: Collection[str] = ()
) -> DataFrame:
    """Select or drop columns. Unlike ``DataFrame.drop``, this raises an error for unknown column names."""
    keep = rows.columns if keep is None else keep
    return require_columns(rows, [*keep, *drop]).select(
        [as_column(name) for name in keep if name not in drop]
    )


def filter_by_value(
    rows: DataFrame, column: str, value: object, negate: bool = False
) -> DataFrame:
    """Return rows where the column equals ``value``, or all other rows if ``negate``. The comparison is null-safe."""
    is_equal = as_column(column).eqNullSafe(value)
    return rows.filter(~is_equal if negate else is_equal)


def filter_in(rows: DataFrame, column: str, values: Collection[object]) -> DataFrame:
    """Return rows where the column exactly matches one of ``values``."""
    return rows.filter(as_column(column).isin(*values))


def filter_incomplete_rows(
    rows: DataFrame, columns: Sequence[str], invert: bool = False
) -> DataFrame:
    """Return rows with a missing value in any of ``columns``, or the complete rows if ``invert``."""
    return rows.filter(~any_null(columns) if invert else any_null(columns))


def filter_out_of_range(
    rows: DataFrame, column: str, low: float, high: float
) -> DataFrame:
    """Return rows strictly below ``low`` or above ``high``. Null and NaN do not count as out of range."""
    return rows.filter(~nan_to_null(column).between(low, high))


def drop_out_of_range(
    rows: DataFrame, column: str, low: float, high: float
) -> DataFrame:
    """Drop the rows that ``filter_out_of_range`` selects."""
    value = nan_to_null(column)
    return rows.filter(value.isNull() | value.between(low, high))


def overwrite_where(
    rows: DataFrame, column: str, condition: Column, value: object
) -> DataFrame:
    """Set the column to ``value`` where the condition is true. A null condition leaves the row unchanged."""
    return rows.withColumn(column, when(condition, value).otherwise(as_column(column)))


def sort_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    descending: Collection[str] = (),
    n: int | None = None,
) -> DataFrame:
    """Sort with nulls last in either direction. ``n`` limits the result, so each task keeps only its top ``n`` rows."""
    keys = [
        (
            as_column(key).desc_nulls_last()
            if key in descending
            else as_column(key).asc_nulls_last()
        )
        for key in order_by
    ]
    return rows.orderBy(keys) if n is None else rows.orderBy(keys).limit(n)


def is_last(
    rows: DataFrame, key: str, n: int = 1, among: Column | None = None
) -> Column:
    """Return a predicate for the ``n`` rows with the largest unique, non-null ``key`` of those matching ``among``."""
    candidates_df = rows if among is None else rows.filter(among)
    return col(key).isin(
        [
            row[key]
            for row in sort_rows(candidates_df.select(key), [key], [key], n).collect()
        ]
    )


def drop_last(
    rows: DataFrame, key: str, n: int = 1, among: Column | None = None
) -> DataFrame:
    """Drop the rows matched by ``is_last``, such as truncated records at the end of an input batch."""
    return rows.filter(~is_last(rows, key, n, among))


def covering_ranges(
    rows: DataFrame, key: str, most: int = 64, cells: int = 4_096
) -> Column:
    """Build a predicate of up to ``most`` ranges that covers every integer ``key`` in ``rows``.

    Unlike a join, the predicate is pushed down to the scan, which can skip data in the widest gaps between keys.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    if low is None:
        return lit(False)
    bucket = shiftright(key, ((high - low) // cells).bit_length())
    bounds = sorted(
        row[1:]
        for row in rows.dropna(subset=key)
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    split_indices = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )[: most - 1]
    index_ranges = pairwise([0, *sorted(split_indices), len(bounds)])
    return reduce(
        or_,
        [
            col(key).between(bounds[start][0], bounds[stop - 1][1])
            for start, stop in index_ranges
        ],
    )
