"""Normalization of missing-value markers in exported data to SQL null."""

import math
from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

from tablemill.functions.columns import as_column

# Strings that represent a missing value in text exports.
MISSING_TOKENS = ("", "NA", "NaN", "null")

# Placeholder category for missing values that must be counted or modelled.
MISSING_CATEGORY = "NaN"


def tokens_to_null(
    column: Column | str, tokens: Collection[str] = MISSING_TOKENS
) -> Column:
    """Replace strings that exactly match one of ``tokens`` with null."""
    text = as_column(column)
    return when(~text.isin(*tokens), text)


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null, since Spark would otherwise count it and sort it above every number."""
    value = as_column(column)
    return when(~isnan(value), value)


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    value = as_column(column)
    return when((value > -math.inf) & (value < math.inf), value)


def any_null(columns: Sequence[str]) -> Column:
    """Return true where at least one of the columns is null."""
    return reduce(or_, (as_column(column).isNull() for column in columns))
