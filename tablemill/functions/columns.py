"""Helpers for quoting column names and for mapping, bucketing and hashing values."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    lit,
    octet_length,
    sha2,
    try_element_at,
    unhex,
    when,
)


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks, as file headers often do."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    """Convert a literal column name to a ``Column``. A ``Column`` is returned unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def translate_values(column: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up each value in ``mapping``, returning null for unmapped values."""
    map_args = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*map_args), as_column(column))


def bucket_values(
    column: Column | str,
    keep: Collection[str],
    default: str,
    groups: Mapping[str, Collection[str]] | None = None,
) -> Column:
    """Keep values in ``keep``, map ``groups`` members to their group name, and map the rest and null to ``default``."""
    value = as_column(column)
    bucket = when(value.isin(*keep), value)
    for name, members in (groups or {}).items():
        bucket = bucket.when(value.isin(*members), name)
    return bucket.otherwise(default)


def flag_not_equal(column: Column | str, value: object) -> Column:
    """Return 0 where the column equals ``value`` and 1 otherwise, using null-safe equality."""
    return (~as_column(column).eqNullSafe(value)).cast("int")


def fingerprint(*columns: Column | str) -> Column:
    """Hash the full values with SHA-256. Length prefixes distinguish null, '' and shifted column boundaries."""
    string_cols = [as_column(column).cast("string") for column in columns]
    prefixed = [
        coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
        for text in string_cols
    ]
    return unhex(sha2(concat(*prefixed), 256))
