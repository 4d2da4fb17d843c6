"""Tests for row filtering, column projection, deduplication and key integrity checks."""

import math

import pytest
from pyspark.sql.functions import col, lit

from tablemill.operators import filters, integrity
from tablemill.operators.duplicates import drop_full_duplicates
from tests.support import assert_same_rows, table


@pytest.fixture
def rows(spark):
    values = zip(
        range(1, 7),
        ["a", "b", None, "a", "b", "c"],
        [999.0, 1000.0, 1e6, 1000001.0, None, math.nan],
    )
    return table(spark, values, "id int, kind string, amount double")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_require_columns_is_case_sensitive_and_lists_missing_in_order(rows):
    with pytest.raises(filters.MissingColumnsError, match="size, Kind$"):
        filters.require_columns(rows, ["size", "id", "Kind"])


def test_projection_rejects_unknown_columns(rows):
    assert filters.project(rows, drop=["kind"]).columns == ["id", "amount"]
    assert filters.project(rows, keep=["amount", "id"]).columns == ["amount", "id"]
    with pytest.raises(filters.MissingColumnsError):
        filters.project(rows, drop=["knid"])


def test_not_equal_keeps_nulls(rows):
    assert ids(filters.filter_by_value(rows, "kind", "a")) == [1, 4]
    assert ids(filters.filter_by_value(rows, "kind", "a", negate=True)) == [2, 3, 5, 6]
    assert ids(filters.filter_in(rows, "kind", ["b", "c"])) == [2, 5, 6]


def test_filter_incomplete_rows_with_and_without_invert(rows):
    assert ids(filters.filter_incomplete_rows(rows, ["kind", "amount"])) == [3, 5]
    assert ids(
        filters.filter_incomplete_rows(rows, ["kind", "amount"], invert=True)
    ) == [1, 2, 4, 6]


def test_bounds_and_missing_values_are_in_range(rows):
    assert ids(filters.filter_out_of_range(rows, "amount", 1000, 1e6)) == [1, 4]
    assert ids(filters.drop_out_of_range(rows, "amount", 1000, 1e6)) == [2, 3, 5, 6]


def test_overwrite_where_skips_rows_with_null_condition(rows):
    assert ids(filters.overwrite_where(rows, "id", col("kind") != "a", 0)) == [
        0,
        0,
        0,
        1,
        3,
        4,
    ]


def test_nulls_sort_last_in_both_directions(rows):
    assert [
        row.id for row in filters.sort_rows(rows, ["kind", "id"], ["id"]).collect()
    ] == [4, 1, 5, 2, 6, 3]
    assert [
        row.id
        for row in filters.sort_rows(rows, ["kind", "id"], ["kind"], n=2).collect()
    ] == [6, 2]


def test_drop_last_removes_rows_with_largest_keys(rows):
    assert ids(filters.drop_last(rows, "id", n=2)) == [1, 2, 3, 4]
    assert ids(filters.drop_last(rows, "id", among=col("kind") == "a")) == [
        1,
        2,
        3,
        5,
        6,
    ]
    assert ids(filters.drop_last(rows, "id", among=lit(False))) == ids(rows)


def test_deduplication_treats_nulls_as_equal_and_keeps_smallest_key(spark):
    df = table(spark, [(3, None), (1, None), (2, ""), (4, None)], "id int, text string")
    assert_same_rows(
        drop_full_duplicates(df, "id", "copies").collect(), [(1, None, 3), (2, "", 1)]
    )
    assert drop_full_duplicates(df.drop("id")).count() == 2
    assert_same_rows(
        integrity.find_duplicate_rows(df, "id").collect(), [(3, 1, 3), (4, 1, 3)]
    )


def test_primary_foreign_and_unique_key_checks(rows):
    violations = integrity.find_primary_key_violations(rows, ["kind"])
    assert_same_rows(
        violations.collect(),
        [("a", 2, "duplicate"), ("b", 2, "duplicate"), (None, 1, "null")],
    )
    assert_same_rows(
        integrity.find_foreign_key_orphans(
            rows, rows.filter("kind <> 'b'"), ["kind"]
        ).collect(),
        [("b", 2)],
    )
    assert ids(integrity.filter_unique_key_rows(rows, "kind")) == [6]


def test_covering_ranges_exclude_widest_gaps(spark):
    keys_df = table(
        spark, [(key,) for key in (-(2**63), 3, 5, 6, 40, 41, 90, None)], "id bigint"
    )
    for num_cells, expected in [(2**64, [3, 4, 5, 6, 40, 41, 90]), (4, range(3, 91))]:
        covered_df = spark.range(100).filter(
            filters.covering_ranges(keys_df, "id", most=4, cells=num_cells)
        )
        assert [row.id for row in covered_df.collect()] == list(expected)
    assert (
        spark.range(100)
        .filter(filters.covering_ranges(keys_df.limit(0), "id"))
        .isEmpty()
    )
