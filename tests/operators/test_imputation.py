"""Tests for constant, median, mode and hot-deck imputation."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tablemill.operators import imputation
from tests.support import assert_same_rows, table

SCHEMA = "id int, os string, brand string"
IMPUTED_COLUMNS = ["os", "brand"]


def test_constant_and_median_imputation(spark):
    df = table(
        spark, [("a", 1), ("a", 4), ("a", None), (None, 100)], "job string, months int"
    )
    assert (
        imputation.fill_constant(df, {"job": "NaN", "months": 0}).dropna().count() == 4
    )
    filled = imputation.drop_and_fill_median(df, ["job"], "months")
    assert_same_rows(filled.collect(), [("a", 1.0), ("a", 4.0), ("a", 2.5)])


def test_nulls_are_filled_with_group_mode_when_available(spark):
    rows = [
        (1, "b", "X"),
        (2, "a", "X"),
        (3, None, "X"),
        (4, None, "Y"),
        (5, None, None),
        (6, "c", None),
    ]
    filled = imputation.fill_by_group_mode(
        table(spark, rows, SCHEMA), "os", "brand", "id"
    )
    assert [row.os for row in filled.orderBy("id").collect()] == [
        "b",
        "a",
        "a",
        None,
        None,
        "c",
    ]


def test_hot_deck_overwrites_non_null_recipient_values(spark):
    filled = imputation.hot_deck_fill(
        table(spark, [(1, "x", None), (2, "y", "B")], SCHEMA), IMPUTED_COLUMNS, "id"
    )
    assert_same_rows(filled.collect(), [(1, "y", "B", 2), (2, "y", "B", None)])


def test_hot_deck_raises_on_too_few_donors(spark):
    with pytest.raises(
        imputation.TooFewDonorsError, match="2 rows lack os or brand, but only 1"
    ):
        imputation.hot_deck_fill(
            table(spark, [(1, "x", None), (2, None, None), (3, "y", "B")], SCHEMA),
            IMPUTED_COLUMNS,
            "id",
        )


def test_donors_are_distinct_uniform_and_independent_of_partitioning(spark, at_scale):
    rows = [
        (key, None, None) if key >= 2000 else (key, f"os{key}", f"brand{key}")
        for key in range(2800)
    ]
    filled = imputation.hot_deck_fill(
        table(spark, rows, SCHEMA), IMPUTED_COLUMNS, "id"
    ).collect()

    recipients = [row for row in filled if row.id >= 2000]
    assert len(filled) == 2800 and len({row.donor_id for row in recipients}) == 800
    assert all((row.os, row.brand) == rows[row.donor_id][1:] for row in recipients)
    assert list(
        Counter(row.donor_id // 500 for row in recipients).values()
    ) == pytest.approx([200] * 4, abs=40)
    assert_same_rows(
        imputation.hot_deck_fill(
            table(spark, rows[::-1], SCHEMA, 7), IMPUTED_COLUMNS, "id"
        ).collect(),
        filled,
    )
    assert set(
        imputation.hot_deck_fill(
            table(spark, rows, SCHEMA), IMPUTED_COLUMNS, "id", seed=1
        ).collect()
    ) != set(filled)


def test_fill_from_frequencies_is_proportional_and_batch_independent(spark):
    df = spark.range(4000).select(
        "id", lit("own").alias("os"), when(col("id") == 0, "own").alias("brand")
    )
    frequencies = [["a", "A", 3 * 10**10], ["b", "B", 10**10]]
    filled = imputation.fill_from_frequencies(
        df, IMPUTED_COLUMNS, "id", frequencies
    ).collect()
    expected = {("a", "A"): 3000, ("b", "B"): 1000, ("own", "own"): 1}
    assert Counter(row[1:] for row in filled) == pytest.approx(expected, rel=0.1)
    assert imputation.fill_from_frequencies(
        df.filter("id = 17"), IMPUTED_COLUMNS, "id", frequencies
    ).collect() == [filled[17]]
