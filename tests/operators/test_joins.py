"""Tests for size-aware broadcast joins, salted joins and join-based helper operators."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from tablemill.operators.joins import (
    BROADCAST_SETTING,
    SizedTable,
    attach_predictions,
    label_by_events,
    lookup_join,
    repeat_rows,
    salted_join,
)
from tests.support import assert_same_rows, get_physical_plan, table


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one join key and another third have a null key."""
    row_id = col("id")
    return spark.range(30_000).withColumn(
        "key", when(row_id < 10_000, 7).when(row_id < 20_000, pmod(row_id, lit(3000)))
    )


@pytest.fixture
def names(spark):
    return spark.range(2000).select(
        col("id").cast("int").alias("key"), concat(lit("n"), "id").alias("name")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(at_scale, facts, names, how):
    assert_same_rows(
        salted_join(facts, names, ["key"], ["id"], how).collect(),
        facts.join(names, "key", how).collect(),
    )


def test_salting_reduces_skew_from_hot_and_null_keys(at_scale, facts, names):
    def get_max_partition_size(df):
        return max(
            row[1]
            for row in df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("name"))
            .collect()
        )

    assert get_max_partition_size(facts.join(names, "key", "left")) > 10_000
    assert (
        get_max_partition_size(lookup_join(facts, names, ["key"], ["id"]))
        < 2 * 30_000 / 8
    )


def test_table_is_broadcast_only_within_threshold(spark, facts, names):
    sized_table = SizedTable.of(names)
    assert 2000 * 12 < sized_table.size < 2000 * 60
    assert "_piece" not in get_physical_plan(
        lookup_join(facts, sized_table, ["key"], ["id"])
    )
    spark.conf.set(BROADCAST_SETTING, 16_000)
    try:
        assert "_piece" in get_physical_plan(
            lookup_join(facts, sized_table, ["key"], ["id"])
        )
        assert sized_table.part(sized_table.rows.filter("key < 10")).broadcastable
    finally:
        spark.conf.unset(BROADCAST_SETTING)


def test_sized_table_round_trip_preserves_rows_and_size(spark, names, tmp_path):
    sized_table = SizedTable.of(names)
    sized_table.save(str(tmp_path / "names"))
    loaded = SizedTable.load(spark, str(tmp_path / "names"))
    assert loaded.size == sized_table.size
    assert_same_rows(loaded.rows.collect(), names.collect())


def test_repeat_rows_produces_exact_counts_across_partitions(spark):
    counts = {"a": 1001, "b": 10, None: 1, "never": 0}
    repeated_df = repeat_rows(
        table(spark, counts.items(), "value string, times bigint"), "times", chunk=10
    )
    rows = repeated_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.value for row in rows) == Counter(counts)
    assert len({row.task for row in rows if row.value == "a"}) > 4


def test_label_by_events_returns_one_row_per_entity(spark):
    events = [
        ("a", "buy"),
        ("a", "buy"),
        ("b", "Buy"),
        ("b", None),
        (None, "buy"),
        ("z", "buy"),
    ]
    entities_df = table(spark, [("a",), ("b",), ("c",)], "id string")
    labelled_df = label_by_events(
        entities_df,
        table(spark, events, "id string, action string"),
        "id",
        "action",
        ["buy"],
    )
    assert_same_rows(labelled_df.collect(), [("a", 1), ("b", 0), ("c", 0)])


def test_attach_predictions_overwrites_all_placeholders(spark):
    template_df = table(spark, [(1, 0), (2, 0)], "id int, label int")
    predictions_df = table(spark, [(1, 5), (3, 6)], "id int, prediction int")
    assert_same_rows(
        attach_predictions(template_df, predictions_df, "id", "label").collect(),
        [(1, 5), (2, None)],
    )
