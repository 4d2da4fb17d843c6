"""Tests for lag, running mode and best-step operators, checked against plain Python references."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from tablemill.operators.sequences import mark_best_steps, lag_by_step, running_mode
from tests.support import assert_same_rows, table

rng = random.Random(0)
LOGS = {
    key: [
        (step, rng.choice([0, 1, 2, 2, None, 9]))
        for step in sorted(rng.sample(range(-40, 400), length))
    ]
    for key, length in enumerate([1, 2, 30, 300])
}
ROWS = [(key, *entry) for key, log in LOGS.items() for entry in log]
SCHEMA = "key int, step int, move int"


@pytest.mark.parametrize("block_stretches", [1, 3, 1024])
def test_lag_spans_block_boundaries_and_step_gaps(spark, at_scale, block_stretches):
    expected = [
        (key, *curr, prev[1])
        for key, log in LOGS.items()
        for prev, curr in zip([(None, None), *log], log)
    ]
    log_df = table(spark, ROWS + ROWS[::3], SCHEMA)
    result = lag_by_step(log_df, "key", "step", {"move": "previous"}, block_stretches)
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("block_stretches", [1, 3, 1024])
def test_running_mode_counts_only_preceding_valid_moves(
    spark, at_scale, block_stretches
):
    expected = []
    for key, log in LOGS.items():
        for index, (step, _) in enumerate(log):
            modes = Counter(
                move for _, move in log[:index] if move in (0, 1, 2)
            ).most_common(1)
            expected.append((key, step, *(modes[0] if modes else (None, 0))))
    result = running_mode(
        table(spark, ROWS + ROWS[::3], SCHEMA),
        "key",
        "step",
        "move",
        [0, 1, 2],
        block_stretches,
    )
    assert_same_rows(result.collect(), expected)


def test_lag_distributes_hot_key_across_partitions(spark, at_scale):
    log_df = spark.range(40_000).select(
        lit(1).alias("key"), col("id").alias("step"), col("id").alias("move")
    )
    result = lag_by_step(log_df, "key", "step", {"move": "previous"}, block_stretches=8)
    partition_counts = (
        result.groupBy(spark_partition_id())
        .agg(count_if(col("previous") == col("move") - 1))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts) == 39_999
        and max(row[1] for row in partition_counts) < 10_000
    )


@pytest.mark.parametrize(
    ("values", "improved", "selected"),
    [
        ([0.5, 0.7, 0.7, 0.6], [0, 1], [1]),
        ([0.0, 0.0], [], []),
        ([None, 0.1], [1], [1]),
    ],
)
def test_earliest_best_step_is_selected(spark, values, improved, selected):
    steps_df = table(spark, enumerate(values), "step int, score double")
    marked_rows = mark_best_steps(steps_df, "step", "score").orderBy("step").collect()
    assert [row.step for row in marked_rows if row.improved] == improved
    assert [row.step for row in marked_rows if row.selected] == selected
