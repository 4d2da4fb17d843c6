"""Tests for block-wise ranking, checked against Python's built-in sort."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tablemill.functions.draws import random_long
from tablemill.operators.ranking import Ranking
from tests.support import assert_same_rows, table

pytestmark = pytest.mark.usefixtures("at_scale")

rng = random.Random(0)
ROWS = [
    (key, rng.choice(["hot"] * 6 + ["a", "b", None]), rng.randrange(9))
    for key in rng.sample(range(9999), 600)
]
SCHEMA = "key int, kind string, amount int"


def group_and_sort(rows, sort_key):
    return [
        sorted((row for row in rows if row[1] == kind), key=sort_key)
        for kind in {row[1] for row in rows}
    ]


def add_rank_and_group_size(groups):
    return [
        (*row, rank, len(group)) for group in groups for rank, row in enumerate(group)
    ]


def test_ranks_follow_sort_order_within_each_group(spark):
    ranked_df = Ranking.sorted(
        table(spark, ROWS, SCHEMA), [-col("amount"), "key"], ["kind"]
    ).numbered()
    groups = group_and_sort(ROWS, lambda row: (-row[2], row[0]))
    assert_same_rows(ranked_df.collect(), add_rank_and_group_size(groups))


def test_running_totals_are_global_without_groups(spark):
    totals_df = Ranking.sorted(
        table(spark, ROWS, SCHEMA), ["key"], weights=["amount"]
    ).running_totals()
    grand_total = sum(row[2] for row in ROWS)
    expected = [
        (*row, sum(other[2] for other in ROWS if other[0] < row[0]), grand_total)
        for row in ROWS
    ]
    assert_same_rows(totals_df.collect(), expected)


@pytest.mark.parametrize(
    "drawn_from", ["key", "amount"], ids=["distinct draws", "tied draws"]
)
def test_shuffled_ranking_orders_by_random_value_then_key(spark, drawn_from):
    df = table(spark, ROWS, SCHEMA).withColumn(
        "draw", random_long("test", 1, drawn_from)
    )
    groups = group_and_sort(df.collect(), lambda row: (row.draw, row.key))
    ranked_df = Ranking.shuffled(df, col("draw"), "key", ["kind"]).numbered()
    assert_same_rows(ranked_df.collect(), add_rank_and_group_size(groups))


def test_ranges_select_rows_by_rank(spark):
    ranking = Ranking.sorted(table(spark, ROWS, SCHEMA), ["key"], ["kind"])
    last_rank = col("group_size") - 1
    groups = group_and_sort(ROWS, lambda row: row[0])
    selected_df = ranking.numbered((2, 4), (last_rank, last_rank)).select(
        "key", "kind", "amount"
    )
    assert_same_rows(
        selected_df.collect(),
        [row for group in groups for row in [*group[2:5], group[-1]]],
    )
    assert dict(ranking.group_sizes().collect()) == {
        group[0][1]: len(group) for group in groups
    }


@pytest.mark.parametrize("shuffled", [False, True])
def test_large_group_is_ranked_across_partitions(spark, shuffled):
    df = spark.range(40_000).withColumn("kind", lit("hot"))
    if shuffled:
        ranked_df = Ranking.shuffled(
            df, random_long("test", 1, "id"), "id", ["kind"]
        ).numbered()
    else:
        ranked_df = Ranking.sorted(df, ["id"], ["kind"]).numbered()
    partition_stats = (
        ranked_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("place"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 40_000 / 4
    assert max(row[2] for row in partition_stats) == 39_999
