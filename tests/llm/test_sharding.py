"""Tests for the two-pass random shuffle into shards."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablemill.llm.queries import shuffled_shards
from tablemill.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.support import assert_same_rows, get_physical_plan, table


def assert_shards_balanced_and_contiguous(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected_positions = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


def test_all_permutations_are_equally_likely():
    counts = Counter(tuple(fisher_yates(3, 42, stream)) for stream in range(6_000))
    assert len(counts) == 6 and all(900 < count < 1_100 for count in counts.values())


def test_order_depends_on_seed_but_not_on_partitioning(spark):
    def collect_shuffled_ids(num_partitions, seed):
        shuffled_df = shuffle_into_shards(
            spark.range(0, 2_000, 1, num_partitions),
            3,
            ["id"],
            seed,
            bucket_bytes=4_000,
        )
        assert get_physical_plan(shuffled_df).count(") Exchange") == 1
        return [
            row.id
            for row in sorted(
                shuffled_df.collect(), key=lambda row: (row.shard, row.slot)
            )
        ]

    baseline = collect_shuffled_ids(2, 1)
    assert baseline == collect_shuffled_ids(7, 1) != collect_shuffled_ids(2, 2)
    assert abs(np.corrcoef(baseline, range(2_000))[0, 1]) < 0.1


@pytest.mark.parametrize("shards", [1, 4, 15])
def test_null_and_duplicate_keys_get_distinct_slots(spark, shards):
    rows = [(None, "a", 1), (None, None, 1), *[(1, "b", 1)] * 7, (2, "c", None)]
    shuffled_rows = shuffle_into_shards(
        table(spark, rows, "doc_id int, text string, _bucket int"), shards
    ).collect()
    assert_same_rows([row[:3] for row in shuffled_rows], rows)
    assert_shards_balanced_and_contiguous(shuffled_rows, shards)


@pytest.mark.parametrize("large", [False, True])
def test_skewed_keys_and_duplicate_rows_are_spread_across_all_shards(
    spark, request, large
):
    if large:
        request.getfixturevalue("at_scale")
    rows = [(None, f"text {i}", 1) for i in range(600)] + [(7, "copy", None)] * 600
    rows += [(doc_id, "own", 2) for doc_id in range(1_000, 1_600)]

    def collect_shuffled_rows(num_partitions):
        docs_df = table(spark, rows, "doc_id int, text string, draw int").repartition(
            num_partitions
        )
        return sorted(
            shuffle_into_shards(docs_df, 6).collect(),
            key=lambda row: (row.shard, row.slot),
        )

    baseline = collect_shuffled_rows(2)
    assert baseline == collect_shuffled_rows(5)
    assert_same_rows([row[:3] for row in baseline], rows)
    assert_shards_balanced_and_contiguous(baseline, 6)
    hot_key_counts = Counter(
        (row.doc_id, row.shard) for row in baseline if row.doc_id in (None, 7)
    )
    assert len(hot_key_counts) == 12 and all(
        65 < count < 135 for count in hot_key_counts.values()
    )


def test_part_files_sorted_by_path_are_in_slot_order(spark, tmp_path):
    write_shards(spark.range(1_000), str(tmp_path), 2, key=["id"], bucket_bytes=2_000)
    part_files = sorted(Path(tmp_path).glob("*/shard=1/*.parquet"))
    assert len(part_files) > 2
    assert [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(500))
