"""Tests for stratified splits and folds, class weights and batch assignment."""

from collections import Counter

import pytest

from tablemill.operators import sampling
from tests.support import assert_same_rows, table

CLASS_SIZES = {0: 1003, 1: 48, 2: 3, 3: 2, 4: 1, None: 10}
ROWS = list(
    enumerate(label for label, size in CLASS_SIZES.items() for _ in range(size))
)
SCHEMA = "id int, label int"


def test_stratified_split_is_exact_random_and_reproducible(spark, at_scale):
    split_rows = sampling.stratified_split(
        table(spark, ROWS, SCHEMA), "label", "id", 0.2
    ).collect()
    validation_rows = [row for row in split_rows if row.split == "validation"]
    assert_same_rows([row[:2] for row in split_rows], ROWS)
    assert Counter(row.label for row in validation_rows) == {
        0: 201,
        1: 10,
        2: 1,
        None: 2,
    }
    assert sum(row.id < 500 for row in validation_rows) == pytest.approx(100, abs=25)
    reordered_df = table(spark, ROWS[::-1], SCHEMA, partitions=8)
    assert_same_rows(
        sampling.stratified_split(reordered_df, "label", "id", 0.2).collect(),
        split_rows,
    )


@pytest.mark.parametrize("folds", [2, 5])
def test_folds_are_balanced_and_contiguous_in_key_order(spark, at_scale, folds):
    expected = []
    for label, size in CLASS_SIZES.items():
        keys = [key for key, row_label in ROWS if row_label == label]
        expected += [
            (key, label, rank * folds // size + 1) for rank, key in enumerate(keys)
        ]
    assert_same_rows(
        sampling.stratified_folds(
            table(spark, ROWS, SCHEMA), "label", "id", folds
        ).collect(),
        expected,
    )


def test_class_weights_are_computed_per_group(spark):
    rows = [(1, 0, 1), (2, 0, 1), (3, 0, 1), (4, 1, 1), (5, 1, 1), (6, 1, 2), (7, 0, 3)]
    weighted_df = sampling.with_class_weights(
        table(spark, rows, "id int, label int, fold int"), "label", "id", "fold"
    )
    assert [row.weight for row in weighted_df.orderBy("id").collect()] == [
        1,
        1,
        1,
        1.5,
        1.5,
        0,
        1,
    ]


def test_ordered_batches_keep_final_partial_batch(spark, at_scale):
    batches = sampling.assign_ordered_batches(spark.range(0, 70, 2), "id")
    assert_same_rows(
        batches.collect(), [(2 * rank, *divmod(rank, 16)) for rank in range(35)]
    )


def test_shuffled_batches_use_different_permutation_per_epoch(spark, at_scale):
    batches = (
        sampling.assign_shuffled_batches(spark.range(35), "id", epochs=3)
        .orderBy("id")
        .collect()
    )
    permutations = [
        tuple(16 * row.batch + row.slot for row in batches if row.epoch == epoch)
        for epoch in (1, 2, 3)
    ]
    assert all(sorted(permutation) == list(range(35)) for permutation in permutations)
    assert len(set(permutations)) == 3
