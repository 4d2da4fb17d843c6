"""Tests for leaf assignment in binned trees and single-pass histogram aggregation."""

import numpy as np
import pytest

from tablemill.models import histograms
from tablemill.models.trees import LeafFinder, Tree


@pytest.mark.parametrize("splits", [0, 1, 63, 300])
def test_leaf_finder_assigns_leaves_and_caches_one_bitmap_per_threshold(splits):
    rng = np.random.default_rng(splits)
    bins = rng.integers(8, size=(3, 1001), dtype=np.uint8)
    expected = np.zeros(1001, int)
    tree = Tree(
        1,
        splits=[
            tuple(rng.integers([new_leaf + 1, 3, 7]).tolist())
            for new_leaf in range(splits)
        ],
    )
    for new_leaf, (leaf, feature, threshold) in enumerate(tree.splits, 1):
        expected[(expected == leaf) & (bins[feature] > threshold)] = new_leaf
    finder = LeafFinder(bins)
    assert (
        finder.leaves(tree).tolist()
        == finder.leaves(tree).tolist()
        == expected.tolist()
    )
    assert set(finder.above) == {split[1:] for split in tree.splits}


def test_root_histograms_of_multiple_trees_are_computed_in_one_pass(monkeypatch):
    rng = np.random.default_rng(0)
    calls = []
    original_histograms = histograms._histograms
    block = (
        rng.integers(4, size=(3, 500), dtype=np.uint8),
        rng.choice([-1, 1], 500),
        np.full(400, 99),
        np.zeros(500),
    )
    requests = [
        (Tree(0.1), dict.fromkeys(features, 4)) for features in ([0, 1], [2, 1], [0, 2])
    ]
    expected = [
        histograms._aggregate_block(block, [], [], [request])[2][0]
        for request in requests
    ]
    monkeypatch.setattr(
        histograms,
        "_histograms",
        lambda *args: calls.append(1) or original_histograms(*args),
    )
    assert np.array_equal(
        histograms._aggregate_block(block, [], [], requests)[2], expected
    )
    assert len(calls) == 1
