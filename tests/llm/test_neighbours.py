"""Tests for inverted-list search and the adaptive dimension scan, compared with brute force."""

import numpy as np
import pytest

from tablemill.llm.dimension_scan import DimensionScan
from tablemill.llm.neighbours import (
    SearchSettings,
    build_index,
    calibrate_probes,
    measure_recall,
    search,
    select_valid_vectors,
)
from tablemill.llm.queries import nearest_embeddings
from tests.support import assert_same_rows, table

SCHEMA = "vec_id bigint, embedding array<double>"


def test_dimension_scan_prunes_distant_candidates_early_and_keeps_neighbours():
    vectors = np.random.default_rng(1).standard_normal((1_000, 128))
    vectors[:50] = vectors[0] + 0.5 * vectors[50:100]
    scan = DimensionScan.of(128, 32, 1e-3, seed=1)
    prepared = scan.prepare(np.arange(1_000), vectors)
    min_score = (vectors[1:50] @ vectors[0]).min(keepdims=True)
    first_block_scan = DimensionScan(scan.rotation, scan.ends, scan.shares[:1])
    assert len(first_block_scan.survivors(prepared[[0]], prepared, min_score)[1]) < 100
    assert scan.survivors(prepared[[0]], prepared, min_score)[1].tolist() == list(
        range(1, 50)
    )


@pytest.mark.usefixtures("at_scale")
def test_clustered_vectors_reach_target_recall_with_few_probes(spark):
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((30, 32))[
        rng.integers(0, 30, 2_500)
    ] + 0.3 * rng.standard_normal((2_500, 32))
    vectors_df = select_valid_vectors(table(spark, enumerate(matrix.tolist()), SCHEMA))
    index = build_index(vectors_df, SearchSettings(task_values=32 * 100))
    queries_df = vectors_df.filter("id % 4 = 0")
    probes = calibrate_probes(index, queries_df, 10)
    assert probes <= 10 and len(index.sizes) == 50
    assert (
        measure_recall(index, queries_df, search(index, queries_df, 10, probes), 10)
        >= 0.95
    )


def test_search_handles_few_candidates_duplicates_ties_and_mixed_dimensions(spark):
    rows = [(1, [1.0, 2.0])] * 2 + [
        (5, [-3.0]),
        (4, [0.0, 1.0, 9.0]),
        (3, [2.0, 0.0]),
        (None, [1.0]),
        (6, None),
    ]
    vectors_df = select_valid_vectors(table(spark, rows, SCHEMA))
    result_df = search(
        build_index(vectors_df), vectors_df.filter("id = 1"), 20, probes=1
    )
    assert_same_rows(
        result_df.collect(), [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 5, -3.0)]
    )
