"""Tests for near-duplicate detection (LSH forest with exact search in dense regions) and connected components."""

import random

import pytest
from tablemill.llm.components import connected_components
from tablemill.llm.near_duplicates import drop_near_duplicates
from tablemill.llm.queries import near_duplicate_components
from tests.llm import brute_force
from tests.support import assert_same_rows, table


def test_drops_near_duplicates_at_threshold_and_keeps_edge_case_rows(spark):
    words = [f"w{i}" for i in range(104)]
    expected = [
        (1, " ".join(words), 0),
        (3, " ".join(words[21:]), 0),
        (4, None, 0),
        (5, "", None),
        (6, "", 0),
    ]
    expected += [(None, " ".join(words), 0), (7, "twice", 0), (7, "twice", 0)]
    duplicates = [(2, " ".join(words[:84]).upper(), 0), (8, "Twice", 0)]
    docs_df = table(spark, expected + duplicates, "doc_id int, text string, _id int")
    assert_same_rows(drop_near_duplicates(docs_df).collect(), expected)


@pytest.mark.parametrize("task_bytes", [2_000, 10**6])
def test_path_and_star_components_are_labelled_with_min_id(spark, task_bytes):
    rng = random.Random(8)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(999, n) for n in range(500, 900)]
        + [(-4, -4), (1, 0), (0, 1)]
    )
    edges += [
        (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200)) for _ in range(100)
    ]
    result_df = connected_components(
        table(spark, edges, "a bigint, b bigint"), task_bytes
    ).rows
    assert_same_rows(
        result_df.collect(),
        brute_force.components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )
