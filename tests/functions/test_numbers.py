"""Tests for rounding, random number generation, class scores and game moves."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tablemill.functions.draws import random_between
from tablemill.functions.missing import finite_or_null, nan_to_null
from tablemill.functions.moves import round_outcome
from tablemill.functions.numbers import round_half_even, rounded_ratio
from tablemill.functions.scores import argmax_class, cross_entropy
from tests.support import evaluate_expression


def test_round_half_even_rounds_ties_to_even(spark):
    assert evaluate_expression(
        spark, round_half_even("x"), [0.125, 0.375, 1.015, None], "double"
    ) == [0.12, 0.38, 1.01, None]


def test_rounded_ratio_rounds_exact_ties_to_even(spark):
    assert evaluate_expression(
        spark, rounded_ratio("x", lit(200)), [109, 115, 29], "bigint"
    ) == [0.54, 0.58, 0.14]
    assert evaluate_expression(spark, rounded_ratio("x", "x"), [0], "bigint") == [None]


def test_non_finite_floats_become_null(spark):
    values = [1.0, math.nan, -math.inf, None]
    assert evaluate_expression(spark, nan_to_null("x"), values, "double") == [
        1.0,
        None,
        -math.inf,
        None,
    ]
    assert evaluate_expression(spark, finite_or_null("x"), values, "double") == [
        1.0,
        None,
        None,
        None,
    ]


def test_random_between_is_uniform_and_independent_across_salts_and_seeds(spark):
    random_columns = [
        random_between(-1, 3, salt, seed, "id")
        for salt, seed in (("a", 1), ("b", 1), ("a", 2))
    ]
    values = np.array(spark.range(20_000).select(random_columns).collect()).T
    assert values.min() >= -1 and values.max() < 3
    assert np.histogram(values[0], 8, (-1, 3))[0] == pytest.approx(2500, rel=0.08)
    assert np.corrcoef(values) == pytest.approx(np.eye(3), abs=0.03)


def test_argmax_class_breaks_ties_by_lowest_index(spark):
    assert evaluate_expression(
        spark,
        argmax_class("x"),
        [[0.0, 2.0, 2.0], [0.0, 0.0, 0.0], None],
        "array<double>",
    ) == [1, 0, None]


def test_cross_entropy_is_stable_for_large_logits_and_propagates_nan(spark):
    losses = evaluate_expression(
        spark,
        cross_entropy("x", lit(0)),
        [[0.0, 0.0], [1e4, 2e4], [0.0, math.nan]],
        "array<double>",
    )
    assert losses == pytest.approx([math.log(2), 1e4, math.nan], nan_ok=True)


def test_round_outcome_scores_all_move_pairs(spark):
    pairs = list(product([0, 1, 2, 3, -1, None, -(2**31)], repeat=2))
    winning_pairs = {(0, 2), (1, 0), (2, 1)}
    outcomes = evaluate_expression(
        spark, round_outcome(col("x")[0], col("x")[1]), map(list, pairs), "array<int>"
    )
    assert outcomes == [
        (pair in winning_pairs) - (pair[::-1] in winning_pairs) for pair in pairs
    ]
