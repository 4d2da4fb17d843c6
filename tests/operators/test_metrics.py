"""Tests for model metrics, checked against their mathematical definitions."""

import math

import numpy as np
import pytest

from tablemill.operators import metrics
from tests.support import assert_same_rows, pairwise_auc, table

rng = np.random.default_rng(0)
LABELS = rng.integers(0, 2, 4000)
SCORES = rng.normal(LABELS, 1.5)


def test_exact_auc_counts_ties_as_half(spark, at_scale):
    pairs = list(zip(SCORES.round(1).tolist(), LABELS.tolist()))
    df = table(
        spark,
        [*pairs, (None, 1), (math.nan, 0), (1.0, None)],
        "score double, label int",
    )
    expected = (int(LABELS.sum()), int((1 - LABELS).sum()), pairwise_auc(pairs))
    assert_same_rows(metrics.roc_auc(df, "score", "label").collect(), [expected])


@pytest.mark.parametrize(
    ("rows", "expected"), [([(0.5, 1)], (1, 0, None)), ([], (0, 0, None))]
)
def test_auc_is_null_without_both_classes(spark, rows, expected):
    scored_df = table(spark, rows, "score double, label int")
    assert tuple(metrics.roc_auc(scored_df, "score", "label").first()) == expected
    assert tuple(
        metrics.approximate_roc_auc(scored_df, ["score"], "label").first()
    ) == ("score", *expected)


def test_approximate_auc_is_accurate_for_skewed_tied_and_narrow_range_scores(spark):
    scores = {
        "signed": SCORES,
        "skewed": np.exp(40 * SCORES),
        "tied": np.where(SCORES > 2, np.inf, np.maximum(SCORES, 1)),
        "crowded": 1e9 - SCORES / 1000,
        "huge": 2**62 + (10 * SCORES).astype(np.int64),
    }
    schema = "label int, signed double, skewed double, tied double, crowded double, huge bigint"
    df = table(
        spark,
        zip(LABELS.tolist(), *[values.tolist() for values in scores.values()]),
        schema,
    )
    estimates = {
        row.feature: row.auc
        for row in metrics.approximate_roc_auc(df, list(scores), "label").collect()
    }
    exact = {name: pairwise_auc(zip(values, LABELS)) for name, values in scores.items()}
    assert estimates == pytest.approx(exact, abs=0.001)


def test_classification_metrics_exclude_null_and_nan_scores(spark):
    rows = [([2.0, 0.0], 0), ([1.0, 1.0], 1), ([math.nan, 0.0], 0), (None, 1)]
    expected_loss = (math.log(1 + math.exp(-2)) + math.log(2)) / 2
    result = metrics.classification_metrics(
        table(spark, rows, "scores array<double>, label int")
    )
    assert_same_rows(result.collect(), [(2, 2, 1, 0.5, expected_loss)])


def test_epoch_metrics_weight_partial_and_full_batches_equally(spark):
    rows = [(0, 1.0, True, 1)] * 16 + [(1, 3.0, False, 0)]
    df = table(spark, rows, "batch int, loss double, correct boolean, label int")
    assert tuple(metrics.epoch_metrics(df, []).first()) == (17, 2.0, 0.5)
    assert tuple(metrics.epoch_metrics(df.filter("correct"), []).first()) == (
        16,
        1.0,
        1.0,
    )
    assert metrics.accuracy(df.selectExpr("label", "1 AS prediction")) == 16 / 17
