"""Tests for early stopping and the learning curve of gradient-boosted trees."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector

from tablemill.models.boosting import (
    BoostingSettings,
    get_best_round,
    predict,
    train_boosted,
    apply_early_stopping,
)
from tablemill.models.importance import permutation_importance
from tablemill.models.rounds import BoostRound
from tablemill.sources.scratch import materialize
from tests.support import jobs_run, pairwise_auc, table


def make_boosting_history(*validation_aucs):
    return [
        BoostRound(round_number, 0.5, auc)
        for round_number, auc in enumerate(validation_aucs, 1)
    ]


def test_only_strict_improvement_resets_patience():
    history = apply_early_stopping(
        make_boosting_history(0.6, 0.7, 0.7, 0.65, 0.9), patience=2
    )
    assert len(history) == 4 and get_best_round(history).number == 2
    assert (
        len(
            apply_early_stopping(make_boosting_history(0.6, 0.5, 0.7, 0.65), patience=2)
        )
        == 4
    )
    assert get_best_round(make_boosting_history(None, None)).number == 1


def test_training_stops_early_and_keeps_best_round(spark, tmp_path):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(1500, 4))
    labels = (
        (features[:, :3].sum(axis=1) + rng.normal(size=1500) > 1).astype(int).tolist()
    )
    rows = zip(
        labels,
        [1.0 + 2 * label for label in labels],
        ["train"] * 1000 + ["validation"] * 500,
        features.tolist(),
    )
    input_df = table(
        spark, rows, "y int, weight double, split string, features array<double>"
    )
    input_df = materialize(input_df.withColumn("features", array_to_vector("features")))

    settings = BoostingSettings(
        max_rounds=60, patience=2, depth=1, rate=0.5, feature_share=1
    )
    model, history = train_boosted(input_df, "y", settings)
    best_round = get_best_round(history)
    assert [entry.number for entry in history] == list(range(1, best_round.number + 3))
    assert 4 < len(history) < 60 and best_round.validation_auc > 0.8
    assert history[-1].train_loss < history[0].train_loss

    model.save(str(tmp_path / "trees"))
    loaded_model = GBTClassificationModel.load(str(tmp_path / "trees"))
    assert loaded_model.getNumTrees == best_round.number
    scored_rows = predict(loaded_model, input_df).collect()
    train_rows = [row for row in scored_rows if row.split == "train"]
    losses = [
        -math.log(row.probability if row.y else 1 - row.probability)
        for row in train_rows
    ]
    assert np.average(
        losses, weights=[row.weight for row in train_rows]
    ) == pytest.approx(best_round.train_loss)
    validation_pairs = [
        (row.probability, row.y) for row in scored_rows if row.split == "validation"
    ]
    assert pairwise_auc(validation_pairs) == pytest.approx(
        best_round.validation_auc, abs=1e-4
    )


def test_deep_tree_auc_is_exact_and_unused_features_have_zero_importance(spark):
    features = np.random.default_rng(1).normal(size=(1200, 3)) * [1, 0, 1]
    labels = (np.abs(features[:, 0]) + features[:, 2] / 3 > 0.8).astype(int).tolist()
    rows = zip(
        range(1200),
        labels,
        [1.0] * 1200,
        ["train", "validation"] * 600,
        features.tolist(),
    )
    input_df = table(
        spark,
        rows,
        "id int, y int, weight double, split string, features array<double>",
    )
    input_df = materialize(input_df.withColumn("features", array_to_vector("features")))
    model, history = train_boosted(
        input_df, "y", BoostingSettings(max_rounds=3, feature_share=1)
    )

    def compute_importance(df):
        return permutation_importance(
            model, df, ["strong", "constant", "weak"], "y", "id"
        ).collect()

    validation_df = input_df.filter("split = 'validation'")
    strong, constant, weak = compute_importance(validation_df)
    assert strong.rows == 600 and strong.base_auc == pytest.approx(
        get_best_round(history).validation_auc, abs=1e-4
    )
    assert strong.importance > weak.importance > constant.importance == 0
    assert compute_importance(validation_df.repartition(5)) == [strong, constant, weak]
    assert compute_importance(validation_df.filter("y = 0"))[0][2:] == (
        None,
        None,
        None,
    )


@pytest.fixture(scope="module")
def noisy_inputs(spark):
    rng = np.random.default_rng(2)
    features = np.hstack([rng.normal(size=(6000, 3)), rng.integers(0, 4, (6000, 3))])
    labels = (
        (
            features[:, 0] * features[:, 3]
            + features[:, 1] ** 2
            + rng.normal(size=6000)
            > 2
        )
        .astype(int)
        .tolist()
    )
    rows = zip(
        labels,
        [1 + 1.7 * label for label in labels],
        ["train", "validation"] * 3000,
        features.tolist(),
    )
    input_df = table(
        spark, rows, "y int, weight double, split string, features array<double>"
    )
    return materialize(input_df.withColumn("features", array_to_vector("features")))


def test_long_training_runs_fewer_jobs_than_rounds_and_unpersists_cache(
    spark, noisy_inputs
):
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with jobs_run(spark) as jobs:
        model, history = train_boosted(
            noisy_inputs, "y", BoostingSettings(max_rounds=160)
        )
    assert len(jobs) < len(history) == 160
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids
    train_rows = predict(model, noisy_inputs.filter("split = 'train'")).collect()
    losses = [
        -math.log(row.probability if row.y else 1 - row.probability)
        for row in train_rows
    ]
    assert np.average(
        losses, weights=[row.weight for row in train_rows]
    ) == pytest.approx(get_best_round(history).train_loss)


def test_training_converges_as_fast_as_mllib_and_ignores_row_order(noisy_inputs):
    model, history = train_boosted(
        noisy_inputs, "y", BoostingSettings(max_rounds=10, feature_share=1)
    )
    reordered_df = materialize(noisy_inputs.repartition(5).sortWithinPartitions("y"))
    retrained_model, _ = train_boosted(
        reordered_df, "y", BoostingSettings(max_rounds=10, feature_share=1)
    )
    assert (
        model.toDebugString.splitlines()[1:]
        == retrained_model.toDebugString.splitlines()[1:]
    )
    assert {tree.depth for tree in model.trees} == {6}

    train_df = noisy_inputs.filter("split = 'train'").coalesce(1)
    mllib_gbt = GBTClassifier(
        labelCol="y",
        weightCol="weight",
        maxDepth=6,
        stepSize=0.05,
        minWeightFractionPerNode=0.01,
    )
    rows = predict(mllib_gbt.setMaxIter(10).fit(train_df), train_df).collect()
    losses = [
        -math.log(row.probability if row.y else 1 - row.probability) for row in rows
    ]
    assert history[-1].train_loss < 1.02 * np.average(
        losses, weights=[row.weight for row in rows]
    )
