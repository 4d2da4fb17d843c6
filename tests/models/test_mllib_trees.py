"""Tests for scoring with MLlib gradient-boosted trees."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel

from tablemill.models.boosting import predict
from tablemill.models.mllib_trees import load_trees
from tablemill.sources.scratch import materialize
from tests.support import get_physical_plan, table


@pytest.fixture(scope="module")
def inputs(spark):
    rng = np.random.default_rng(3)
    features = np.column_stack(
        [rng.normal(size=600) * 1e-9, rng.integers(0, 4, 600), np.ones(600)]
    )
    labels = (
        (features[:, 0] * 1e9 + features[:, 1] % 2 + rng.normal(size=600) > 1)
        .astype(int)
        .tolist()
    )
    df = table(
        spark,
        zip(range(600), labels, features.tolist()),
        "id int, label int, features array<double>",
        1,
    )
    return materialize(df.withColumn("features", array_to_vector("features")))


@pytest.fixture(scope="module")
def model(inputs):
    return GBTClassifier(maxIter=3, maxDepth=3).fit(inputs)


def assert_scores_match_mllib(model, inputs):
    expected = {row.id: row.probability[1] for row in model.transform(inputs).collect()}
    scored_df = predict(model, inputs)
    assert scored_df.columns == ["id", "label", "probability", "prediction"]
    assert {row.id: row.probability for row in scored_df.collect()} == pytest.approx(
        expected, abs=1e-12
    )


def test_batch_scoring_matches_mllib_and_evaluates_udf_once_when_filtered(
    model, inputs
):
    assert_scores_match_mllib(model, inputs)
    assert (
        get_physical_plan(predict(model, inputs).dropna(subset="probability")).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_scoring_supports_categorical_splits(inputs):
    indexed_df = (
        VectorIndexer(inputCol="features", outputCol="indexed")
        .fit(inputs)
        .transform(inputs)
    )
    categorical_df = indexed_df.drop("features").withColumnRenamed(
        "indexed", "features"
    )
    model = GBTClassifier(maxIter=2, maxDepth=3).fit(categorical_df)
    assert " in {" in model.toDebugString
    assert_scores_match_mllib(model, categorical_df)


def test_load_trees_creates_tree_wrappers_lazily(
    spark, model, inputs, tmp_path, monkeypatch
):
    model.save(str(tmp_path / "trees"))
    with monkeypatch.context() as patch:
        patch.setattr(
            DecisionTreeRegressionModel,
            "__init__",
            lambda *_: pytest.fail("A tree was wrapped"),
        )
        loaded_model = load_trees(spark, str(tmp_path / "trees"))
    assert [tree.depth for tree in loaded_model.trees] == [
        tree.depth for tree in model.trees
    ]
    assert_scores_match_mllib(loaded_model, inputs)


def test_parsed_trees_are_cached_across_predict_calls(model, inputs, monkeypatch):
    expected = predict(model, inputs).collect()
    monkeypatch.setattr(
        GBTClassificationModel,
        "toDebugString",
        property(lambda _: pytest.fail("Read again")),
    )
    assert predict(model, inputs).collect() == expected
