"""Conversion of boosted trees to and from MLlib models."""

import json
import re
import uuid
from collections.abc import Sequence
from functools import lru_cache, partial

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from tablemill.models.trees import Tree
from tablemill.parallel import run_together
from tablemill.session import create_local_dataframe
from tablemill.sources.scratch import new_scratch_path

_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""
_DEBUG_STRING_PATTERN = re.compile(
    r"Tree \d+ \(weight (\S+)\)|If \(feature (\d+) <= (\S+)\)|Predict: (\S+)"
)


class _LazyModel(GBTClassificationModel):
    """GBT model that exposes ``trees`` as a plain property.

    PySpark's param discovery evaluates every attribute that is not a plain property, which would wrap every tree.
    """

    trees = property(GBTClassificationModel.trees.func)


def load_trees(spark: SparkSession, path: str) -> GBTClassificationModel:
    """Load a model like ``GBTClassificationModel.load``, but without making JVM calls for each tree."""
    model = _LazyModel(
        spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel.load(path)
    )
    model._transfer_params_from_java()
    return model


def to_mllib(
    spark: SparkSession, trees: Sequence[Tree], edges: Sequence[np.ndarray]
) -> GBTClassificationModel:
    """Convert trees to an MLlib model over the raw features.

    MLlib only accepts prebuilt trees in its persistence format, so they are written to a scratch path and loaded back.
    """
    model_dir = new_scratch_path(spark, "trees")
    uid = f"boosted_{uuid.uuid4().hex[:12]}"

    def build_metadata(class_name: str, **extra: int) -> str:
        base = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": uid,
        }
        return json.dumps(
            {
                **base,
                "paramMap": {"impurity": "variance"},
                "defaultParamMap": {},
                **extra,
            }
        )

    metadata = build_metadata(
        "classification.GBTClassificationModel",
        numFeatures=len(edges),
        numTrees=len(trees),
    )
    trees_metadata = [
        (i, build_metadata("regression.DecisionTreeRegressionModel"), 1.0)
        for i in range(len(trees))
    ]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _to_mllib_nodes(tree, edges)
    ]

    def write(
        name: str, rows: list[tuple], schema: str, file_format: str = "parquet"
    ) -> None:
        create_local_dataframe(spark, rows, schema).coalesce(1).write.save(
            f"{model_dir}/{name}", file_format
        )

    run_together(
        spark,
        partial(write, "metadata", [(metadata,)], "value string", "text"),
        partial(
            write,
            "treesMetadata",
            trees_metadata,
            "treeID int, metadata string, weights double",
        ),
        partial(write, "data", nodes, _NODES_SCHEMA),
    )
    return load_trees(spark, model_dir)


@lru_cache(maxsize=1)
def from_mllib(
    model: GBTClassificationModel,
) -> tuple[list[Tree], list[np.ndarray]] | None:
    """Extract the trees and bin edges from an MLlib model, or return None if it has categorical splits.

    Nodes are only exposed to Python through ``toDebugString``, which lists them depth-first at full precision.
    The latest result is cached because a streaming query scores every micro-batch with the same model.
    """
    parsed_trees = []
    thresholds = [set() for _ in range(model.numFeatures)]
    for weight, feature, threshold, leaf_value in _DEBUG_STRING_PATTERN.findall(
        model.toDebugString
    ):
        if weight:
            splits, leaf_values, stack = [], {}, [0]
            parsed_trees.append((float(weight), splits, leaf_values))
        elif not stack:
            return None
        elif leaf_value:
            leaf_values[stack.pop()] = float(leaf_value)
        else:
            splits.append((stack[-1], int(feature), float(threshold)))
            thresholds[int(feature)].add(float(threshold))
            stack.insert(-1, len(splits))
    if (
        sum(len(splits) + len(leaf_values) for _, splits, leaf_values in parsed_trees)
        != model.totalNumNodes
    ):
        return None

    bin_lookups = [
        {threshold: i for i, threshold in enumerate(sorted(values))}
        for values in thresholds
    ]

    def build_tree(
        weight: float, splits: list[tuple], values: dict[int, float]
    ) -> Tree:
        binned = [
            (leaf, feature, bin_lookups[feature][threshold])
            for leaf, feature, threshold in splits
        ]
        return Tree(
            weight,
            splits=binned,
            steps=weight * np.array([values[leaf] for leaf in range(len(values))]),
        )

    return [build_tree(*parsed) for parsed in parsed_trees], [
        np.array(list(lookup)) for lookup in bin_lookups
    ]


def _to_mllib_nodes(tree: Tree, edges: Sequence[np.ndarray]) -> list[dict]:
    def make_node(
        node_id: int,
        value=0.0,
        weight=0.0,
        gain=-1.0,
        children=(-1, -1),
        feature=-1,
        threshold=(),
    ) -> dict:
        split = {
            "featureIndex": feature,
            "leftCategoriesOrThreshold": list(threshold),
            "numCategories": -1,
        }
        node_stats = {
            "prediction": value,
            "impurity": 0.0,
            "impurityStats": [weight, 0.0, 0.0],
            "rawCount": 0,
        }
        child_ids = {"leftChild": children[0], "rightChild": children[1]}
        return {"id": node_id, **node_stats, "gain": gain, **child_ids, "split": split}

    split_nodes, leaf_ids = [], [0]
    for i, ((leaf, feature, bin_idx), stats) in enumerate(
        zip(tree.splits, tree.merits), 1
    ):
        split_nodes.append(
            make_node(
                leaf_ids[leaf],
                0.0,
                *stats,
                (2 * i - 1, 2 * i),
                feature,
                [edges[feature][bin_idx]],
            )
        )
        leaf_ids[leaf] = 2 * i - 1
        leaf_ids.append(2 * i)
    return split_nodes + list(map(make_node, leaf_ids, tree.steps.tolist()))
