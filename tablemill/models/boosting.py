"""Gradient-boosted trees with early stopping on validation AUC, truncated to the best round.

Tasks aggregate the residuals of all training rows by leaf and feature bin, and splits are chosen from those histograms.
One job per level per tree would be dominated by scheduling overhead, so each pass adds a level to many trees. Each tree
is fitted to the residuals of all earlier trees, including the partially grown ones. The result is an MLlib model.
"""

import math
import random
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tablemill.functions.draws import DEFAULT_SEED
from tablemill.models.histograms import BinnedRows
from tablemill.models.mllib_trees import from_mllib, to_mllib
from tablemill.models.rounds import BoostRound
from tablemill.models.trees import LeafFinder, Tree, to_bins

# Trees started in the same pass don't see each other's newest level, so their combined learning rate is capped to avoid
# overshooting. Early trees change the residuals most, so the number started per pass ramps up by one every few trees.
_RATE_PER_PASS = 0.4
_MOST_STARTS = 8
_TREES_PER_START = 16


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Training stops after ``patience`` rounds without improvement, or at ``max_rounds``.

    Leaf values are not regularized. Overfitting is instead limited by a minimum weight fraction per leaf and by random
    feature subsampling at each level.
    """

    max_rounds: int = 3000
    patience: int = 200
    depth: int = 6
    rate: float = 0.05
    min_leaf_share: float = 0.01
    feature_share: float = 0.5
    seed: int = DEFAULT_SEED


def train_boosted(
    df: DataFrame, label: str, settings: BoostingSettings
) -> tuple[GBTClassificationModel, list[BoostRound]]:
    """Train on a materialized DataFrame and return the best model and the per-round metrics.

    ``df`` must have ``features``, ``weight`` and ``split`` columns. Training is deterministic for the same data and
    settings, regardless of row order or partitioning.
    """
    trees, history = [], []
    with closing(
        BinnedRows(df.withColumn("features", vector_to_array("features")), label)
    ) as dataset:
        for finished, rounds in _grow_trees(dataset, settings):
            trees, history = trees + finished, apply_early_stopping(
                history + rounds, settings.patience
            )
            if len(history) - get_best_round(history).number == settings.patience:
                break
    return (
        to_mllib(
            df.sparkSession, trees[: get_best_round(history).number], dataset.edges
        ),
        history,
    )


def get_best_round(history: Sequence[BoostRound]) -> BoostRound:
    """Return the earliest round with the highest validation AUC."""
    return max(history, key=lambda entry: entry.validation_auc or 0)


def apply_early_stopping(
    history: Sequence[BoostRound], patience: int
) -> list[BoostRound]:
    """Truncate the history once validation AUC has not improved for ``patience`` rounds."""
    best = history[0]
    for entry in history:
        best = get_best_round([best, entry])
        if entry.number - best.number == patience:
            return list(history[: entry.number])
    return list(history)


def predict(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """Replace ``features`` with the positive-class ``probability`` and a ``prediction`` (1 if above 0.5, else 0).

    Scoring is vectorized over batches of rows, one tree at a time, which is much faster than MLlib's row-by-row
    traversal. Models with categorical splits fall back to MLlib.
    """
    if binned_model := from_mllib(model):
        scored_df = df.withColumn("probability", _predict_probability(*binned_model))
    else:
        transformed_df = model.transform(df)
        scored_df = transformed_df.select(
            *df.columns, vector_to_array(col("probability"))[1].alias("probability")
        )
    return scored_df.drop("features").withColumn(
        "prediction", (col("probability") > 0.5).cast("int")
    )


def _predict_probability(trees: Sequence[Tree], edges: Sequence[np.ndarray]) -> Column:
    def score_batch(features: pa.Array) -> pa.Array:
        bins = to_bins(
            edges, features.flatten().to_numpy().reshape(len(features), len(edges))
        )
        margins = LeafFinder(bins).advance(np.zeros(len(features)), trees)
        return pa.array(1 - 1 / (1 + np.exp(2 * margins)))

    # The UDF is deterministic. The flag only stops Spark from re-evaluating it for each filter that uses the result.
    return arrow_udf(score_batch, "double").asNondeterministic()(
        vector_to_array("features")
    )


def _grow_trees(
    dataset: BinnedRows, settings: BoostingSettings
) -> Iterator[tuple[list[Tree], list[BoostRound]]]:
    """Yield batches of finished trees and their per-round metrics, up to ``max_rounds``."""
    rng = random.Random(settings.seed)
    bin_counts = [len(edges) + 1 for edges in dataset.edges]
    max_new_trees = min(max(int(_RATE_PER_PASS / settings.rate), 1), _MOST_STARTS)

    def sample_features() -> dict[int, int]:
        sampled = rng.sample(
            range(len(bin_counts)), math.ceil(settings.feature_share * len(bin_counts))
        )
        return {
            feature: bin_counts[feature]
            for feature in sorted(sampled, key=bin_counts.__getitem__)
        }

    growing, finished, num_started, num_evaluated = [], [], 0, 0
    while num_evaluated < settings.max_rounds:
        for _ in range(
            min(
                1 + num_started // _TREES_PER_START,
                max_new_trees,
                settings.max_rounds - num_started,
            )
        ):
            # As in MLlib, the first tree has weight 1, and later trees fit a gradient of twice the residual.
            growing.append(Tree(2 * settings.rate if num_started else 1))
            num_started += 1
        requests = [(tree, sample_features()) for tree in growing]
        losses, counts, histograms = dataset.add_up(finished, requests)
        if finished:
            yield finished, [
                BoostRound.of(i, *sums)
                for i, sums in enumerate(zip(losses, counts), num_evaluated + 1)
            ]
        num_evaluated += len(finished)
        for (tree, sampled_bin_counts), histogram in zip(requests, histograms):
            tree.deepen(
                histogram,
                sampled_bin_counts,
                settings.min_leaf_share if settings.depth else 1,
            )
        finished = [tree for tree in growing if tree.levels >= settings.depth]
        growing = growing[len(finished) :]
