"""Binned boosting data cached on the executors, and the histograms and metrics aggregated from it in each pass.

A block is a tuple of bin indices with shape ``(features, rows)``, labels encoded as -1/+1, weights and margins.
Training rows come first in each block, and only they have weights.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, posexplode, when

from tablemill.models.rounds import compute_loss_sums, compute_score_histogram
from tablemill.models.trees import LeafFinder, Tree, to_bins
from tablemill.operators.ranking import Ranking
from tablemill.operators.sampling import TRAIN

# A growing tree, and the bin count of each candidate feature for its next level.
HistogramRequest = tuple[Tree, dict[int, int]]
PartialAggregates = list[list[np.ndarray]]

_FEATURE_BINS = 32
# Rows per task. Below the minimum, overhead dominates. To stay under the maximum, more tasks than cores are used.
_LEAST_TASK_ROWS = 50_000
_MOST_TASK_ROWS = 2_000_000
# Sized so that a block and a joint histogram fit in the CPU cache.
_BLOCK_ROWS, _JOINT_CELLS = 60_000, 2**12
# Weights and residuals are quantized to integers at this scale, so sums are exact and row order can't affect a tree.
_WEIGHT_UNITS = 2**24
# Finished trees are applied to the cached margins in batches. Every few updates, a checkpoint truncates the lineage.
_TREES_PER_CACHE, _CACHES_PER_CHECKPOINT = 48, 16
# Above this many partitions, partial aggregates are merged on the executors first with treeReduce.
_MAX_COLLECTED = 32


class BinnedRows:
    """Binned, cached copy of a materialized DataFrame with a ``features`` array, ``weight`` and ``split``.

    ``edges`` holds the upper bin boundaries of each feature.
    """

    def __init__(self, df: DataFrame, label: str):
        is_training = col("split") == TRAIN
        num_rows, max_weight = df.agg(
            F.count("*"), F.max(when(is_training, col("weight")))
        ).first()
        if not max_weight:
            raise ValueError("Boosting needs training rows with a weight")
        prepared_df = df.select(
            "features",
            (2 * col(label) - 1).cast("tinyint").alias("sign"),
            (col("weight") / max_weight * _WEIGHT_UNITS).alias("weight"),
            is_training.alias("training"),
        )
        self.edges = _compute_bin_edges(prepared_df.filter("training"))
        cores = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            math.ceil(num_rows / _LEAST_TASK_ROWS),
            cores * math.ceil(num_rows / (cores * _MOST_TASK_ROWS)),
        )
        blocks_df = prepared_df.repartition(num_tasks).mapInArrow(
            partial(_pack_blocks, self.edges), "block binary"
        )
        self.cached = []
        self.pending = []
        self.generation = 0
        self._cache(blocks_df.rdd.map(lambda row: pickle.loads(row.block)))

    def add_up(
        self, finished: Sequence[Tree], requests: Sequence[HistogramRequest]
    ) -> PartialAggregates:
        """Aggregate, in one pass, loss sums and score histograms per ``finished`` tree and a histogram per request.

        ``finished`` holds only the trees completed since the previous call.
        """
        if len(self.pending) >= _TREES_PER_CACHE:
            self._cache(self.cached[-1].map(partial(_advance, self.pending)))
        blocks = self.cached[-1]
        partials = blocks.mapPartitions(
            partial(_aggregate_blocks, self.pending, finished, requests)
        )
        totals = (
            partials.treeReduce(_add)
            if blocks.getNumPartitions() > _MAX_COLLECTED
            else partials.reduce(_add)
        )
        self.pending = [*self.pending, *finished]
        while len(self.cached) > 1:
            self.cached.pop(0).unpersist()
        return totals

    def close(self) -> None:
        """Unpersist the cached blocks."""
        while self.cached:
            self.cached.pop().unpersist()

    def _cache(self, blocks: RDD) -> None:
        self.cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        self.pending, self.generation = [], self.generation + 1
        if self.generation % _CACHES_PER_CHECKPOINT == 0:
            blocks.checkpoint()


def _compute_bin_edges(rows: DataFrame) -> list[np.ndarray]:
    """Compute each feature's bin edges from exact weighted quantiles. Low-cardinality features get a bin per value."""
    exploded_df = rows.select(
        posexplode("features").alias("feature", "value"), ceil("weight").alias("weight")
    )
    counts_df = exploded_df.groupBy("feature", "value").agg(
        F.sum("weight").alias("weight"), lit(1).alias("kinds")
    )
    ranked_df = Ranking.sorted(
        counts_df, ["value"], ["feature"], weights=["weight", "kinds"]
    ).running_totals()
    width = col("weight_total") / _FEATURE_BINS
    quantiles = floor((col("weight_before") + col("weight")) / width) - floor(
        col("weight_before") / width
    )
    candidates_df = ranked_df.filter(
        (quantiles > 0) | (col("kinds_before") <= _FEATURE_BINS)
    )
    candidates = candidates_df.select(
        "feature", "value", quantiles.alias("quantiles")
    ).collect()

    def compute_feature_edges(feature: int) -> np.ndarray:
        feature_rows = [row for row in candidates if row.feature == feature]
        if len(feature_rows) <= _FEATURE_BINS:
            values = np.sort([row.value for row in feature_rows])
            return (values[:-1] + values[1:]) / 2
        # A value that spans several quantiles gets its own bin.
        lower_edges = [
            np.nextafter(row.value, -np.inf)
            for row in feature_rows
            if row.quantiles > 1
        ]
        return np.unique(
            [row.value for row in feature_rows if row.quantiles] + lower_edges
        )[:-1]

    return [
        compute_feature_edges(feature)
        for feature in sorted({row.feature for row in candidates})
    ]


def _pack_blocks(
    edges: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pack_block(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(chunks).sort_by([("training", "descending")])
        bins = to_bins(
            edges, rows["features"].flatten().to_numpy().reshape(len(rows), -1)
        )
        weights = rows["weight"].filter(rows["training"]).to_numpy()
        return pa.record_batch(
            {
                "block": [
                    pickle.dumps(
                        (bins, rows["sign"].to_numpy(), weights, np.zeros(len(rows)))
                    )
                ]
            }
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BLOCK_ROWS:
            yield pack_block(buffer)
            buffer = []
    if buffer:
        yield pack_block(buffer)


def _advance(trees: Sequence[Tree], block: tuple) -> tuple:
    bins, signs, weights, margins = block
    return bins, signs, weights, LeafFinder(bins).advance(margins, trees)


def _aggregate_blocks(
    pending: Sequence[Tree],
    finished: Sequence[Tree],
    requests: Sequence[HistogramRequest],
    blocks: Iterator[tuple],
) -> Iterator[PartialAggregates]:
    partials = (
        _aggregate_block(block, pending, finished, requests) for block in blocks
    )
    if first := next(partials, None):
        losses, counts, histograms = reduce(_add, partials, first)
        yield [
            losses,
            [count.astype(np.min_scalar_type(count.max())) for count in counts],
            histograms,
        ]


def _aggregate_block(
    block: tuple,
    pending: Sequence[Tree],
    finished: Sequence[Tree],
    requests: Sequence[HistogramRequest],
) -> PartialAggregates:
    bins, signs, weights, margins = block
    finder = LeafFinder(bins)
    num_train = len(weights)
    losses = []
    counts = []
    margins = finder.advance(margins, pending)
    for tree in finished:
        margins = finder.advance(margins, [tree])
        losses.append(
            compute_loss_sums(margins[:num_train], signs[:num_train], weights)
        )
        counts.append(
            compute_score_histogram(
                margins[num_train:], signs[num_train:], len(finished)
            )
        )

    bins = bins[:, :num_train]
    signs, weights, margins = (
        values[:num_train].astype(np.float32)
        for values in (signs, np.rint(weights), margins)
    )
    # Pack residual (real) and weight (imaginary) into a complex number so that one addition accumulates both.
    amounts = 1j * weights.astype(np.float64)

    def build_histograms(tree: Tree, sizes: dict[int, int]) -> dict[int, np.ndarray]:
        leaves = finder.leaves(tree)[:num_train]
        amounts.real = np.rint(weights * (signs - np.tanh(margins)))
        np.add(
            margins,
            tree.steps.astype(np.float32).take(leaves, mode="wrap"),
            out=margins,
        )
        return dict(
            zip(sizes, _histograms(leaves, len(tree.steps), bins, sizes, amounts))
        )

    # New trees come last and don't change the margins, so they have the same residuals and can share histograms.
    num_started = sum(tree.levels > 0 for tree, _ in requests)
    tree_sums = [build_histograms(*request) for request in requests[:num_started]]
    if new_trees := requests[num_started:]:
        features = {entry for _, sizes in new_trees for entry in sizes.items()}
        tree_sums += [
            build_histograms(
                new_trees[0][0], dict(sorted(features, key=lambda x: x[1]))
            )
        ] * len(new_trees)
    histograms = [
        np.hstack([sums[feature] for feature in sizes])
        for sums, (_, sizes) in zip(tree_sums, requests)
    ]
    return [losses, counts, histograms]


def _histograms(
    leaves: np.ndarray,
    leaf_count: int,
    bins: np.ndarray,
    sizes: dict[int, int],
    amounts: np.ndarray,
) -> list[np.ndarray]:
    """Sum ``amounts`` by leaf and bin for each feature. Features with few bins share a single scan of the rows."""
    histograms, remaining = [], list(sizes)
    while remaining:
        shape = [leaf_count]
        flat_indices = leaves.astype(
            np.min_scalar_type(max(leaf_count * _FEATURE_BINS, _JOINT_CELLS))
        )
        while remaining and (
            len(shape) == 1 or math.prod(shape) * sizes[remaining[0]] <= _JOINT_CELLS
        ):
            shape.append(sizes[remaining[0]])
            flat_indices *= shape[-1]
            flat_indices += bins[remaining.pop(0)]
        joint = np.zeros(math.prod(shape), np.complex128)
        np.add.at(joint, flat_indices.astype(np.intp), amounts)
        for size in shape[1:-1]:
            joint = joint.reshape(leaf_count, size, -1)
            histograms.append(joint.sum(axis=2))
            joint = joint.sum(axis=1)
        histograms.append(joint.reshape(leaf_count, -1))
    return histograms


def _add(one: PartialAggregates, other: PartialAggregates) -> PartialAggregates:
    def add_with_upcast(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.add(left, right, dtype=np.result_type(left, np.int64))

    return [
        list(map(add_with_upcast, left_arrays, right_arrays))
        for left_arrays, right_arrays in zip(one, other)
    ]
