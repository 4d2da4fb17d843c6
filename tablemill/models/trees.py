"""Regression trees over binned features, grown level by level."""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np


@dataclass
class Tree:
    """A regression tree whose leaf values (``steps``) are added to the margin, which is half the log odds.

    Each split is a ``(leaf, feature, bin)`` tuple. The nth split moves the leaf's rows above that bin to new leaf n.
    ``merits`` holds, for each split, the total weight of the leaf being split and the gain (variance reduction).
    """

    scale: float
    levels: int = 0
    splits: list[tuple[int, int, int]] = field(default_factory=list)
    merits: list[tuple[float, float]] = field(default_factory=list)
    steps: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def deepen(
        self, histogram: np.ndarray, bin_counts: dict[int, int], min_leaf_share: float
    ) -> None:
        """Apply each leaf's highest-gain split, then set all leaf values to ``scale`` times the leaf's mean residual.

        ``histogram`` has one row per leaf, with the bins of the features in ``bin_counts`` concatenated as columns.
        The real part is the weighted residual sum and the imaginary part is the weight sum.
        """
        features = list(bin_counts)
        counts = list(bin_counts.values())
        feature_idx = np.repeat(np.arange(len(counts)), counts)
        offsets = np.cumsum([0, *counts])
        parent = histogram[:, : counts[0]].sum(axis=1, keepdims=True)
        left = histogram.cumsum(axis=1) - feature_idx * parent
        right = parent - left
        valid = np.minimum(left.imag, right.imag) >= max(
            min_leaf_share * parent.imag.sum(), 1
        )
        gains = (
            valid
            * (_weighted_mean(left) - _weighted_mean(right)) ** 2
            * left.imag
            * right.imag
            / parent.imag**2
        )
        leaf_totals = list(parent[:, 0])
        for leaf, best in enumerate(gains.argmax(axis=1)):
            if gains[leaf, best] > 0:
                self.splits.append(
                    (
                        leaf,
                        features[feature_idx[best]],
                        int(best - offsets[feature_idx[best]]),
                    )
                )
                self.merits.append(
                    (float(leaf_totals[leaf].imag), float(gains[leaf, best]))
                )
                leaf_totals[leaf] = left[leaf, best]
                leaf_totals.append(right[leaf, best])
        self.steps, self.levels = (
            self.scale * _weighted_mean(np.array(leaf_totals)),
            self.levels + 1,
        )


class LeafFinder:
    """Evaluates many trees on the same rows. ``bins`` has shape ``(features, rows)``.

    Leaf membership and split conditions are bitmaps. Each split condition is computed once and cached for all trees.
    """

    def __init__(self, bins: np.ndarray):
        self.bins, self.above = bins, {}

    def leaves(self, tree: Tree) -> np.ndarray:
        """Return the leaf index of each row."""
        num_rows = self.bins.shape[1]
        num_splits = len(tree.splits)
        bitmaps = np.empty((num_splits + 1, (num_rows + 7) // 8), np.uint8)
        bitmaps[0] = 0xFF
        leaf_masks = list(bitmaps)
        for new_leaf_mask, (leaf, feature, bin_idx) in zip(leaf_masks[1:], tree.splits):
            if (split_mask := self.above.get((feature, bin_idx))) is None:
                split_mask = self.above[feature, bin_idx] = np.packbits(
                    self.bins[feature] > bin_idx
                )
            leaf_masks[leaf] ^= np.bitwise_and(
                leaf_masks[leaf], split_mask, new_leaf_mask
            )
        leaves = np.zeros(num_rows, np.min_scalar_type(num_splits))
        leaf_ids = np.arange(num_splits + 1)
        for bit in reversed(range(num_splits.bit_length())):
            leaves += leaves
            leaves += np.unpackbits(
                np.bitwise_or.reduce(bitmaps[leaf_ids & 2**bit > 0]), count=num_rows
            )
        return leaves

    def advance(self, margins: np.ndarray, trees: Sequence[Tree]) -> np.ndarray:
        """Return a copy of ``margins`` with the predictions of ``trees`` added."""
        margins = margins.copy()
        for tree in trees:
            margins += tree.steps.take(self.leaves(tree), mode="wrap")
        return margins


def to_bins(edges: Sequence[np.ndarray], values: np.ndarray) -> np.ndarray:
    """Map ``(rows, features)`` values to ``(features, rows)`` bin indices, the number of edges below each value."""
    return np.array(
        list(map(np.searchsorted, edges, values.T)),
        np.min_scalar_type(max(map(len, edges))),
    )


def _weighted_mean(sums: np.ndarray) -> np.ndarray:
    return sums.real / np.maximum(sums.imag, 1)
