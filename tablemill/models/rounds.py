"""Per-round evaluation metrics for boosted trees."""

from typing import NamedTuple, Self

import numpy as np

# Total number of validation probability bins, shared by all rounds in a pass, so task results don't grow with the row
# count. Early rounds finish one per pass and get the finest bins, which they need because many rows share each score.
_SCORE_BINS = 2**17


class BoostRound(NamedTuple):
    """Ensemble metrics after one boosting round. The AUC is None if the validation set is missing a class."""

    number: int
    train_loss: float
    validation_auc: float | None

    @classmethod
    def of(
        cls, number: int, loss_and_weight: np.ndarray, score_histogram: np.ndarray
    ) -> Self:
        """Build the metrics from ``compute_loss_sums`` and ``compute_score_histogram`` results summed over all rows."""
        negatives, positives = score_histogram.astype(np.float64)
        pairs = negatives.sum() * positives.sum()
        u_stat = (positives * (negatives.cumsum() - negatives / 2)).sum()
        return cls(
            number,
            float(np.divide(*loss_and_weight)),
            float(u_stat / pairs) if pairs else None,
        )


def compute_loss_sums(
    margins: np.ndarray, signs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the total weighted log loss and total weight. ``signs`` are -1/+1 labels; a margin is half the log odds."""
    error_logits = -2 * margins * signs
    losses = np.maximum(error_logits, 0) + np.log(1 + np.exp(-np.abs(error_logits)))
    return np.array([(weights * losses).sum(), weights.sum()])


def compute_score_histogram(
    margins: np.ndarray, signs: np.ndarray, num_rounds: int
) -> np.ndarray:
    """Count the negative and positive rows per probability bin, for one of the ``num_rounds`` rounds in a pass."""
    num_bins = _SCORE_BINS // num_rounds
    bins = ((np.tanh(margins) + 1) / 2 * (num_bins - 1)).astype(np.intp)
    return np.bincount(bins + num_bins * (signs > 0), minlength=2 * num_bins).reshape(
        2, -1
    )
