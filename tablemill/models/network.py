"""A small image classifier. In ``training``, each task trains a replica of it on its own shard."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from tablemill.functions.pixels import Shape, normalize

# Standard AdamW hyperparameters: beta1, beta2, epsilon and weight decay.
_FIRST_MEMORY = 0.9
_SECOND_MEMORY = 0.999
_EPSILON = 1e-8
_DECAY = 0.01


@dataclass(frozen=True)
class Network:
    """An MLP with one hidden ReLU layer. Weights are stored as a flat vector so that replicas are easy to average.

    Inputs are the normalized channels, combined, 2x2 average-pooled and standardized per image, so the network sees a
    shape's outline regardless of color and brightness. ``epochs`` is the number of epochs it has been trained for.
    """

    means: np.ndarray
    deviations: np.ndarray
    layers: np.ndarray
    weights: np.ndarray
    epochs: int = 0

    @classmethod
    def untrained(
        cls,
        shape: Shape,
        classes: int,
        hidden: int,
        means: Sequence[float],
        deviations: Sequence[float],
        seed: int,
    ) -> Self:
        """Initialize a network with small random weights."""
        input_dim = (shape.height // 2) * (shape.width // 2)
        num_params = (input_dim + 1) * hidden + (hidden + 1) * classes
        weights = (
            np.random.default_rng(seed)
            .normal(0, input_dim**-0.5, num_params)
            .astype(np.float32)
        )
        return cls(
            np.array(means),
            np.array(deviations),
            np.array([input_dim, hidden, classes]),
            weights,
        )

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        """Return the class scores for a batch of images."""
        return self.scores(self.features(batch).astype(np.float64))

    def features(self, batch: np.ndarray) -> np.ndarray:
        """Preprocess a batch of images into first-layer inputs. The result does not depend on the weights."""
        grayscale = normalize(batch, self.means, self.deviations).sum(axis=1)
        row_sums = grayscale[:, :-1:2] + grayscale[:, 1::2]
        pooled = (row_sums[:, :, :-1:2] + row_sums[:, :, 1::2]).reshape(len(batch), -1)
        return (pooled - pooled.mean(axis=1, keepdims=True)) / (
            pooled.std(axis=1, keepdims=True) + 1e-2
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the class scores (logits) for preprocessed ``features``."""
        return self._forward(features)[1]

    def trained(
        self, features: np.ndarray, labels: np.ndarray, batch_size: int, rate: float
    ) -> tuple[Self, float]:
        """Run one AdamW step per mini-batch and return the updated network and the total cross-entropy loss."""
        network = replace(self, weights=self.weights.copy())
        weights, total_loss = network.weights, 0.0
        exp_avg = np.zeros_like(weights)
        exp_avg_sq = np.zeros_like(weights)
        for step, start in enumerate(range(0, len(labels), batch_size), 1):
            batch = slice(start, start + batch_size)
            loss, gradient = network._loss_and_gradient(features[batch], labels[batch])
            total_loss += loss
            exp_avg += (1 - _FIRST_MEMORY) * (gradient - exp_avg)
            exp_avg_sq += (1 - _SECOND_MEMORY) * (gradient * gradient - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - _SECOND_MEMORY**step)) + _EPSILON
            weights -= rate * (
                exp_avg / (1 - _FIRST_MEMORY**step) / denominator + _DECAY * weights
            )
        return network, total_loss

    def _matrices(self) -> tuple[np.ndarray, np.ndarray]:
        """Return both layers' weight matrices as views of the flat vector. The last row of each is the bias."""
        input_dim, hidden, classes = self.layers
        offset = (input_dim + 1) * hidden
        return self.weights[:offset].reshape(-1, hidden), self.weights[offset:].reshape(
            -1, classes
        )

    def _forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, output_weights = self._matrices()
        activations = np.maximum(features @ hidden_weights[:-1] + hidden_weights[-1], 0)
        return activations, activations @ output_weights[:-1] + output_weights[-1]

    def _loss_and_gradient(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the batch's total cross-entropy loss and the gradient of the mean loss."""
        activations, logits = self._forward(features)
        log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        one_hot = np.eye(logits.shape[1], dtype=logits.dtype)[labels]
        logit_grad = (np.exp(log_probs) - one_hot) / len(labels)
        hidden_grad = (logit_grad @ self._matrices()[1][:-1].T) * (activations > 0)
        grads = (
            features.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            activations.T @ logit_grad,
            logit_grad.sum(axis=0),
        )
        return -float((log_probs * one_hot).sum()), np.concatenate(grads, axis=None)
