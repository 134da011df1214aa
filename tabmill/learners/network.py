"""Training small neural networks on Spark by model averaging (McDonald, Hall and Mann, 2010).

In each round, every shard runs a fixed number of mini-batch Adam steps on its own rows, starting from the shared
weights, and Spark averages the results. Rounds repeat until the epoch has covered all rows. Each round is one Spark
job, whose communication cost is proportional to the model size.
"""

import dataclasses
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tabmill.arrow import to_lists, to_matrix
from tabmill.learners.shards import Shard, Shards

Weights = list[np.ndarray]

_INFERENCE_BATCH_SIZE = 256


class Network(Protocol):
    """A network architecture. Outputs class probabilities if ``classifies`` is true, otherwise one regression value."""

    classifies: bool

    def outputs(self, weights: Weights, inputs: np.ndarray) -> np.ndarray:
        """Run the forward pass and return one output row per input row."""

    def gradients(
        self,
        weights: Weights,
        inputs: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> Weights:
        """Return the gradient of the batch's mean loss with respect to the weights."""


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def output_gradient(
    outputs: np.ndarray, labels: np.ndarray, is_classifier: bool
) -> np.ndarray:
    """Return the gradient of the mean cross-entropy, or half the MSE, with respect to the final pre-activations."""
    targets = (
        labels[:, None] == np.arange(outputs.shape[1])
        if is_classifier
        else labels[:, None]
    )
    return ((outputs - targets) / len(labels)).astype(outputs.dtype)


@dataclasses.dataclass(frozen=True)
class DenseNetwork:
    """A fully connected ReLU network. ``sizes`` lists the layer widths from input to output."""

    sizes: tuple[int, ...]
    classifies: bool
    dropout: float = 0.0

    def initial_weights(self, seed: int) -> Weights:
        """Return a matrix and a zero bias per layer. Hidden matrices use He initialisation; the last one is zero."""
        rng, weights = np.random.default_rng(seed), []
        for fan_in, fan_out in zip(self.sizes, self.sizes[1:]):
            weights += [
                rng.normal(0.0, np.sqrt(2 / fan_in), (fan_in, fan_out)),
                np.zeros(fan_out),
            ]
        weights[-2][:] = 0.0
        return [param.astype(np.float32) for param in weights]

    def outputs(self, weights: Weights, inputs: np.ndarray) -> np.ndarray:
        return self._layers(weights, inputs)[-1]

    def gradients(
        self,
        weights: Weights,
        inputs: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> Weights:
        *activations, outputs = self._layers(weights, inputs, rng)
        delta = output_gradient(outputs, labels, self.classifies)
        gradients = []
        for layer in reversed(range(len(activations))):
            gradients[:0] = activations[layer].T @ delta, delta.sum(axis=0)
            if layer:
                delta = (
                    (delta @ weights[2 * layer].T)
                    * (activations[layer] > 0)
                    / (1 - self.dropout)
                )
        return gradients

    def _layers(
        self,
        weights: Weights,
        inputs: np.ndarray,
        rng: np.random.Generator | None = None,
    ) -> Weights:
        activations = [inputs]
        for matrix, bias in zip(weights[:-2:2], weights[1:-2:2]):
            relu = np.maximum(activations[-1] @ matrix + bias, 0.0)
            activations.append(
                relu * (rng.random(relu.shape) >= self.dropout) / (1 - self.dropout)
                if rng
                else relu
            )
        scores = activations[-1] @ weights[-2] + weights[-1]
        return [*activations, softmax(scores) if self.classifies else scores]


@dataclasses.dataclass(frozen=True)
class EpochResult:
    """The weights after an epoch, with their training and validation error (misclassification rate or MSE)."""

    number: int
    weights: Weights
    n_train: int
    n_valid: int
    train_error: float
    valid_error: float | None


@dataclasses.dataclass(frozen=True)
class Trainer:
    """Trains a network on shards with ``features``, ``label`` and a ``trains`` flag that is false for validation rows.

    ``distort`` applies fresh data augmentation in every epoch. The learning rate is multiplied by ``decay`` per epoch.
    Shard weights are averaged every ``local_steps`` batches, so their drift does not depend on the table size.
    """

    network: Network
    seed: int
    batch: int = 32
    rate: float = 1e-3
    decay: float = 1.0
    local_steps: int = 64
    distort: Callable[[np.ndarray, np.random.Generator], np.ndarray] | None = None

    def epochs(
        self, shards: Shards, weights: Weights, last: int, first: int = 1
    ) -> Iterator[EpochResult]:
        """Yield the results of epochs ``first`` to ``last`` inclusive, or nothing if there are no training rows.

        Stop iterating to end training early. An epoch depends only on its number and its starting weights, so training
        can resume from saved weights.
        """
        # The first job of each epoch also evaluates the previous epoch's weights, which saves a job.
        for epoch in range(first, last + 2):
            metrics, new_weights, has_more = self._average(
                shards, weights, epoch, 0, epoch > first, epoch <= last
            )
            (n_valid, n_train), (valid_errors, train_errors) = metrics.tolist()
            if not n_train:
                return
            if epoch > first:
                valid_error = valid_errors / n_valid if n_valid else None
                yield EpochResult(
                    epoch - 1,
                    weights,
                    int(n_train),
                    int(n_valid),
                    train_errors / n_train,
                    valid_error,
                )
            weights, round_index = new_weights, 0
            while has_more:
                round_index += 1
                _, weights, has_more = self._average(
                    shards, weights, epoch, round_index, scores=False, trains=True
                )

    def _average(
        self,
        shards: Shards,
        weights: Weights,
        epoch: int,
        round_index: int,
        scores: bool,
        trains: bool,
    ) -> tuple[np.ndarray, Weights, bool]:
        """Run one round. Return the input weights' metrics, the averaged weights and whether any rows remain."""

        def process_shard(shard: Shard) -> Weights:
            update = (
                self._train(shard, weights, epoch, round_index)
                if trains
                else [np.zeros(2)]
            )
            return [self._score(shard, weights, scores), *update]

        metrics, counts, *sums = shards.sum(
            process_shard, sum(w.size for w in weights)
        ) or [np.zeros((2, 2)), np.zeros(2)]
        n_used, n_remaining = counts.tolist()
        return (
            metrics,
            [total.astype(w.dtype) / max(n_used, 1) for total, w in zip(sums, weights)],
            n_remaining > 0,
        )

    def _score(
        self, shard: Shard, weights: Weights, compute_errors: bool
    ) -> np.ndarray:
        errors = np.zeros(len(shard["label"]))
        if compute_errors:
            outputs = _predict_in_batches(self.network, weights, shard["features"])
            is_classifier = self.network.classifies
            errors = (
                outputs.argmax(axis=1) != shard["label"]
                if is_classifier
                else (outputs[:, 0] - shard["label"]) ** 2
            )
        return np.array(
            [
                np.bincount(shard["trains"], row_weights, 2)
                for row_weights in (None, errors)
            ],
            float,
        )

    def _train(
        self, shard: Shard, initial_weights: Weights, epoch: int, round_index: int
    ) -> Weights:
        rng = np.random.default_rng([self.seed, epoch, int(shard["key"][0]) % 2**63])
        rows_per_round = self.local_steps * self.batch
        remaining = rng.permutation(np.flatnonzero(shard["trains"]))[
            round_index * rows_per_round :
        ]
        indices = remaining[:rows_per_round]
        rng = np.random.Generator(rng.bit_generator.jumped(round_index))
        weights = [param.copy() for param in initial_weights]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in initial_weights] for _ in range(2)
        )
        for step, offset in enumerate(range(0, len(indices), self.batch), 1):
            rows = indices[offset : offset + self.batch]
            inputs = (
                self.distort(shard["features"][rows], rng)
                if self.distort
                else shard["features"][rows]
            )
            gradients = self.network.gradients(
                weights, inputs, shard["label"][rows], rng
            )
            step_size = (
                self.rate
                * self.decay ** (epoch - 1)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, first_moment, second_moment, gradient in zip(
                weights, first_moments, second_moments, gradients
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient * gradient - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
        return [
            np.array([len(indices), len(remaining) - len(indices)]),
            *[param * len(indices) for param in weights],
        ]


class EarlyStopping:
    """Tracks the lowest validation error and signals a stop after ``patience`` consecutive non-improving epochs."""

    def __init__(self, patience: int):
        self.patience = patience
        self.lowest = np.inf
        self.waited = 0

    def improves(self, error: float | None) -> bool:
        """Record an epoch's error and return whether it improved. None (no validation rows) counts as improved."""
        improved = error is None or error < self.lowest
        self.lowest, self.waited = (
            (error, 0) if improved else (self.lowest, self.waited + 1)
        )
        return improved

    @property
    def exhausted(self) -> bool:
        """Whether ``patience`` epochs have passed without improvement."""
        return self.waited >= self.patience


def network_outputs(
    network: Network, weights: Weights, features: Column | str
) -> Column:
    """Return an array column of the network's outputs for an array column of features."""

    @arrow_udf("array<float>")
    def outputs(inputs: pa.Array) -> pa.Array:
        return to_lists(
            _predict_in_batches(
                network, weights, to_matrix(inputs).astype(np.float32, copy=False)
            )
        )

    return outputs(features)


def _predict_in_batches(
    network: Network, weights: Weights, inputs: np.ndarray
) -> np.ndarray:
    starts = range(0, len(inputs), _INFERENCE_BATCH_SIZE)
    return np.concatenate(
        [
            network.outputs(weights, inputs[start : start + _INFERENCE_BATCH_SIZE])
            for start in starts
        ]
    )
