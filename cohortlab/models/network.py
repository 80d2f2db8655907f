"""A network with two ReLU hidden layers, trained data-parallel with early stopping.

Each epoch is one distributed pass. Every block starts from the shared weights and runs mini-batch
Adam on its own training samples. The per-block updates are averaged and applied with momentum to
compensate for each block taking fewer steps. Adam's moments are also averaged and carried into the
next epoch. The same pass validates the previous epoch's weights. Blocks are determined by the
sample names and count, so the result does not depend on the cluster. Weights and moments stay on
the executors; each epoch returns only its losses, and the best weights are fetched once at the end.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortlab.errors import InputError
from cohortlab.functions.arrays import map_vectors
from cohortlab.models.base import balanced_class_weights, log_softmax
from cohortlab.runtime.blocks import Block, Blocks, DistributedPasses
from cohortlab.runtime.bounded import local_table
from cohortlab.settings import DEFAULT_SEED, NetworkSettings

log = logging.getLogger(__name__)

ADAM_BETAS = (0.9, 0.999)
ADAM_EPSILON = 1e-8
EPOCH_MOMENTUM = 0.5


class EpochMetrics(NamedTuple):
    epoch: int
    train_loss: float
    val_loss: float
    val_accuracy: float


@dataclass(frozen=True)
class Network:
    """A trained network: the best epoch's weights as a flat array, plus the training history."""

    sizes: tuple[int, ...]
    weights: np.ndarray
    history: tuple[EpochMetrics, ...]
    kept_epoch: int

    @property
    def layers(self) -> list[np.ndarray]:
        """One weight matrix per layer, with a column per unit and the biases in the last row."""
        return _unflatten_layers(self.weights, self.sizes)

    def latent(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, features)[-2]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return np.exp(_forward(self.layers, features)[-1])

    def score(self, df: DataFrame) -> DataFrame:
        y_proba = map_vectors("features", self.probabilities)
        return df.withColumn("y_proba", y_proba).drop("features")

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the activations of the last hidden layer."""
        return df.withColumn("features", map_vectors("features", self.latent))

    def history_table(self, spark: SparkSession) -> DataFrame:
        return local_table(
            spark,
            [(*metrics, metrics.epoch == self.kept_epoch) for metrics in self.history],
            "epoch int, train_loss double, val_loss double, val_accuracy double, kept boolean",
        )


class _TrainingState(NamedTuple):
    """Training state after a pass. ``validated`` holds the starting weights it evaluated."""

    weights: np.ndarray
    velocity: np.ndarray | np.float32 = np.float32(0)
    adam: tuple = (np.float32(0),) * 3
    validated: np.ndarray | None = None
    earlier_best: np.ndarray | None = None
    losses: tuple = ()

    def best(self, has_improved: bool) -> np.ndarray | None:
        return self.validated if has_improved else self.earlier_best


def fit_network(
    blocks: Blocks,
    class_sizes: np.ndarray,
    settings: NetworkSettings = NetworkSettings(),
    seed: int = DEFAULT_SEED,
) -> Network:
    """Train on rows not flagged ``is_validation`` until the validation loss stops improving."""
    sizes = (
        blocks.width,
        settings.hidden_units,
        settings.latent_units,
        len(class_sizes),
    )
    class_weights = balanced_class_weights(class_sizes).astype(np.float32)

    def process_block(block: Block, progress: _TrainingState, epoch: int) -> tuple:
        rng = np.random.default_rng([seed, epoch, abs(int(block["key"][0]))])
        weights = progress.weights
        adam_state = progress.adam
        trained = _train_block(
            block, weights, adam_state, sizes, class_weights, settings, rng
        )
        return *trained, _validate(
            block, _unflatten_layers(weights, sizes), class_weights
        )

    def run_epoch(passes: DistributedPasses, epoch: int, has_improved: bool) -> tuple:
        update = partial(_apply_updates, has_improved=has_improved)
        return passes.advance(
            partial(process_block, epoch=epoch), update, attrgetter("losses")
        )

    history: list[EpochMetrics] = []
    best, has_improved = None, False
    with DistributedPasses(
        blocks, lambda: _TrainingState(_init_weights(sizes, seed))
    ) as passes:
        (train_loss, train_weight), val_totals = run_epoch(passes, 1, has_improved)
        if not train_weight or not val_totals.any():
            raise InputError(
                "The network needs both samples to fit on and samples to validate on."
            )
        for epoch in range(1, settings.max_epochs + 1):
            mean_train_loss = train_loss / train_weight
            (train_loss, train_weight), val_totals = run_epoch(
                passes, epoch + 1, has_improved
            )
            val_loss, val_weight, n_correct, n_val = val_totals
            metrics = EpochMetrics(
                epoch, mean_train_loss, val_loss / val_weight, n_correct / n_val
            )
            history.append(metrics)
            log.info("%s", metrics)
            has_improved = (
                best is None
                or metrics.val_loss < best.val_loss - settings.min_improvement
            )
            if has_improved:
                best = metrics
            elif epoch - best.epoch >= settings.patience:
                break
        best_weights = passes.fetch(lambda progress: progress.best(has_improved))
    return Network(sizes, best_weights, tuple(history), best.epoch)


def _apply_updates(
    progress: _TrainingState, totals: tuple, has_improved: bool
) -> _TrainingState:
    """Average the per-block deltas and Adam moments, then update the weights with momentum."""
    *sums, train_totals, val_totals = totals
    step, *adam_state = (total / np.float32(train_totals[1] or 1) for total in sums)
    velocity = EPOCH_MOMENTUM * progress.velocity + step
    weights = progress.weights + step + EPOCH_MOMENTUM * velocity
    best = progress.best(has_improved)
    return _TrainingState(
        weights,
        velocity,
        tuple(adam_state),
        progress.weights,
        best,
        (train_totals, val_totals),
    )


def _init_weights(sizes: tuple[int, ...], seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    layers = [
        rng.uniform(-1, 1, (n_in + 1) * n_out) / n_in**0.5
        for n_in, n_out in pairwise(sizes)
    ]
    return np.concatenate(layers).astype(np.float32)


def _unflatten_layers(weights: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """Return one matrix view of the flat weights per layer, with the biases in the last row."""
    shapes = [(n_in + 1, n_out) for n_in, n_out in pairwise(sizes)]
    ends = np.cumsum([n_rows * n_columns for n_rows, n_columns in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(weights, ends), shapes)]


def _dense_relu(inputs: np.ndarray, layer: np.ndarray) -> np.ndarray:
    outputs = inputs @ layer[:-1]
    outputs += layer[-1]
    return np.maximum(outputs, np.zeros_like(layer[-1]), out=outputs)


def _forward(
    layers: list[np.ndarray],
    features: np.ndarray,
    dropout_mask: np.ndarray | float = 1.0,
) -> list[np.ndarray]:
    """Return the input, both hidden layers' activations and the log probabilities."""
    hidden_layer, latent_layer, output_layer = layers
    hidden = _dense_relu(features, hidden_layer)
    hidden *= dropout_mask
    latent = _dense_relu(hidden, latent_layer)
    return [
        features,
        hidden,
        latent,
        log_softmax(latent @ output_layer[:-1] + output_layer[-1]),
    ]


def _backward(
    layers: list[np.ndarray],
    inputs: list[np.ndarray],
    error: np.ndarray,
    dropout_mask: np.ndarray,
) -> np.ndarray:
    """Backpropagate the output ``error`` using each layer's input and return the flat gradient."""
    latent_error = (error @ layers[2][:-1].T) * (inputs[2] > 0)
    hidden_error = latent_error @ layers[1][:-1].T
    hidden_error *= inputs[1] > 0
    hidden_error *= dropout_mask
    pairs = zip(inputs, (hidden_error, latent_error, error))
    return np.concatenate(
        [grad for x, e in pairs for grad in ((x.T @ e).ravel(), e.sum(axis=0))]
    )


def _train_block(
    block: Block,
    initial_weights: np.ndarray,
    adam_state: tuple,
    sizes: tuple[int, ...],
    class_weights: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> tuple:
    """Run mini-batch Adam over the block's training rows, resuming from ``adam_state``.

    Returns the weight delta and the new Adam state (both moments and the step count), each scaled
    by the block's total sample weight, followed by an array of the loss and that total weight.
    """
    order = rng.permutation(np.flatnonzero(~block["is_validation"]))
    weights, n_steps = initial_weights.copy(), round(adam_state[2])
    exp_avg, exp_avg_sq = (
        np.zeros_like(initial_weights) + moment for moment in adam_state[:2]
    )
    layers = _unflatten_layers(weights, sizes)
    keep_prob = np.float32(1 - settings.dropout)
    scratch = np.empty_like(initial_weights)
    loss = total_weight = 0.0
    n_batches = -(-len(order) // settings.batch_size)
    for batch_no in range(n_batches):
        batch, n_steps = order[batch_no::n_batches], n_steps + 1
        labels = block["class_idx"][batch]
        sample_weights = class_weights[labels, None]
        one_hot = labels[:, None] == np.arange(sizes[-1])
        dropout_mask = _dropout_mask(rng, len(batch), sizes[1], keep_prob)
        *inputs, log_p = _forward(layers, block["features"][batch], dropout_mask)
        loss -= float(np.sum(sample_weights * one_hot * log_p))
        total_weight += float(sample_weights.sum())

        error = (np.exp(log_p) - one_hot) * sample_weights / sample_weights.sum()
        # Zero out tiny errors and stop the moments decaying to zero, to avoid slow subnormals.
        gradient = _backward(
            layers, inputs, error * (np.abs(error) > 1e-12), dropout_mask
        )
        gradient += np.float32(1e-15)
        _update_moving_average(
            exp_avg_sq, np.square(gradient, out=scratch), ADAM_BETAS[1], n_steps
        )
        _update_moving_average(exp_avg, gradient, ADAM_BETAS[0], n_steps)
        np.sqrt(exp_avg_sq, out=scratch)
        scratch += ADAM_EPSILON
        step = np.multiply(exp_avg, settings.learning_rate, out=gradient)
        weights -= np.divide(step, scratch, out=step)
    return *(
        x * total_weight
        for x in (weights - initial_weights, exp_avg, exp_avg_sq, n_steps)
    ), np.array([loss, total_weight])


def _dropout_mask(
    rng: np.random.Generator, n_rows: int, n_units: int, keep_prob: float
) -> np.ndarray:
    """Return an inverted dropout mask: 0 for dropped units and ``1 / keep_prob`` for the rest."""
    mask = (rng.random((n_rows, n_units), np.float32) < keep_prob).astype(np.float32)
    mask *= 1 / keep_prob
    return mask


def _update_moving_average(
    average: np.ndarray, latest: np.ndarray, decay: float, n_steps: int
) -> None:
    """Update a bias-corrected exponential moving average in place. Overwrites ``latest``."""
    latest -= average
    latest *= (1 - decay) / (1 - decay**n_steps)
    average += latest


def _validate(
    block: Block, layers: list[np.ndarray], class_weights: np.ndarray
) -> np.ndarray:
    """Return the validation rows' weighted loss, total weight, correct count and row count."""
    labels = block["class_idx"][block["is_validation"]]
    log_p = _forward(layers, block["features"][block["is_validation"]])[-1].astype(
        np.float64
    )
    loss = class_weights[labels] @ np.abs(log_p[np.arange(len(labels)), labels])
    n_correct = np.sum(log_p.argmax(axis=1) == labels)
    return np.array(
        [loss, class_weights[labels].sum(dtype=np.float64), n_correct, len(labels)]
    )
