"""Data-parallel training of small networks: Adam per shard, with model averaging after each epoch.

Sharding depends on a row hash and the data volume, never on the number of cores, so training gives
the same model on any cluster. A failed task recomputes only its own shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.arrays import to_lists, to_matrix

MOMENTUM = 0.9
SQUARE_MOMENTUM = 0.99
EPSILON = 1e-7
FAN_IN = 16
PARTIAL_SCHEMA = "shard long, weight double, steps double, state array<float>"

Tensors = dict[str, np.ndarray]


@dataclass
class AdamState:
    """Model weights and Adam's first and second moments, stored as the three rows of ``state``."""

    shapes: dict[str, tuple[int, ...]]
    state: np.ndarray
    steps: float = 0.0

    @classmethod
    def starting_at(cls, weights: Mapping[str, np.ndarray]) -> AdamState:
        flat = np.concatenate(
            [tensor.ravel() for tensor in weights.values()], dtype=np.float32
        )
        shapes = {name: tensor.shape for name, tensor in weights.items()}
        return cls(shapes, np.stack([flat, np.zeros_like(flat), np.zeros_like(flat)]))

    @property
    def weights(self) -> Tensors:
        """The weight tensors by name, as views that reflect each optimiser step."""
        parts = np.split(
            self.state[0], np.cumsum([math.prod(s) for s in self.shapes.values()])
        )
        return {
            name: part.reshape(self.shapes[name])
            for name, part in zip(self.shapes, parts)
        }

    def step(self, gradients: Tensors, lr: float, weight_decay: float = 0.0) -> None:
        gradient = np.concatenate([gradients[name].ravel() for name in self.shapes])
        # Moments of unused weights would otherwise decay into slow subnormal numbers.
        gradient += np.float32(1e-15)
        params, first_moment, second_moment = self.state
        self.steps += 1
        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - SQUARE_MOMENTUM) * (gradient * gradient - second_moment)
        step_size = (
            lr * math.sqrt(1 - SQUARE_MOMENTUM**self.steps) / (1 - MOMENTUM**self.steps)
        )
        params *= 1 - lr * weight_decay
        params -= step_size * first_moment / (np.sqrt(second_moment) + EPSILON)


def train_epoch(
    examples: DataFrame,
    n_shards: int,
    model: AdamState,
    fit: Callable[[pa.Table, AdamState], int],
) -> AdamState:
    """Train a copy of the model on each shard and average the copies by tree aggregation.

    The random long column ``draw`` determines each example's shard and its order within the shard.
    ``fit`` trains a copy in place on one shard and returns that copy's weight in the average.
    """

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            shard = pa.Table.from_batches(shard_batches).sort_by("draw")
            replica = replace(model, state=model.state.copy())
            weight = fit(shard, replica)
            yield from _build_partial(
                shard["shard"][0], weight, replica.steps, replica.state
            ).to_batches()

    sharded = examples.withColumn("shard", F.pmod("draw", F.lit(n_shards)).cast("int"))
    partials = sharded.repartitionById(n_shards, "shard").mapInArrow(
        train_shard, PARTIAL_SCHEMA
    )
    n_partials = n_shards
    while n_partials > FAN_IN:
        groups = partials.withColumn("shard", F.floor(F.col("shard") / FAN_IN)).groupBy(
            "shard"
        )
        partials = groups.applyInArrow(_average_partials, PARTIAL_SCHEMA)
        n_partials = math.ceil(n_partials / FAN_IN)
    final_partials = partials.toArrow()
    if not final_partials.num_rows:
        return model
    averaged = _average_partials(final_partials)
    state = to_matrix(averaged["state"], dtype=np.float32).reshape(model.state.shape)
    return replace(model, state=state, steps=averaged["steps"][0].as_py())


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _average_partials(partials: pa.Table) -> pa.Table:
    partials = partials.sort_by([("weight", "ascending"), ("steps", "ascending")])
    weights = partials["weight"].to_numpy()
    fractions = weights / weights.sum()
    steps = fractions @ partials["steps"].to_numpy()
    state = fractions @ to_matrix(partials["state"])
    return _build_partial(partials["shard"][0], weights.sum(), steps, state)


def _build_partial(
    shard: pa.Scalar, weight: float, steps: float, state: np.ndarray
) -> pa.Table:
    flat_state = to_lists(state.reshape(1, -1).astype(np.float32))
    columns = [[shard.as_py()], [float(weight)], [float(steps)], flat_state]
    return pa.table(columns, ["shard", "weight", "steps", "state"])
