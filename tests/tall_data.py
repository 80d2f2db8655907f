"""Synthetic cohorts with many samples, and a Blocks test double that records training costs."""

import pickle
from functools import reduce

import numpy as np

from cohortlab.runtime.blocks import Blocks, add
from cohortlab.runtime.bounded import local_table


def skewed_profiles(n_rows, n_genes, n_classes):
    """Generate standardised heavy-tailed profiles with markers, sample offsets and label noise."""
    rng = np.random.default_rng(0)
    markers = rng.normal(0, 2, (n_classes, n_genes)) * (
        rng.random((n_classes, n_genes)) < 0.2
    )
    labels = rng.integers(n_classes, size=n_rows)
    noise = rng.normal(0, 0.5, (n_rows, 1)) + rng.normal(0, 0.5, (n_rows, n_genes))
    values = np.exp(markers[labels] + noise)
    labels[::40] = rng.permutation(labels[::40])
    return ((values - values.mean(axis=0)) / values.std(axis=0)).astype(
        np.float32
    ), labels


def blocks_of(spark, features, labels):
    """Distribute local features and labels to the executors as Blocks."""
    rows = zip(map(str, range(len(labels))), features.tolist(), labels.tolist())
    df = local_table(
        spark, rows, "sample_col string, features array<float>, class_idx int"
    )
    return Blocks.of(df, *features.shape)


class InstrumentedBlocks:
    """In-process Blocks test double that records the pass count and peak shuffle size."""

    def __init__(self, features, labels, rows_per_block=500):
        self.n_rows, self.width = features.shape
        self.n_passes = self.shuffled_bytes = 0
        splits = np.array_split(np.arange(self.n_rows), self.n_rows // rows_per_block)
        self.blocks = [
            {"features": features[idx], "class_idx": labels[idx]} for idx in splits
        ]

    def total(self, map_fn, *args, shrink=tuple):
        self.n_passes += 1
        return shrink(reduce(add, (map_fn(block, *args) for block in self.blocks)))

    def solve_each(self, map_fn, solve_fn, n_problems, *args):
        self.n_passes += 1
        partials = list(zip(*(map_fn([block], *args) for block in self.blocks)))
        self.shuffled_bytes = max(self.shuffled_bytes, len(pickle.dumps(partials)))
        return [solve_fn(idx, iter(partials[idx]), *args) for idx in range(n_problems)]
