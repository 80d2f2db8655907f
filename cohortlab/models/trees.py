"""A decision tree with exact splits, grown level by level on a single task's rows."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from cohortlab.functions.arrays import find_run_starts

LEAF = -1

# Number of candidate splits scored per batch, chosen so the working arrays fit in the CPU cache.
SPLITS_PER_BATCH = 1 << 14


class Tree(NamedTuple):
    """A decision tree. Rows go to ``child`` if ``feature`` is at most ``cut``, else ``child + 1``.

    For a leaf, ``child`` indexes its class probabilities in ``shares``. Pure leaves come first.
    """

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    shares: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        node = np.zeros(len(features), np.int64)
        active = np.arange(len(features))
        while len(active := active[self.feature[node[active]] != LEAF]):
            parent = node[active]
            node[active] = self.child[parent] + (
                features[active, self.feature[parent]] > self.cut[parent]
            )
        return self.shares[self.child[node]]


class SamplePool:
    """Training rows shared by several trees, with each feature's value ranks computed once."""

    def __init__(
        self, features: np.ndarray, labels: np.ndarray, n_classes: int
    ) -> None:
        self.features = features
        self.n_classes = n_classes
        self.labels = labels.astype(np.min_scalar_type(n_classes))
        self.ranks = np.empty(features.shape[::-1], np.min_scalar_type(len(features)))
        for ranks, values in zip(self.ranks, features.T):
            ranks[:] = np.unique(values, return_inverse=True)[1]

    def grow(self, rng: np.random.Generator, max_depth: int) -> tuple[Tree, np.ndarray]:
        """Fit a tree on a class-balanced bootstrap sample and return it with per-feature gains."""
        n_rows, n_features = self.features.shape
        rows, counts = np.unique(rng.integers(n_rows, size=n_rows), return_counts=True)
        weights = np.zeros(n_rows)
        weights[rows] = (
            counts / np.bincount(self.labels[rows], counts)[self.labels[rows]]
        )
        node = np.zeros_like(rows)
        gains = np.zeros(n_features)
        levels = []
        leaf_probs = [np.eye(self.n_classes)]
        n_nodes = 0
        while len(rows):
            totals = np.zeros((node.max() + 1, self.n_classes))
            np.add.at(
                totals.reshape(-1),
                node * self.n_classes + self.labels[rows],
                weights[rows],
            )
            is_impure = np.count_nonzero(totals, axis=1) > 1
            can_split = is_impure[node] & (len(levels) < max_depth)
            feature, threshold, gain = self._split(
                rows[can_split], node[can_split], weights, totals, rng
            )
            is_split = feature != LEAF
            n_nodes = n_nodes + len(totals)
            np.add.at(gains, feature[is_split], gain[is_split])

            left = 2 * np.cumsum(is_split) - 2
            impure_leaf = is_impure & ~is_split
            child = np.where(is_split, n_nodes + left, totals.argmax(axis=1)).astype(
                np.int32
            )
            child[impure_leaf] = sum(map(len, leaf_probs)) + np.arange(
                impure_leaf.sum()
            )
            leaf_probs.append(
                totals[impure_leaf] / totals[impure_leaf].sum(axis=1, keepdims=True)
            )
            levels.append((feature, threshold, child))
            rows = rows[is_split[node]]
            node = node[is_split[node]]
            node = left[node] + (self.features[rows, feature[node]] > threshold[node])
        return Tree(*map(np.concatenate, zip(*levels)), np.vstack(leaf_probs)), gains

    def _split(
        self,
        rows: np.ndarray,
        node: np.ndarray,
        weights: np.ndarray,
        totals: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each node's best feature, threshold and gain among sqrt(n_features) random features.

        If all sampled features are constant within a node, try the next batch of features.
        """
        n_rows, n_features = self.features.shape
        feature, (threshold, gain) = np.full(len(totals), LEAF, np.int32), np.zeros(
            (2, len(totals))
        )
        shuffled = rng.permuted(
            np.tile(np.arange(n_features), (len(totals), 1)), axis=1
        )
        n_candidates = round(math.sqrt(n_features))
        for start in range(0, n_features, n_candidates):
            if not len(rows):
                break
            candidates = shuffled[:, start : start + n_candidates].T
            ranks = self.ranks.take(candidates[:, node] * n_rows + rows)
            # Pack the keys so one sort orders rows by node, then value, for each candidate feature.
            keys = np.sort(node << 42 | ranks.astype(np.int64) << 21 | rows)
            order = keys & (1 << 21) - 1
            ranks = keys >> 21
            sorted_nodes = keys[0] >> 42
            decrease = gini_decrease(
                self.labels[order], weights[order], sorted_nodes, totals
            )
            decrease[:, :-1][ranks[:, :-1] == ranks[:, 1:]] = -np.inf
            best = np.lexsort((-decrease.max(axis=0), sorted_nodes))[
                find_run_starts(sorted_nodes)
            ]
            best = best[decrease[:, best].max(axis=0) > -np.inf]
            candidate_idx = decrease[:, best].argmax(axis=0)
            node_idx = sorted_nodes[best]
            feature[node_idx], gain[node_idx] = candidates[
                candidate_idx, node_idx
            ], decrease[candidate_idx, best].clip(0)
            bounds = self.features[
                order[candidate_idx, [best, best + 1]], feature[node_idx]
            ]
            threshold[node_idx] = bounds.mean(axis=0, dtype=np.float64)
            rows = rows[feature[node] == LEAF]
            node = node[feature[node] == LEAF]
        return feature, threshold, gain


def gini_decrease(
    labels: np.ndarray, weights: np.ndarray, node: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the Gini decrease of a split after each row, for row orderings grouped by ``node``.

    Only cumulative sums are needed: a row of weight w adds w * (2 * L - w) to the sum of squared
    class weights on the left, where L is its class's left weight including that row. The last row
    of each node scores -inf.
    """
    n_orders, n_rows = labels.shape
    active_totals = totals * np.isin(np.arange(len(totals)), node)[:, None]
    class_offsets = (
        active_totals.T.cumsum().reshape(active_totals.T.shape) - active_totals.T
    ).T.ravel()
    weight_sums = active_totals.sum(axis=1)
    squares = np.square(active_totals).sum(axis=1)
    weight_offsets, square_offsets = (
        (sums.cumsum() - sums)[node] for sums in (weight_sums, squares)
    )
    is_last = np.diff(node, append=-1) != 0
    base_idx = node * totals.shape[1]
    node_weight = weight_sums[node] + is_last
    parent_score = np.where(is_last, np.inf, squares[node] / weight_sums[node])

    def score_splits(labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        flat_idx = base_idx + labels
        by_class = (
            np.argsort(labels, kind="stable") + n_rows * np.arange(len(labels))[:, None]
        )
        left_class_weight = np.empty(weights.shape)
        left_class_weight.reshape(-1)[by_class] = weights.take(by_class).cumsum(axis=1)
        left_class_weight -= class_offsets.take(flat_idx)
        left_weight = weights.cumsum(axis=1) - weight_offsets
        left_squares = (weights * (2 * left_class_weight - weights)).cumsum(
            axis=1
        ) - square_offsets
        products = (weights * totals.take(flat_idx)).cumsum(axis=1) - square_offsets
        right_score = (squares[node] - 2 * products + left_squares) / (
            node_weight - left_weight
        )
        return left_squares / left_weight + right_score - parent_score

    decrease = np.empty(weights.shape)
    batch_size = math.ceil(SPLITS_PER_BATCH / n_rows)
    for start in range(0, n_orders, batch_size):
        batch = slice(start, start + batch_size)
        decrease[batch] = score_splits(labels[batch], weights[batch])
    return decrease
