"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

Each hash applies a pseudorandom rotation to a unit vector (three rounds of random sign flips and a
fast Hadamard transform) and returns the nearest signed axis. A bucket ID in a hash table combines
several hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ROTATION_STEPS = 3


@dataclass(frozen=True)
class CrossPolytope:
    """Hash functions for a set of cross-polytope LSH tables.

    ``signs`` is indexed by table, hash, rotation step and dimension. ``axes`` gives the number of
    leading dimensions that each hash uses.
    """

    centre: np.ndarray
    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, centre: np.ndarray, n_tables: int, n_buckets: float, seed: int
    ) -> CrossPolytope:
        """Sample tables with one full-dimension hash and as many more as ``n_buckets`` allows."""
        width = 1 << (len(centre) - 1).bit_length()
        axes = [width]
        while (remaining_factor := n_buckets / math.prod(2 * n for n in axes)) >= 2:
            axes.append(min(width, int(remaining_factor // 2)))
        shape = (n_tables, len(axes), ROTATION_STEPS, width)
        return cls(
            centre, np.random.default_rng(seed).choice([-1.0, 1.0], shape), tuple(axes)
        )

    @property
    def n_buckets(self) -> int:
        """Number of buckets per table. Bucket IDs for table ``t`` start at ``t * n_buckets``."""
        return math.prod(2 * n for n in self.axes)

    def buckets(self, vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return the bucket IDs to probe for each vector and table.

        The vector's own bucket comes first, followed by those most likely to hold its neighbours.
        The cost of probing another signed axis is the squared gap from the largest coordinate.
        """
        table_buckets = []
        for table_id, hash_coords in enumerate(self._coordinates(vectors)):
            buckets = np.full((len(vectors), 1), table_id)
            costs = np.zeros((len(vectors), 1))
            for signed_coords in hash_coords:
                axis_costs = (
                    signed_coords.max(axis=1, keepdims=True) - signed_coords
                ) ** 2
                vertices, axis_costs = _select_lowest_costs(axis_costs, n_probes)
                joint_costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(
                    len(vectors), -1
                )
                best_indices, costs = _select_lowest_costs(joint_costs, n_probes)
                prefix_indices, vertex_indices = np.divmod(
                    best_indices, vertices.shape[1]
                )
                buckets = (
                    np.take_along_axis(buckets, prefix_indices, 1)
                    * signed_coords.shape[1]
                )
                buckets += np.take_along_axis(vertices, vertex_indices, 1)
            table_buckets.append(buckets)
        return np.stack(table_buckets, axis=1)

    def _coordinates(self, vectors: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield the rotated unit vectors' coordinates on all signed axes, per table and hash."""
        unit_vectors = np.zeros((self.signs.shape[-1], len(vectors)))
        unit_vectors[: len(self.centre)] = (vectors - self.centre).T
        unit_vectors /= np.maximum(
            np.linalg.norm(unit_vectors, axis=0), np.finfo(float).tiny
        )
        for table_signs in self.signs:
            rotated = [
                rotate(unit_vectors, signs)[:n].T
                for signs, n in zip(table_signs, self.axes)
            ]
            yield [np.concatenate([coords, -coords], axis=1) for coords in rotated]


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors by applying each row of sign flips, then a Hadamard transform."""
    width = len(vectors)
    for sign_flips in signs:
        vectors = vectors * (sign_flips / math.sqrt(width))[:, None]
        for level in range(width.bit_length() - 1):
            upper, lower = vectors.reshape(1 << level, 2, -1).swapaxes(0, 1)
            vectors = np.stack([upper + lower, upper - lower], axis=1).reshape(
                width, -1
            )
    return vectors


def _select_lowest_costs(costs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``n`` lowest costs, by cost and then index."""
    if n == 1:
        indices = costs.argmin(axis=1, keepdims=True)
    else:
        indices = np.argsort(costs, axis=1, kind="stable")[:, :n]
    return indices, np.take_along_axis(costs, indices, 1)
