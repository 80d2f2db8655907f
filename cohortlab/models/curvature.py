"""Approximate a per-class Hessian over thousands of genes at a cost independent of sample count.

The Hessian only proposes the next step. Step acceptance and the final solution depend solely on the
loss and gradient, which always use every sample. It is therefore safe to subsample: high-curvature
rows are kept, while each run of low-curvature rows is pooled into one representative row weighted
by the run's total curvature.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cohortlab.runtime.blocks import Block

ROWS_PER_GENE = 8
MIN_ROWS = 2048
MIN_CURVATURE = 1e-12
MAX_DIRECT_INVERSE_SIZE = 128
STRIP_ROWS = 32

# Minimum fraction of a class's total curvature that a summary row must represent.
MIN_DAMPING_RATIO = 3e-5


class HessianSummary(NamedTuple):
    """Sampled bfloat16 rows, their curvature weights, and which ones represent pooled rows."""

    rows: np.ndarray
    curvature: np.ndarray
    is_pooled: np.ndarray


def to_bfloat16(blocks: Sequence[Block]) -> np.ndarray:
    """Stack the blocks' features with an intercept column, as bfloat16 stored in ``uint16``."""
    sizes = [len(block["features"]) for block in blocks]
    n_features = blocks[0]["features"].shape[1]
    rows = np.empty((sum(sizes), n_features + 1), np.uint16)
    rows[:, -1] = np.float32(1).view(np.uint32) >> 16
    for chunk, block in zip(np.split(rows, np.cumsum(sizes)), blocks):
        chunk[:, :-1] = (
            np.asarray(block["features"], np.float32).view(np.uint32) + 0x8000
        ) >> 16
    return rows


def summarise_hessian(
    rows: np.ndarray,
    curvature: np.ndarray,
    n_total_rows: int,
    genes: np.ndarray | None = None,
) -> HessianSummary:
    """Subsample a task's bfloat16 rows (of ``n_total_rows``) for a Hessian of some or all genes."""
    fraction = len(rows) / n_total_rows
    n_cols = rows.shape[1] if genes is None else len(genes)
    max_rows = math.ceil(fraction * max(MIN_ROWS, ROWS_PER_GENE * n_cols))
    curvature = np.maximum(curvature, MIN_CURVATURE)
    threshold = max(
        _pooling_threshold(curvature, max_rows),
        curvature.sum() * min(MIN_DAMPING_RATIO / fraction, 1 / max_rows),
    )
    is_pooled = curvature < threshold
    is_run_end = (
        np.diff(np.rint(np.cumsum(curvature * is_pooled) / threshold), prepend=0) > 0
    )
    indices = np.flatnonzero(~is_pooled | is_run_end)
    sampled = rows[indices] if genes is None else rows[indices].take(genes, axis=1)
    return HessianSummary(
        sampled, np.maximum(curvature[indices], threshold), is_pooled[indices]
    )


def assemble_hessian(summaries: Sequence[HessianSummary]) -> np.ndarray:
    """Combine per-task summaries into a Hessian, with damping for directions lost to pooling."""
    bf16_rows, curvature, is_pooled = map(np.concatenate, zip(*summaries))
    scaled = np.left_shift(bf16_rows, 16, dtype=np.uint32).view(np.float32)
    scaled *= np.sqrt(curvature, dtype=np.float32)[:, None]
    # Centre the genes so that large means do not swamp their variance in single precision.
    centre = scaled[:, -1] @ scaled[:, :-1] / np.float32(curvature.sum())
    add_outer(scaled[:, :-1], scaled[:, -1], -centre)
    hessian = (scaled.T @ scaled).astype(np.float64)
    sum_squares = hessian.diagonal()[:-1].copy()
    pooled_fraction = curvature[is_pooled].sum() / curvature.sum()
    damping = pooled_fraction * min(1, len(hessian) / len(scaled))
    hessian[-1], hessian[:, -1] = 0, 0
    hessian[np.diag_indices(len(sum_squares))] += (damping + 1e-5) * sum_squares
    mean = np.append(centre.astype(np.float64), 1)
    add_outer(hessian, curvature.sum() * mean, mean)
    return hessian


def add_outer(matrix: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add the outer product of two vectors in place, without allocating a full-size temporary."""
    for start in range(0, len(matrix), STRIP_ROWS):
        matrix[start : start + STRIP_ROWS] += np.outer(
            left[start : start + STRIP_ROWS], right
        )


def invert_positive_definite(matrix: np.ndarray) -> np.ndarray:
    """Return the single-precision inverse of a well-damped positive definite matrix.

    Large matrices are inverted blockwise with matrix products, which is several times faster than
    a general inverse.
    """
    if len(matrix) <= MAX_DIRECT_INVERSE_SIZE:
        return np.linalg.inv(matrix).astype(np.float32)
    factor = matrix.astype(np.float32)
    _invert_cholesky_factor(factor)
    return factor.T @ factor


def _invert_cholesky_factor(matrix: np.ndarray) -> None:
    """Overwrite a positive definite matrix with the inverse of its lower Cholesky factor."""
    if len(matrix) <= MAX_DIRECT_INVERSE_SIZE:
        matrix[:] = np.tril(np.linalg.inv(np.linalg.cholesky(matrix)))
        return
    mid = len(matrix) // 2
    top_left = matrix[:mid, :mid]
    bottom_right = matrix[mid:, mid:]
    _invert_cholesky_factor(top_left)
    bottom_left = matrix[mid:, :mid] @ top_left.T
    bottom_right -= bottom_left @ bottom_left.T
    _invert_cholesky_factor(bottom_right)
    matrix[mid:, :mid], matrix[:mid, mid:] = (
        -(bottom_right @ (bottom_left @ top_left)),
        0,
    )


def _pooling_threshold(curvature: np.ndarray, max_rows: int) -> float:
    """Return the curvature per pooled run that keeps the summary within ``max_rows`` rows."""
    if len(curvature) <= max_rows:
        return 0.0
    sorted_curvature = np.sort(curvature)
    return (sorted_curvature.cumsum()[-max_rows:] / np.arange(1, max_rows + 1)).min()
