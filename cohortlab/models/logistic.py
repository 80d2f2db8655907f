"""Class-balanced multinomial logistic regression with an L2 penalty.

On a cluster, training cost is dominated by the number of passes, so each pass also aggregates
curvature. With few genes this is the full Hessian, and Newton's method converges in about a dozen
passes. With many genes the Hessian is restricted to the span of the class means, where curvature
is highest, and L-BFGS approximates the remainder. After a warm-up, such fits recompute curvature
only every few passes.

With many samples the penalty no longer keeps the remainder well conditioned. The leading principal
directions, such as a sample's overall expression level, are then added to the basis, and each gene
gets its own scaling factor per class.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from cohortlab.models.base import (
    LinearModel,
    balanced_class_weights,
    log_softmax,
    with_intercept,
)
from cohortlab.models.curvature import MIN_CURVATURE
from cohortlab.runtime.blocks import (
    PIECE_CELLS,
    Block,
    Blocks,
    run_iterative_fit,
    pack_lower_triangles,
    unpack_lower_triangles,
)

log = logging.getLogger(__name__)

MAX_HESSIAN_SIDE = 2500
LBFGS_HISTORY_SIZE = 20
SETTLING_PASSES = 50
PASSES_PER_CURVATURE_UPDATE = 5
TALL_ROWS_PER_GENE = 2
TALL_WARMUP_PASSES = 20
PRINCIPAL_DIRECTIONS = 16
PRINCIPAL_PASSES = 3
NEGLIGIBLE_CURVATURE = 1e-4
SUFFICIENT_DECREASE = 1e-4

# The loss is invariant to shifting all intercepts equally; this ridge keeps the Hessian invertible.
INTERCEPT_RIDGE = 1e-4


def fit_logistic(
    blocks: Blocks,
    class_sizes: np.ndarray,
    penalty: float = 1.0,
    max_iterations: int = 1000,
    tolerance: float = 1e-5,
) -> LinearModel:
    """Minimise the balanced sum of log losses plus ``penalty / 2`` times the squared coefficients.

    The fit stops when the next step's predicted decrease falls below ``tolerance``. Intercepts are
    not penalised.
    """
    n_classes = len(class_sizes)
    if n_classes == 1:
        return LinearModel(np.zeros((1, blocks.width)), np.zeros(1), one_vs_rest=True)
    # A binary model splits its weight vector into +w/2 and -w/2, which would halve its penalty.
    penalty *= 2 if n_classes == 2 else 1
    class_weights = balanced_class_weights(class_sizes)
    basis = _curvature_basis(blocks, n_classes)
    history_size = 0 if basis.shape[1] > blocks.width else LBFGS_HISTORY_SIZE
    by_gene = bool(history_size) and _is_tall(blocks)
    n_warmup = min(SETTLING_PASSES, TALL_WARMUP_PASSES) if by_gene else SETTLING_PASSES
    context = _FitContext(
        class_weights,
        penalty,
        basis,
        by_gene,
        history_size,
        n_warmup,
        max_iterations,
        tolerance,
    )
    zeros = np.zeros((blocks.width + 1, n_classes))
    weights, has_converged = run_iterative_fit(
        _LbfgsState(context, zeros, zeros), blocks, _evaluate_block, _downcast_totals
    )
    if not has_converged:
        log.warning(
            "The logistic model has not converged after %d iterations.", max_iterations
        )
    if n_classes == 2:
        weights = np.diff(weights, axis=1)
    return LinearModel(weights[:-1].T.copy(), weights[-1].copy())


def _curvature_basis(blocks: Blocks, n_classes: int) -> np.ndarray:
    """Build the orthonormal basis for exact curvature; its last column is the intercept."""
    max_directions = max(MAX_HESSIAN_SIDE // n_classes - 1, 0)
    if blocks.width <= max_directions:
        return np.eye(blocks.width + 1)
    (class_sums,) = blocks.total(
        lambda block: (block["features"].T @ _one_hot(block["class_idx"], n_classes),)
    )
    directions = np.linalg.svd(class_sums, full_matrices=False).U
    if _is_tall(blocks):
        directions = _with_principal_directions(blocks, directions)
    basis = np.pad(directions[:, :max_directions], (0, 1))
    basis[-1, -1] = 1
    return basis


def _is_tall(blocks: Blocks) -> bool:
    return blocks.n_rows > TALL_ROWS_PER_GENE * blocks.width


def _with_principal_directions(blocks: Blocks, basis: np.ndarray) -> np.ndarray:
    """Extend an orthonormal basis with principal directions estimated by subspace iteration."""

    def multiply_by_scatter(block: Block, directions: np.ndarray) -> tuple:
        return (block["features"].T @ (block["features"] @ directions),)

    components = np.random.default_rng(0).standard_normal(
        (blocks.width, PRINCIPAL_DIRECTIONS)
    )
    for _ in range(PRINCIPAL_PASSES):
        components = np.linalg.qr(np.hstack([basis, components])).Q[:, basis.shape[1] :]
        (components,) = blocks.total(multiply_by_scatter, components.astype(np.float32))
    return np.linalg.qr(np.hstack([basis, components])).Q


def _one_hot(labels: np.ndarray, n_classes: int) -> np.ndarray:
    return (labels[:, None] == np.arange(n_classes)).astype(np.float64)


def _downcast_totals(totals: tuple) -> tuple:
    """Cast the gradient to float32; float64 only guards against cancellation during summation."""
    loss, gradient, *curvature = totals
    return loss, gradient.astype(np.float32), *curvature


def _evaluate_block(
    block: Block,
    weights: np.ndarray,
    class_weights: np.ndarray,
    basis: np.ndarray | None,
    by_gene: bool,
) -> tuple:
    """Compute a block's loss, gradient and, given a basis, curvature per class pair.

    Curvature is split into the subspace spanned by ``basis`` and the residual. With ``by_gene``,
    the residual curvature per gene and class is also returned.
    """
    design = with_intercept(block["features"])
    labels = block["class_idx"]
    sample_weights = class_weights[labels]
    directions = weights if basis is None else np.hstack([weights, basis])
    logits, projected = np.hsplit(design @ directions, [len(class_weights)])
    log_p = log_softmax(logits)
    p = np.exp(log_p)
    loss = -sample_weights @ log_p[np.arange(len(labels)), labels]
    gradient = (
        ((p - _one_hot(labels, len(class_weights))).T * sample_weights) @ design
    ).T
    if basis is None:
        return loss, gradient

    residual_sq = np.einsum("ij,ij->i", design, design) - np.einsum(
        "ij,ij->i", projected, projected
    )
    projected = projected.astype(np.float32)
    p = np.ascontiguousarray(p.T)
    if not by_gene:
        return (
            loss,
            gradient,
            *_pairwise_curvature_looped(projected, residual_sq, p, sample_weights),
        )
    pairs = _pairwise_curvature_vectorised(projected, residual_sq, p, sample_weights)
    residual = projected @ basis[:-1].T.astype(np.float32)
    residual -= block["features"]
    # Clamp the curvature to avoid float32 subnormals, which slow down the matrix product.
    curvature = np.maximum(sample_weights * p * (1 - p), MIN_CURVATURE).astype(
        np.float32
    )
    return (
        loss,
        gradient,
        *pairs,
        np.pad((curvature @ np.square(residual, out=residual)).T, ((0, 1), (0, 0))),
    )


def _pairwise_curvature_looped(
    projected: np.ndarray,
    residual_sq: np.ndarray,
    p: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple:
    """Compute each class pair's subspace Hessian (skipping negligible rows) and residual trace."""
    subspace_hessians, residual_traces = [], []
    for class_a, class_b in zip(*np.triu_indices(len(p), 1)):
        curvature = sample_weights * p[class_a] * p[class_b]
        active_rows = np.flatnonzero(curvature > NEGLIGIBLE_CURVATURE)
        scaled = projected.take(active_rows, axis=0)
        scaled *= np.sqrt(curvature[active_rows, None], dtype=np.float32)
        subspace_hessians.append(scaled.T @ scaled)
        residual_traces.append(curvature @ residual_sq)
    return pack_lower_triangles(np.array(subspace_hessians)), np.array(residual_traces)


def _pairwise_curvature_vectorised(
    projected: np.ndarray,
    residual_sq: np.ndarray,
    p: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple:
    """Compute the curvature of all class pairs at once; faster than looping for a small basis."""
    (class_a, class_b), (tril_rows, tril_cols) = np.triu_indices(
        len(p), 1
    ), np.tril_indices(projected.shape[1])
    subspace_hessians = residual_traces = 0
    chunk_size = math.ceil(PIECE_CELLS / max(len(class_a), len(tril_rows)))
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(projected), chunk_size)
    ):
        curvature = sample_weights[chunk] * p[class_a, chunk] * p[class_b, chunk]
        coords = projected[chunk].T
        thresholded = np.where(curvature > NEGLIGIBLE_CURVATURE, curvature, 0).astype(
            np.float32
        )
        products = coords.take(tril_rows, axis=0)
        products *= coords.take(tril_cols, axis=0)
        subspace_hessians += thresholded @ products.T
        residual_traces += curvature @ residual_sq[chunk]
    return subspace_hessians, residual_traces


@dataclass(frozen=True)
class _Iterate:
    """A set of weights with the objective's gradient and curvature at that point."""

    weights: np.ndarray
    gradient: np.ndarray
    penalty: float
    basis: np.ndarray
    within: np.ndarray
    beyond: np.ndarray
    by_gene: np.ndarray | None = None

    def divide_by_curvature(self, gradient: np.ndarray) -> np.ndarray:
        """Precondition with the subspace Hessian, using the mean over genes for the residual."""
        projected = self.basis.T @ gradient
        solution = (
            np.linalg.solve(self._hessian, projected.T.ravel())
            .reshape(projected.T.shape)
            .T
        )
        n_residual_dims = max(len(self.basis) - self.basis.shape[1], 1)
        mean_hessian = self._couple(
            self.beyond / n_residual_dims
        ) + self.penalty * np.eye(gradient.shape[1])
        residual = gradient - self.basis @ projected
        if self.by_gene is None:
            return self.basis @ solution + residual @ np.linalg.inv(mean_hessian)
        scale = np.sqrt(mean_hessian.diagonal() / (self.by_gene + self.penalty))
        # Shifting all classes equally leaves the loss unchanged: damp that direction, then remove it.
        mean_hessian += mean_hessian.trace() / mean_hessian.size
        residual = (residual * scale) @ np.linalg.inv(mean_hessian) * scale
        residual -= self.basis @ (self.basis.T @ residual)
        return self.basis @ solution + residual - residual.mean(axis=1, keepdims=True)

    @cached_property
    def _hessian(self) -> np.ndarray:
        n_dims = self.basis.shape[1]
        n_classes = self.weights.shape[1]
        hessian = (
            self._couple(unpack_lower_triangles(self.within))
            .swapaxes(1, 2)
            .reshape(n_dims * n_classes, -1)
        )
        ridge = [self.penalty] * (n_dims - 1) + [INTERCEPT_RIDGE]
        # The sums are single precision; damping on that scale keeps the matrix positive definite.
        damping = np.tile(ridge, n_classes) + 1e-6 * hessian.diagonal()
        hessian[np.diag_indices_from(hessian)] += damping
        return hessian

    def _couple(self, pairs: np.ndarray) -> np.ndarray:
        """Build a class-by-class Hessian from pairwise terms, with each row summing to zero."""
        n_classes = self.weights.shape[1]
        class_a, class_b = np.triu_indices(n_classes, 1)
        hessian = np.zeros((n_classes, n_classes, *pairs.shape[1:]))
        hessian[class_a, class_b] = hessian[class_b, class_a] = -pairs
        hessian[np.diag_indices(n_classes)] = -hessian.sum(axis=1)
        return hessian


@dataclass(frozen=True)
class _FitContext:
    """Settings and precomputed values that stay constant throughout a fit."""

    class_weights: np.ndarray
    penalty: float
    basis: np.ndarray
    by_gene: bool
    memory: int
    settling_passes: int
    max_iterations: int
    tolerance: float

    def measures_curvature(self, pass_idx: int) -> bool:
        is_past_warmup = self.memory and pass_idx >= self.settling_passes
        return not is_past_warmup or pass_idx % PASSES_PER_CURVATURE_UPDATE == 0


@dataclass(frozen=True)
class _LbfgsState:
    """Preconditioned L-BFGS with backtracking line search, or Newton's method without history.

    ``weights`` are the best so far, and the next pass evaluates ``weights + step``.
    """

    plan: _FitContext
    weights: np.ndarray
    step: np.ndarray
    objective: float = math.inf
    gradient: np.ndarray | None = None
    curvature: Sequence[np.ndarray] = ()
    history: Sequence[tuple[np.ndarray, np.ndarray]] = ()
    n_passes: int = 0

    @property
    def parameters(self) -> tuple:
        context = self.plan
        if self.n_passes > context.max_iterations or self._has_converged:
            return ()
        basis = context.basis if context.measures_curvature(self.n_passes) else None
        return self.weights + self.step, context.class_weights, basis, context.by_gene

    @property
    def outcome(self) -> tuple[np.ndarray, bool]:
        """The fitted weights and whether the fit converged."""
        return (
            (self.weights + self.step, True)
            if self._has_converged
            else (self.weights, False)
        )

    def after(self, totals: tuple) -> _LbfgsState:
        """Accept the trial step if it satisfies the Armijo condition, otherwise backtrack."""
        loss, gradient, *new_curvature = totals
        context = self.plan
        weights = self.weights + self.step
        n_passes = self.n_passes + 1
        curvature = new_curvature or self.curvature
        history = self.history
        l2_gradient = context.penalty * np.vstack(
            [weights[:-1], np.zeros(weights.shape[1])]
        )
        objective = loss + _dot(weights, l2_gradient) / 2
        gradient = gradient + l2_gradient
        if (
            self.n_passes
            and objective > self.objective - SUFFICIENT_DECREASE * self._promise
        ):
            return replace(
                self, step=self.step / 3, curvature=curvature, n_passes=n_passes
            )
        if self.n_passes and context.memory:
            history = [*history, (self.step, gradient - self.gradient)][
                -context.memory :
            ]
        iterate = _Iterate(
            weights, gradient, context.penalty, context.basis, *curvature
        )
        step = _lbfgs_direction(iterate, history)
        return _LbfgsState(
            context, weights, step, objective, gradient, curvature, history, n_passes
        )

    @property
    def _promise(self) -> float:
        return -_dot(self.step, self.gradient)

    @property
    def _has_converged(self) -> bool:
        can_step = 0 < self.n_passes <= self.plan.max_iterations
        return (
            can_step and self._promise <= self.plan.tolerance + 1e-12 * self.objective
        )


def _lbfgs_direction(
    iterate: _Iterate, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    gradient, alphas = iterate.gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, gradient) / _dot(step, grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    direction = iterate.divide_by_curvature(gradient)
    if history:
        step, grad_diff = history[-1]
        direction *= _dot(step, grad_diff) / _dot(
            grad_diff, iterate.divide_by_curvature(grad_diff)
        )
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff))
    return -direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute an inner product without BLAS, whose threading overhead outweighs the sum itself."""
    return float(np.einsum("ij,ij->", left, right))
