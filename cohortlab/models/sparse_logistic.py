"""One-vs-rest logistic regression with an L1 penalty, fitting all classes in shared passes.

The solver is a proximal Newton method. Each pass aggregates every class's gradient over all genes
and its Hessian over a small working set: the active (nonzero) genes, plus the candidates with the
largest KKT violations.

The number of active genes grows with the sample count. Rotating genes through a working set
converges very slowly, so once any class outgrows the small set, each class gets a working set
sized to fit and its own task, which builds the Hessian from bounded-size summaries and solves for
the step.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cohortlab.models.base import LinearModel, with_intercept
from cohortlab.models.curvature import (
    MIN_CURVATURE,
    add_outer,
    to_bfloat16,
    assemble_hessian,
    invert_positive_definite,
    summarise_hessian,
)
from cohortlab.runtime.blocks import (
    Block,
    Blocks,
    pack_lower_triangles,
    unpack_lower_triangles,
)

log = logging.getLogger(__name__)

MAX_WORKING_GENES = 384
ENTERING_GENES = 96
COORDINATE_SWEEPS = 25
MAX_LARGE_WORKING_SET = 2560
ADMM_ITERATIONS = 200
ADMM_PENALTY = 0.15


@dataclass(frozen=True)
class _ActiveProblems:
    """Solver state for the binary problems that have not yet converged, one per row."""

    classes: np.ndarray
    weights: np.ndarray
    objective: np.ndarray
    step: np.ndarray
    urgency: np.ndarray

    def only(self, mask: np.ndarray) -> _ActiveProblems:
        return _ActiveProblems(*(values[mask] for values in vars(self).values()))


def fit_sparse_logistic(
    blocks: Blocks,
    class_sizes: np.ndarray,
    loss_weight: float = 0.5,
    max_iterations: int = 1000,
    tolerance: float = 2e-3,
) -> LinearModel:
    """Minimise ``loss_weight`` times the balanced log loss, plus the L1 norm, for each class.

    Each class is balanced against the rest independently, and intercepts are not penalised. A class
    has converged when no KKT violation exceeds ``tolerance``, which puts the relative gap between
    its objective and the minimum within about ``2 * tolerance``.
    """
    n_classes = len(class_sizes)
    n_rows = class_sizes.sum()
    neg_pos_counts = np.stack([n_rows - class_sizes, class_sizes], axis=1)
    side_weights = loss_weight * n_rows / (2 * np.maximum(neg_pos_counts, 1))
    fitted = np.zeros((n_classes, blocks.width + 1))
    zeros = np.zeros_like(fitted)
    problems = _ActiveProblems(
        np.arange(n_classes), zeros, np.full(n_classes, np.inf), zeros, zeros
    )
    for _ in range(max_iterations):
        problems = _line_search_step(problems, blocks, side_weights)
        fitted[problems.classes] = problems.weights
        problems = problems.only(problems.urgency.max(axis=1) > tolerance)
        if not len(problems.classes):
            break
    else:
        log.warning(
            "The sparse models have not converged after %d iterations.", max_iterations
        )
    return LinearModel(fitted[:, :-1].copy(), fitted[:, -1].copy(), one_vs_rest=True)


def _line_search_step(
    problems: _ActiveProblems, blocks: Blocks, side_weights: np.ndarray
) -> _ActiveProblems:
    """Evaluate each class's step in one pass; accept it, or halve it if the objective increases."""
    trial = problems.weights + problems.step
    n_active = np.count_nonzero(trial[:, :-1], axis=1).max()
    compute_steps = (
        _compute_steps_on_driver
        if n_active + ENTERING_GENES <= MAX_WORKING_GENES
        else _compute_steps_on_executors
    )
    loss, gradient, step = compute_steps(problems, trial, blocks, side_weights)
    objective = loss + np.abs(trial[:, :-1]).sum(axis=1)

    accepted = objective <= problems.objective * (1 + 1e-12)
    return _ActiveProblems(
        problems.classes,
        np.where(accepted[:, None], trial, problems.weights),
        np.where(accepted, objective, problems.objective),
        np.where(accepted[:, None], step, problems.step / 2),
        np.where(accepted[:, None], _kkt_violations(trial, gradient), problems.urgency),
    )


def _compute_steps_on_driver(
    problems: _ActiveProblems,
    trial: np.ndarray,
    blocks: Blocks,
    side_weights: np.ndarray,
) -> tuple:
    """Return each class's loss, gradient and next step, using small working sets."""
    set_size = np.count_nonzero(trial[:, :-1], axis=1).max() + ENTERING_GENES
    working = np.array(
        [_select_working_set(*args, set_size) for args in zip(trial, problems.urgency)]
    )
    loss, gradient, hessians = blocks.total(
        _evaluate_block, problems.classes, trial, working, side_weights
    )
    selected = (
        np.take_along_axis(values, working, axis=1) for values in (trial, gradient)
    )
    step = np.zeros_like(trial)
    np.put_along_axis(
        step, working, _newton_step(*selected, unpack_lower_triangles(hessians)), axis=1
    )
    return loss, gradient, step


def _compute_steps_on_executors(
    problems: _ActiveProblems,
    trial: np.ndarray,
    blocks: Blocks,
    side_weights: np.ndarray,
) -> tuple:
    """Return losses, gradients and steps for large working sets; Hessians stay on the executors."""
    n_active = np.count_nonzero(trial[:, :-1], axis=1)
    # Step cost is cubic in the working set size, so shrink it as fewer inactive genes violate KKT.
    n_violating = np.count_nonzero(
        ((trial == 0) & (problems.urgency > 0))[:, :-1], axis=1
    )
    n_entering = np.minimum(
        np.maximum(n_active // 2, ENTERING_GENES), n_violating + ENTERING_GENES
    )
    set_sizes = np.minimum(n_active + n_entering, MAX_LARGE_WORKING_SET)
    working = [
        _select_working_set(*args) for args in zip(trial, problems.urgency, set_sizes)
    ]
    parameters = trial, working, problems.classes, side_weights, blocks.n_rows
    results = blocks.solve_each(
        _evaluate_per_class, _solve_class, len(trial), *parameters
    )
    return tuple(map(np.array, zip(*results)))


def _loss_and_derivatives(
    block: Block, classes: np.ndarray, weights: np.ndarray, side_weights: np.ndarray
) -> tuple:
    """Return each class's loss, gradient and per-row curvature for one block."""
    design = with_intercept(block["features"])
    is_positive = block["class_idx"] == classes[:, None]
    sample_weights = np.where(
        is_positive, side_weights[classes, 1:], side_weights[classes, :1]
    )
    margins = weights @ design.T
    softplus = np.maximum(margins, 0) + np.log1p(np.exp(-np.abs(margins)))
    p = np.exp(margins - softplus)
    loss = (sample_weights * (softplus - is_positive * margins)).sum(axis=1)
    gradient = (sample_weights * (p - is_positive)) @ design
    return loss, gradient, sample_weights * p * (1 - p)


def _evaluate_block(
    block: Block,
    classes: np.ndarray,
    weights: np.ndarray,
    working: np.ndarray,
    side_weights: np.ndarray,
) -> tuple:
    loss, gradient, curvatures = _loss_and_derivatives(
        block, classes, weights, side_weights
    )
    design_t = np.ones((weights.shape[1], curvatures.shape[1]), np.float32)
    hessians = []
    design_t[:-1] = block["features"].T
    for genes, curvature in zip(working, curvatures):
        scaled = design_t[genes]
        scaled *= np.sqrt(np.maximum(curvature, MIN_CURVATURE), dtype=np.float32)
        hessians.append(scaled @ scaled.T)
    return loss, gradient, pack_lower_triangles(np.array(hessians))


def _evaluate_per_class(
    blocks: list[Block],
    weights: np.ndarray,
    working: list[np.ndarray],
    classes: np.ndarray,
    side_weights: np.ndarray,
    n_rows: int,
) -> Iterator[tuple]:
    """Yield each class's loss, gradient and working-set Hessian summary."""
    losses, gradients, curvatures = zip(
        *(_loss_and_derivatives(b, classes, weights, side_weights) for b in blocks)
    )
    rows = to_bfloat16(blocks)
    for genes, loss, gradient, *curvature in zip(
        working, sum(losses), sum(gradients), *curvatures
    ):
        yield loss, gradient, summarise_hessian(
            rows, np.concatenate(curvature), n_rows, genes
        )


def _solve_class(
    number: int,
    shares: Iterator[tuple],
    weights: np.ndarray,
    working: list[np.ndarray],
    *_: object,
) -> tuple:
    losses, gradients, summaries = zip(*shares)
    genes = working[number]
    gradient = sum(gradients)
    step = np.zeros(weights.shape[1])
    step[genes] = _splitting_step(
        weights[number, genes], gradient[genes], assemble_hessian(summaries)
    )
    return sum(losses), gradient, step


def _splitting_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Minimise one class's penalised quadratic model with ADMM.

    Coordinate descent converges slowly with many correlated genes, whereas ADMM updates them all
    at once. Falls back to coordinate descent if the ADMM step does not decrease the objective.
    """
    pivot = hessian[-1, -1] + 1e-12
    centre = hessian[-1, :-1] / pivot
    curvature = hessian[:-1, :-1].copy()
    add_outer(curvature, -centre, hessian[-1, :-1])
    coef = weights[:-1]
    slope = gradient[:-1] - centre * gradient[-1]
    rho = ADMM_PENALTY * curvature.diagonal() + 1e-9 * (1 + hessian.diagonal()[:-1])
    curvature[np.diag_indices_from(curvature)] += rho
    inverse = invert_positive_definite(curvature)
    step = np.zeros_like(coef)
    dual = np.where(coef == 0, np.clip(-slope, -1, 1), np.sign(coef))
    residuals = []
    for _ in range(ADMM_ITERATIONS):
        smooth_step = inverse @ (rho * step - slope - dual).astype(np.float32)
        residuals.append(np.abs(rho * (smooth_step - step)).max())
        prox_input = rho * (coef + step + 1.6 * (smooth_step - step)) + dual
        dual = np.clip(prox_input, -1, 1)
        step = (prox_input - dual) / rho - coef
        if residuals[-1] <= 0.003 * residuals[0]:
            break
    hessian_product = curvature @ step - rho * step
    if (
        step @ (slope + hessian_product / 2)
        + (np.abs(coef + step) - np.abs(coef)).sum()
        >= 0
    ):
        return _newton_step(weights[None], gradient[None], hessian[None])[0]
    return np.append(step, -gradient[-1] / pivot - centre @ step)


def _kkt_violations(weights: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Return each weight's KKT violation, which is negative for a zero weight with slack."""
    violations = np.where(
        weights == 0, np.abs(gradient) - 1, np.abs(gradient + np.sign(weights))
    )
    violations[:, -1] = np.abs(gradient[:, -1])
    return violations


def _select_working_set(
    weights: np.ndarray, violations: np.ndarray, size: int
) -> np.ndarray:
    """Return the indices of a class's next working set, with the intercept last.

    If the active genes leave too little room for new ones, rank all genes by KKT violation.
    """
    is_active = weights[:-1] != 0
    priority = np.where(
        is_active & (is_active.sum() + ENTERING_GENES <= size), np.inf, violations[:-1]
    )
    return np.append(
        np.sort(np.argsort(-priority, kind="stable")[:size]), len(is_active)
    )


def _newton_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Minimise each class's penalised quadratic model by coordinate descent.

    The intercept is eliminated first, which removes most of the coupling between genes.
    """
    pivot = hessian[:, -1, -1:] + 1e-12
    centre = hessian[:, -1, :-1] / pivot
    curvature = hessian[:, :-1, :-1] - centre[:, :, None] * hessian[:, None, -1, :-1]
    slope = (gradient[:, :-1] - centre * gradient[:, -1:]).T.copy()
    step_sizes = (
        1
        / (
            curvature.diagonal(0, 1, 2)
            + 1e-5 * hessian.diagonal(0, 1, 2)[:, :-1]
            + 1e-9
        ).T
    )
    curvature = curvature.transpose(1, 2, 0).copy()
    solution = weights[:, :-1].T.copy()
    max_changes = []
    sweep = _sweep_single_class if len(weights) == 1 else _sweep_all_classes
    for _ in range(COORDINATE_SWEEPS):
        previous = solution.copy()
        sweep(solution, slope, curvature, step_sizes)
        max_changes.append(np.abs((solution - previous) / step_sizes).max(axis=0))
        if np.all(max_changes[-1] <= 0.01 * max_changes[0]):
            break
    step = solution.T - weights[:, :-1]
    intercept_step = -gradient[:, -1:] / pivot - (centre * step).sum(
        axis=1, keepdims=True
    )
    return np.hstack([step, intercept_step])


def _sweep_all_classes(
    solution: np.ndarray, slope: np.ndarray, curvature: np.ndarray, reach: np.ndarray
) -> None:
    """Run one in-place coordinate descent sweep over the genes, vectorised across classes."""
    for gene, (value, threshold) in enumerate(zip(solution.copy(), reach)):
        prox_input = value - slope[gene] * threshold
        solution[gene] = prox_input - np.minimum(
            np.maximum(prox_input, -threshold), threshold
        )
        slope += curvature[gene] * (solution[gene] - value)


def _sweep_single_class(*arrays: np.ndarray) -> None:
    """Run one sweep for a single class, where scalars are several times faster than arrays."""
    solution, slope, curvature, step_sizes = (values[..., 0] for values in arrays)
    for gene, (value, threshold) in enumerate(
        zip(solution.tolist(), step_sizes.tolist())
    ):
        prox_input = value - slope.item(gene) * threshold
        if (
            updated := prox_input - min(max(prox_input, -threshold), threshold)
        ) != value:
            solution[gene] = updated
            slope += curvature[gene] * (updated - value)
