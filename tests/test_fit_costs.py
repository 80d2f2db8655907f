"""Test that optimisations to the costliest training steps on large cohorts preserve results."""

import tracemalloc

import numpy as np
import pytest

from cohortlab.models import curvature, logistic, sparse_logistic, trees
from tests.tall_data import InstrumentedBlocks, skewed_profiles


def test_chunked_gini_decrease_matches_reference_with_bounded_memory():
    rng = np.random.default_rng(0)
    labels = rng.integers(5, size=6000).astype(np.uint8)
    weights = rng.random(6000)
    sort_orders = rng.permuted(np.tile(np.arange(6000), (45, 1)), axis=1)
    node_ids = np.zeros(6000, int)
    totals = np.bincount(labels, weights)[None]
    labels = labels[sort_orders]
    weights = weights[sort_orders]
    tracemalloc.start()
    gains = trees.gini_decrease(labels, weights, node_ids, totals)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    left = (np.eye(5)[labels] * weights[..., None]).cumsum(axis=1)[:, :-1]
    purities = [
        np.square(mass).sum(-1) / mass.sum(-1) for mass in (left, totals - left, totals)
    ]
    np.testing.assert_allclose(
        gains[:, :-1], purities[0] + purities[1] - purities[2], atol=1e-4
    )
    assert peak_bytes < 2 * gains.nbytes


@pytest.mark.parametrize("own_share", [0, 1])
def test_inverts_damped_hessian_even_with_collinear_genes(own_share):
    rng = np.random.default_rng(0)
    dim = sparse_logistic.MAX_LARGE_WORKING_SET
    features = rng.normal(size=(300, 1)) + own_share * rng.normal(size=(300, dim))
    hessian = features.T @ features
    scales = 10 ** rng.uniform(-5, 3, dim)
    hessian[np.diag_indices(dim)] *= 1 + sparse_logistic.ADMM_PENALTY
    inverse = curvature.invert_positive_definite(
        hessian * np.outer(scales, scales)
    ) * np.outer(scales, scales)
    step = rng.normal(size=dim)
    np.testing.assert_allclose(inverse @ (hessian @ step), step, atol=0.01)


def test_converged_l1_fit_has_few_zero_weights_in_working_set(monkeypatch):
    def splitting_step_spy(
        weights, *args, original_step=sparse_logistic._splitting_step
    ):
        zero_weight_counts.append(np.count_nonzero(weights == 0))
        return original_step(weights, *args)

    zero_weight_counts = []
    monkeypatch.setattr(sparse_logistic, "_splitting_step", splitting_step_spy)
    monkeypatch.setattr(sparse_logistic, "MAX_WORKING_GENES", 2)
    monkeypatch.setattr(sparse_logistic, "ENTERING_GENES", 8)
    features, labels = skewed_profiles(1_500, 600, 3)
    blocks = InstrumentedBlocks(features, labels)
    sparse_logistic.fit_sparse_logistic(blocks, np.bincount(labels))
    assert zero_weight_counts[-1] < 16 and blocks.n_passes < 60


def test_vectorised_pairwise_curvature_matches_looped(monkeypatch):
    monkeypatch.setattr(logistic, "PIECE_CELLS", 2000)
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 7)).astype(np.float32)
    p = rng.dirichlet([0.1] * 5, 300).T
    args = features, rng.random(300), p, rng.random(300)
    for actual, expected in zip(
        logistic._pairwise_curvature_vectorised(*args),
        logistic._pairwise_curvature_looped(*args),
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-5)
