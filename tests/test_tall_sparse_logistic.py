"""Test that L1 logistic regression converges on many samples with a bounded shuffle per pass."""

import numpy as np

from cohortlab.models import sparse_logistic
from tests.tall_data import InstrumentedBlocks, skewed_profiles


def test_converges_with_bounded_shuffle_as_sample_count_grows(monkeypatch):
    monkeypatch.setattr(sparse_logistic, "MAX_WORKING_GENES", 2)
    shuffled_bytes = []
    for n_rows in (5_000, 20_000):
        features, labels = skewed_profiles(n_rows, 60, 4)
        blocks = InstrumentedBlocks(features, labels)
        class_counts = np.bincount(labels)
        model = sparse_logistic.fit_sparse_logistic(blocks, class_counts)
        shuffled_bytes.append(blocks.shuffled_bytes)

        probs = np.exp(
            -np.logaddexp(0, -features @ model.coefficients.T - model.intercepts)
        )
        one_hot = np.eye(4)[labels]
        residuals = (
            n_rows
            / 4
            / np.where(one_hot, class_counts, n_rows - class_counts)
            * (probs - one_hot)
        )
        gradient = residuals.T @ features
        is_nonzero = model.coefficients != 0
        assert np.abs(gradient + np.sign(model.coefficients))[is_nonzero].max() < 0.003
        assert (
            np.abs(gradient).max() < 1.003
            and np.abs(residuals.sum(axis=0)).max() < 0.003
        )
        assert blocks.n_passes < 60
    assert shuffled_bytes[1] < 1.3 * shuffled_bytes[0]
