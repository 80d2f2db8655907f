"""Test L2 logistic regression on many samples with heavy-tailed gene expression."""

import numpy as np

from cohortlab.models import logistic
from cohortlab.models.base import balanced_class_weights
from tests.tall_data import InstrumentedBlocks, skewed_profiles


def test_per_gene_scaling_converges_to_same_model_in_fewer_passes(monkeypatch):
    monkeypatch.setattr(logistic, "MAX_HESSIAN_SIDE", 200)
    features, labels = skewed_profiles(6_000, 150, 6)
    scaled = InstrumentedBlocks(features, labels)
    baseline = InstrumentedBlocks(features, labels)
    model = logistic.fit_logistic(scaled, np.bincount(labels))
    monkeypatch.setattr(logistic, "TALL_ROWS_PER_GENE", np.inf)
    expected = logistic.fit_logistic(baseline, np.bincount(labels))

    proba = model.probabilities(features)
    residuals = (proba - np.eye(6)[labels]).T * balanced_class_weights(
        np.bincount(labels)
    )[labels]
    assert np.abs(residuals @ features + model.coefficients).max() < 0.02
    np.testing.assert_allclose(proba, expected.probabilities(features), atol=2e-3)
    assert scaled.n_passes < 0.7 * baseline.n_passes
