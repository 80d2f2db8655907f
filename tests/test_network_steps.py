"""Test that the network's training steps update arrays in place."""

import tracemalloc

import numpy as np

from cohortlab.models import network


def test_moving_average_is_bias_corrected_and_updated_in_place():
    values = np.random.default_rng(0).normal(size=(3, 100_000)).astype(np.float32)
    expected = np.average(values, 0, [0.81, 0.9, 1])
    average = np.zeros_like(values[0])
    tracemalloc.start()
    for step, step_values in enumerate(values, start=1):
        network._update_moving_average(average, step_values, 0.9, step)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_allclose(average, expected, atol=1e-6)
    assert peak_bytes < average.nbytes / 2
