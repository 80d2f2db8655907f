"""Test driver traffic for Newton fits.

With few genes, each pass aggregates a full Hessian. Only the first few are collected.
"""

import os
import subprocess
import sys
from pathlib import Path

import numpy as np

from cohortlab.models.logistic import fit_logistic
from cohortlab.runtime import blocks
from tests.tall_data import blocks_of, skewed_profiles

RELOCATED_FIT_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
import numpy as np
from cohortlab.models.logistic import fit_logistic
from cohortlab.runtime import blocks, session
from tests.tall_data import blocks_of, skewed_profiles

spark = session.build_session("local[2]", {"spark.checkpoint.dir": sys.argv[2]})
features, labels = skewed_profiles(100, 5, 3)
with blocks_of(spark, features, labels) as cached:
    expected = fit_logistic(cached, np.bincount(labels), max_iterations=2)
    blocks.MAX_FETCHED_BYTES = 1
    model = fit_logistic(cached, np.bincount(labels), max_iterations=2)
np.testing.assert_allclose(model.layers, expected.layers, atol=1e-9)
"""


def test_fetch_limit_stops_hessian_collection_without_changing_model(
    spark, fetched, monkeypatch, caplog
):
    features, labels = skewed_profiles(300, 30, 4)
    with blocks_of(spark, features, labels) as cached_blocks:
        expected = fit_logistic(cached_blocks, np.bincount(labels))
        n_passes = len(fetched)
        bytes_per_pass = max(fetched)
        fetched.clear()
        monkeypatch.setattr(blocks, "MAX_FETCHED_BYTES", 1, raising=False)
        model = fit_logistic(cached_blocks, np.bincount(labels))
    np.testing.assert_allclose(model.layers, expected.layers, atol=1e-9)
    assert n_passes > 5 and sum(fetched) < 1.5 * bytes_per_pass
    assert "has not converged" not in caplog.text


def test_fit_runs_on_executors_without_package_installed(tmp_path):
    command = [
        sys.executable,
        "-c",
        RELOCATED_FIT_SCRIPT,
        Path(__file__).parents[1],
        tmp_path,
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=env,
        capture_output=True,
        text=True,
        timeout=300,
        check=False,
    )
    assert result.returncode == 0, result.stderr
