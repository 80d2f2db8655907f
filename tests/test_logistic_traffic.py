"""Test that long L2 fits are offloaded to executors so driver traffic does not grow with passes."""

import numpy as np
import pytest
from pyspark import RDD

from cohortlab.models import logistic
from cohortlab.runtime import blocks
from tests.tall_data import blocks_of, skewed_profiles

TRAFFIC_ALLOWANCE = 4_000


@pytest.fixture
def fit(spark, request):
    features, labels = skewed_profiles(request.param, 40, 4)
    with blocks_of(spark, features, labels) as cached_blocks:
        yield lambda **kwargs: logistic.fit_logistic(
            cached_blocks, np.bincount(labels), **kwargs
        )


@pytest.mark.parametrize("fit", [5_000], indirect=True)
def test_long_fit_stops_collecting_gradients_and_matches_driver_fit(
    fit, fetched, monkeypatch, caplog
):
    monkeypatch.setattr(logistic, "MAX_HESSIAN_SIDE", 20)
    monkeypatch.setattr(logistic, "TALL_ROWS_PER_GENE", np.inf)
    monkeypatch.setattr(logistic, "SETTLING_PASSES", 3)
    expected = fit(max_iterations=14)
    fetched.clear()
    monkeypatch.setattr(blocks, "MAX_FETCHED_BYTES", TRAFFIC_ALLOWANCE, raising=False)
    np.testing.assert_allclose(
        fit(max_iterations=14).layers, expected.layers, atol=1e-9
    )
    assert sum(fetched) < 2.5 * TRAFFIC_ALLOWANCE
    assert caplog.text.count("has not converged after 14 iterations") == 2


@pytest.mark.parametrize("fit", [200], indirect=True)
def test_offloaded_fit_recovers_from_cache_eviction_and_unpersists_rdds(
    spark, fit, monkeypatch
):
    def get_persisted_rdds():
        return dict(spark.sparkContext._jsc.getPersistentRDDs())

    def collect_and_evict(rdd, original_collect=RDD.collect):
        values = original_collect(rdd)
        for rdd_id in get_persisted_rdds().keys() - existing_rdd_ids:
            block_manager_master.removeRdd(rdd_id, True)
        return values

    block_manager_master = spark.sparkContext._jsc.sc().env().blockManager().master()
    expected = fit(max_iterations=3)
    existing_rdd_ids = get_persisted_rdds().keys()
    monkeypatch.setattr(blocks, "MAX_FETCHED_BYTES", 0)
    monkeypatch.setattr(blocks, "PASSES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(RDD, "collect", collect_and_evict)
    np.testing.assert_allclose(fit(max_iterations=3).layers, expected.layers, atol=1e-9)
    assert get_persisted_rdds().keys() <= existing_rdd_ids


def test_offloaded_fit_processes_multiple_blocks_per_task_with_identical_result(
    spark, monkeypatch
):
    sc, (features, labels) = spark.sparkContext, skewed_profiles(600, 10, 3)
    monkeypatch.setattr(
        blocks, "MAX_BLOCK_CELLS", features.size / (3 * sc.defaultParallelism)
    )
    monkeypatch.setattr(blocks, "PIECE_CELLS", 100)
    with blocks_of(spark, features, labels) as cached_blocks:
        expected = logistic.fit_logistic(
            cached_blocks, np.bincount(labels), max_iterations=2
        )
        monkeypatch.setattr(blocks, "MAX_FETCHED_BYTES", 0)
        model = logistic.fit_logistic(
            cached_blocks, np.bincount(labels), max_iterations=2
        )
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    last_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup()))
    max_tasks = max(
        tracker.getStageInfo(stage_id).numTasks for stage_id in last_job.stageIds
    )
    assert max_tasks == sc.defaultParallelism < cached_blocks.n_blocks
    np.testing.assert_array_equal(model.layers, expected.layers)
