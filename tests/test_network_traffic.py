"""Test that network weights and optimizer moments stay on the executors during training."""

import pickle

import numpy as np
from pyspark import RDD

from cohortlab.models.network import fit_network
from cohortlab.runtime import blocks
from cohortlab.settings import NetworkSettings


def test_weights_are_collected_once_regardless_of_epoch_count(spark, monkeypatch):
    def spy_collect(rdd, collect=RDD.collect):
        collected_bytes.append(len(pickle.dumps(values := collect(rdd))))
        return values

    collected_bytes = []
    monkeypatch.setattr(RDD, "collect", spy_collect)
    df = spark.range(60).selectExpr(
        *(
            "string(id) AS sample_col",
            "array(id % 2, id / 60) AS features",
            "id AS key",
        ),
        *("int(id % 2) AS class_idx", "id < 10 AS is_validation"),
    )
    with blocks.Blocks.of(df, 60, 2) as cached_blocks:
        network = fit_network(
            cached_blocks, np.array([30, 30]), NetworkSettings(max_epochs=4)
        )
    assert (
        len(network.history) == 4
        and sum(collected_bytes) < 1.1 * network.weights.nbytes
    )


def test_evicted_state_is_recomputed_before_and_after_checkpoint(spark, monkeypatch):
    monkeypatch.setattr(blocks, "PASSES_PER_CHECKPOINT", 3)
    df = spark.range(5).selectExpr("string(id) AS sample_col", "array(1D) AS features")
    with blocks.Blocks.of(df, 5, 1) as cached_blocks, blocks.DistributedPasses(
        cached_blocks, lambda: 1
    ) as passes:
        for pass_no in range(1, 5):
            summary = passes.advance(
                lambda block, state: (state * len(block["features"]),),
                lambda state, total: state + total[0],
                str,
            )
            assert summary == str(6**pass_no)
            passes.state.unpersist(blocking=True)
        assert passes.fetch(int) == 6**4
