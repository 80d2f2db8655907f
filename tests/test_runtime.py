"""Test size limits, skew-safe joins, cached blocks and the shared working directory."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from cohortlab.errors import SettingsError, SizeLimitError
from cohortlab.runtime import blocks, joins, workspace
from cohortlab.runtime.bounded import collect_bounded
from cohortlab.runtime.session import run_concurrently


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(SizeLimitError, match="more than 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


def test_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = session.range(0, 9000, 2).selectExpr("id AS key", "id + 1 AS found")
    joined_df = joins.attach(
        df, lookup_df, ["key"], salt_by=["id"], how="left", lookup_bytes=1 << 40
    )
    assert sorted(joined_df.collect(), key=str) == sorted(
        df.join(lookup_df, "key", "left").collect(), key=str
    )
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 9000 / 5


def test_block_tree_reduce_is_correct_before_and_after_cache_eviction(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_BLOCK_CELLS", 10)
    monkeypatch.setattr(blocks, "REDUCE_FAN_IN", 3)
    df = spark.range(60).selectExpr(
        "string(id) AS sample_col", "array(1D, id) AS features"
    )
    with blocks.Blocks.of(df, 60, 2) as cached_blocks:
        assert cached_blocks.n_blocks == 12
        for _ in range(2):
            (sums,) = cached_blocks.total(
                lambda block, factor: (factor * block["features"].sum(axis=0),), 2
            )
            np.testing.assert_array_equal(sums, [120, 3540])
            cached_blocks.rdd.unpersist(blocking=True)


def test_aggregating_many_blocks_collects_only_final_total(spark, monkeypatch):
    def spy_collect(rdd, collect=RDD.collect):
        collected.extend(values := collect(rdd))
        return values

    collected = []
    monkeypatch.setattr(blocks, "MAX_BLOCK_CELLS", 6)
    monkeypatch.setattr(RDD, "collect", spy_collect)
    df = spark.range(60).selectExpr(
        "string(id) AS sample_col", "array(1D, id) AS features"
    )
    with blocks.Blocks.of(df, 60, 2) as cached_blocks:
        (sums,) = cached_blocks.total(lambda block: (block["features"].sum(axis=0),))
    assert sums.tolist() == [60, 1770] and len(collected) == 1


def test_large_blocks_are_processed_in_chunks_unless_requested_whole(spark):
    def describe_block(block):
        return [
            (
                block["features"].nbytes,
                block["id"].tolist(),
                block["features"][:, -1].tolist(),
            )
        ]

    df = spark.range(6000).selectExpr(
        "id", "string(id) AS sample_col", "array_repeat(float(id), 2000) AS features"
    )
    with blocks.Blocks.of(df, 6000, 2000) as cached_blocks:
        sizes, ids, values = zip(
            *cached_blocks.total(describe_block, combine=lambda a, b: a + b)
        )
        assert (
            max(sizes) < 5e6
            and ids == values
            and sorted(sum(ids, [])) == [*range(6000)]
        )
        _, _, block_values = zip(
            *cached_blocks.whole().total(describe_block, combine=lambda a, b: a + b)
        )
        assert len(block_values) == cached_blocks.n_blocks and sum(
            block_values, []
        ) == sum(ids, [])


def test_application_folder_uses_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.application_folder(session) == "hdfs:///shared/cohortlab-app-1"
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        workspace.application_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
