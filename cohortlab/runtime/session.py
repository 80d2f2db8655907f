"""Spark session setup, configuration and parallelism helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.runtime.workspace import checkpoint

RECOMMENDED_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_STEPS = 8
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("cohortlab")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_OPTIONS, **(options or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, option: str, value: str) -> Iterator[None]:
    """Temporarily override a session option for queries started inside the ``with`` block."""
    previous_value = spark.conf.get(option)
    spark.conf.set(option, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(option, previous_value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 1 MB, unless a limit is already configured.

    By default, a batch of wide rows can reach 64 MB. A worker needs many times that much memory to
    process it, and its output can fill the socket while the next batch blocks the other direction.
    The option stays set because results are evaluated lazily, after the job function has returned.
    """
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, BATCH_BYTES)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the application can run concurrently."""
    return spark.sparkContext.defaultParallelism


def choose_task_count(spark: SparkSession, preferred: int, required: int) -> int:
    """Round the task count ``required`` by memory limits up to a whole number of task waves.

    Each wave has ``preferred`` tasks, capped at one per core but never fewer than two.
    """
    tasks_per_wave = max(2, min(preferred, task_slots(spark)))
    return tasks_per_wave * max(1, math.ceil(required / tasks_per_wave))


def repartition_small_scan(
    df: DataFrame, *keys: str, many_passes: bool = False
) -> DataFrame:
    """Repartition a scan by ``keys`` if it would leave at least half of the cores idle.

    This happens with a few small, gzipped or single-row-group files. Large scans are unchanged.
    With ``many_passes``, the repartitioned data is checkpointed so the slow scan runs only once.
    """
    slots = task_slots(df.sparkSession)
    n_partitions = df.rdd.getNumPartitions()
    if slots / 2 < n_partitions <= 2 * slots:
        n_partitions = df.select(F.spark_partition_id()).distinct().count()
    if n_partitions > slots / 2:
        return df
    repartitioned = df.repartition(slots, *keys)
    return checkpoint(repartitioned) if many_passes else repartitioned


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in threads, overlapping their short Spark jobs to reduce idle time."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
