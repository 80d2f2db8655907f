"""The application's place in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortlab.errors import SettingsError


def application_folder(spark: SparkSession) -> str:
    """Return this application's working directory, which is accessible to all executors."""
    return posixpath.join(
        _shared_folder(spark), f"cohortlab-{spark.sparkContext.applicationId}"
    )


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application's working directory."""
    return posixpath.join(
        application_folder(spark), f"{prefix}-{uuid.uuid4().hex[:12]}"
    )


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared directory for reliable checkpoints, unless a directory is already set."""
    folder = _shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the rows to a reliable checkpoint that survives executor failure."""
    enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Run :func:`checkpoint`, then immediately delete the upstream shuffle files."""
    checkpointed = checkpoint(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint` and return its result with aggregates observed during the write."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return checkpoint(rows.observe(observation, *metric_exprs)), observation.get


def write_and_count(write: Callable[[DataFrame], None], rows: DataFrame) -> int:
    """Write the rows and return the row count, without a second pass."""
    observation = Observation()
    write(rows.observe(observation, F.count("*").alias("n_rows")))
    return observation.get["n_rows"]


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.split("[")[0] != "local":
        raise SettingsError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlab-"))
    return context.getCheckpointDir()
