"""Stage large intermediate tables in shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortlab.runtime.session import configured
from cohortlab.runtime.workspace import new_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame, str], DataFrame]


def stage(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared folder and read it back.

    Unlike a checkpoint, the table supports column pruning. Its upstream shuffles are no longer
    needed, so Spark is asked to delete their files immediately instead of on garbage collection.
    """
    return _write_and_reload(df, new_folder(df.sparkSession, label), compression)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a :func:`stage` function for temporary tables.

    The tables are deleted when the block exits and must not be read afterwards.
    """
    temp_folders: list[str] = []

    def stage_temp_table(df: DataFrame, label: str) -> DataFrame:
        table = _write_and_reload(df, folder := new_folder(spark, label))
        temp_folders.append(folder)
        return table

    try:
        yield stage_temp_table
    finally:
        for folder in temp_folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_reload(
    df: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    with configured(df.sparkSession, SHUFFLE_CLEANUP, "true"):
        df.write.mode("errorifexists").parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
