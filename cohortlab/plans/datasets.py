"""Jobs that build, cache and incrementally update the cohort matrix."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import profiling
from cohortlab.operators.catalogs import COLUMN_KEY
from cohortlab.runtime.workspace import checkpoint, new_folder
from cohortlab.settings import CohortSettings
from cohortlab.sources.inputs import StudyInputs
from cohortlab.sources.matrix_cache import Dataset, MatrixCache, with_resolved_types
from cohortlab.sources.matrix_store import MatrixStore


class _SimulatedFailure(Exception):
    """Injected failure that aborts the first attempt of the cache recovery check."""


def expression_dataset_build(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    settings: CohortSettings = CohortSettings(),
    rebuild: bool = False,
) -> DataFrame:
    """Build or reuse the cohort's cached sample-by-gene matrix and summarise each sample."""
    dataset = MatrixCache.at(spark, cache_dir).load(
        StudyInputs.in_folder(data_dir), settings, rebuild
    )
    return profiling.sample_summary(dataset.matrix).select(
        "sample_col",
        "cancer_type",
        "n_genes",
        "n_missing",
        "n_infinite",
        "finite_sum",
        "top_gene",
    )


def expression_cache_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise matrix cache recovery and invalidation on the cluster's own storage.

    Attempt 1 is aborted after writing its first table, so attempt 2 must rebuild. Attempt 3 should
    be a cache hit. Attempt 4 requests 10 cancer types instead of 20 and must be a cache miss.
    """
    cache = MatrixCache(spark, new_folder(spark, "restart-drill"))
    inputs = StudyInputs.in_folder(data_dir)

    def inject_failure(table: str) -> None:
        raise _SimulatedFailure(table)

    with suppress(_SimulatedFailure):
        cache.load(inputs, CohortSettings(n_top_types=20), on_written=inject_failure)
    attempts = (
        _describe_attempt(
            attempt, cache.load(inputs, CohortSettings(n_top_types=n_types))
        )
        for attempt, n_types in ((2, 20), (3, 20), (4, 10))
    )
    return reduce(DataFrame.unionByName, attempts)


def expression_dataset_merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: CohortSettings = CohortSettings(),
) -> DataFrame:
    """Merge the files in two batches and return the cohort changes from the second batch.

    Even-numbered files are merged first. The rest are merged twice to simulate a sender retrying
    an unacknowledged delivery. The merge is idempotent, so each file is loaded exactly once.
    """
    inputs = StudyInputs.in_folder(data_dir)
    lines = inputs.lines(spark)
    labels = checkpoint(inputs.labels(spark, settings.project_prefix))
    store = MatrixStore(spark, store_dir or new_folder(spark, "matrix-store"))
    in_first_batch = F.col("file_no") % 2 == 0
    first_version = store.merge(lines.where(in_first_batch), labels, settings)
    for _ in range(2):
        store.merge(lines.where(~in_first_batch), labels, settings)
    return cohort_changes(store.cohort(first_version).samples, store.read())


def load_delivery(
    spark: SparkSession,
    inputs: StudyInputs,
    cache_dir: str | None = None,
    settings: CohortSettings = CohortSettings(),
) -> DataFrame:
    """Build or reuse the cached cohort matrix for the input files and summarise each gene."""
    return profiling.gene_summary(
        MatrixCache.at(spark, cache_dir).load(inputs, settings).matrix
    )


def merge_delivery(
    spark: SparkSession,
    inputs: StudyInputs,
    store_dir: str,
    settings: CohortSettings = CohortSettings(),
) -> DataFrame:
    """Merge a batch of files into the store at ``store_dir`` and return the cohort changes."""
    store = MatrixStore(spark, store_dir)
    settings = with_resolved_types(spark, inputs, settings)
    labels = inputs.labels(spark, settings.project_prefix)
    version = store.merge(inputs.lines(spark), labels, settings)
    current = store.read(version)
    previous = (
        store.earlier_samples(version - 1)
        if version > 1
        else current.cohort.samples.limit(0)
    )
    return cohort_changes(previous, current)


def cohort_changes(previous_samples: DataFrame, current: Dataset) -> DataFrame:
    """Label samples as added, removed or kept, with statistics for those in the current cohort."""
    join_keys = [*COLUMN_KEY, "sample_col", "cancer_type"]
    before = previous_samples.selectExpr(*join_keys, "true AS was_in")
    after = profiling.sample_summary(current.matrix).select(
        *join_keys, "n_missing", "finite_sum"
    )
    outcome = "CASE WHEN n_missing IS NULL THEN 'removed' WHEN was_in THEN 'kept' ELSE 'added' END"
    return before.join(after, join_keys, "full").selectExpr(
        *join_keys, f"{outcome} AS outcome", "n_missing", "finite_sum"
    )


def _describe_attempt(attempt: int, dataset: Dataset) -> DataFrame:
    return profiling.sample_summary(dataset.matrix).agg(
        F.lit(attempt).alias("attempt"),
        F.lit(dataset.from_cache).alias("from_cache"),
        F.count_distinct("cancer_type").alias("n_classes"),
        F.count("*").alias("n_samples"),
        F.max("n_genes").alias("n_genes"),
        F.sum("n_missing").alias("n_missing"),
        F.sum("finite_sum").alias("finite_sum"),
    )
