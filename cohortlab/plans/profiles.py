"""Jobs that profile the raw cohort matrix, before imputation and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import gene_statistics, profiling
from cohortlab.operators.matrix import ExpressionMatrix
from cohortlab.settings import DEFAULT_SEED, PreparationSettings
from cohortlab.sources.inputs import StudyInputs
from cohortlab.sources.matrix_cache import MatrixCache
from cohortlab.sources.reports import Reports


def dataset_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Report the matrix dimensions and missing-value statistics."""
    metrics = profiling.profile_items(_cohort_matrix(spark, data_dir, cache_dir))
    Reports.at(spark, output_dir).write_all(profiling.profile_reports(spark, metrics))
    return profiling.item_table(spark, metrics)


def gene_missingness(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    max_missing_fraction: float = PreparationSettings.max_missing_fraction,
) -> DataFrame:
    """Report each gene's missing values and the cancer type with the highest missing rate."""
    return profiling.gene_gaps(
        _cohort_matrix(spark, data_dir, cache_dir), max_missing_fraction
    )


def expression_histogram(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None, n_bins: int = 80
) -> DataFrame:
    """Compute an equal-width histogram of all finite expression values."""
    return profiling.value_histogram(_cohort_matrix(spark, data_dir, cache_dir), n_bins)


def expression_value_sample(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    size: int = 200_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a random sample of finite expression values, small enough to plot locally."""
    return profiling.sample_values(
        _cohort_matrix(spark, data_dir, cache_dir), size, seed
    )


def top_variance_genes(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None, top_n: int = 2000
) -> DataFrame:
    """Rank genes by the variance of their observed values, without imputation."""
    matrix = _cohort_matrix(spark, data_dir, cache_dir)
    ranked = gene_statistics.rank_by_variance(
        gene_statistics.gene_moments(matrix), top_n
    )
    return matrix.name_genes(ranked).select("gene", "rank", "n_present", "variance")


def _cohort_matrix(
    spark: SparkSession, data_dir: str, cache_dir: str | None
) -> ExpressionMatrix:
    return MatrixCache.at(spark, cache_dir).load(StudyInputs.in_folder(data_dir)).matrix
