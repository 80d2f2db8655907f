"""Jobs for unsupervised exploratory analysis of the cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.geometry.layout import neighbour_map
from cohortlab.geometry.pca import fit_pca
from cohortlab.operators.preparation import summarise_features
from cohortlab.settings import PreparationSettings
from cohortlab.sources.inputs import StudyInputs
from cohortlab.sources.matrix_cache import MatrixCache
from cohortlab.sources.reports import Reports
from cohortlab.study.exploration import Exploration
from cohortlab.study.representations import MAP_COLUMNS


def eda_matrix_prepare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Write the scaled exploration matrix and return per-gene preprocessing statistics."""
    exploration = _build_exploration(spark, data_dir, cache_dir)
    features_df = exploration.points.rows
    Reports.at(spark, output_dir).write_all(
        {"eda_preprocessing_report": exploration.report()},
        {"exploration_matrix": features_df},
    )
    gene_stats = summarise_features(
        features_df, exploration.preparation, F.expr("max(scaled_value) max_scaled")
    )
    return gene_stats.selectExpr(
        *("gene", "rank", "n_missing AS n_filled"),
        *("median", "variance", "mean", "scale", "max_scaled"),
    )


def eda_pca_map(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Project the samples onto the first two principal components."""
    points = _build_exploration(spark, data_dir, cache_dir).points
    return fit_pca(points, 2).map(points).select(*MAP_COLUMNS, "ratio1", "ratio2")


def eda_neighbour_map(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Compute a UMAP-style embedding from each sample's 15 nearest neighbours."""
    return neighbour_map(
        _build_exploration(spark, data_dir, cache_dir).points, "umap"
    ).select(*MAP_COLUMNS)


def eda_tsne_map(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Compute a t-SNE embedding with a perplexity of up to 30 and 1,000 iterations."""
    return neighbour_map(
        _build_exploration(spark, data_dir, cache_dir).points, "tsne"
    ).select(*MAP_COLUMNS)


def _build_exploration(
    spark: SparkSession, data_dir: str, cache_dir: str | None
) -> Exploration:
    dataset = MatrixCache.at(spark, cache_dir).load(StudyInputs.in_folder(data_dir))
    return Exploration.of(dataset, PreparationSettings())
