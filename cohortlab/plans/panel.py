"""Jobs that profile, clean and scale the gene panel, a tall matrix with few genes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import gene_statistics, profiling
from cohortlab.operators.matrix import ExpressionMatrix
from cohortlab.operators.preparation import ModelData, Preparation
from cohortlab.runtime.session import repartition_small_scan
from cohortlab.settings import PreparationSettings
from cohortlab.sources.model_store import ModelStore
from cohortlab.sources.tables import read_table

# Panel genes are preselected, so skip top-N selection and use every usable gene as a feature.
PANEL_PREPARATION = PreparationSettings(top_n_genes=None)


def sample_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and infinite values per sample to identify failed assays."""
    return profiling.sample_summary(read_panel(spark, data_dir)).select(
        "sample_col", "cancer_type", "n_missing", "n_infinite", "missing_fraction"
    )


def gene_medians_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each gene's median in a single pass."""
    panel = read_panel(spark, data_dir)
    medians = gene_statistics.approximate_medians(panel, rank_error)
    all_genes = panel.gene_table().join(medians, "gene_pos", "left")
    return all_genes.select("gene", "n_present", "median").fillna(0, "n_present")


def clean_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop high-missingness and constant genes, and impute remaining missing values with medians.

    Medians are computed over all samples, so the result is suitable for descriptive analysis but
    would cause data leakage in model training.
    """
    panel = read_panel(spark, data_dir, many_passes=True)
    cells = Preparation.fit(panel, PANEL_PREPARATION).cells(panel, "sample_col")
    return cells.select("sample_col", "gene", "expr_value", "filled")


def train_gene_parameters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit per-gene filter, imputation and scaling parameters on the training set and save them."""
    store = ModelStore.at(spark, output_dir)
    store.save_preparation(prepare_panel(spark, data_dir).preparation)
    return store.load_preparation().parameters.drop("gene_pos", "n_missing")


def scaled_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale all samples using parameters fitted on the training set."""
    data = prepare_panel(spark, data_dir)
    cells = data.preparation.cells(data.matrix, "sample_col", "subset")
    return cells.select("sample_col", "gene", "subset", "scaled_value")


def read_panel(
    spark: SparkSession, data_dir: str, many_passes: bool = False
) -> ExpressionMatrix:
    """Read the panel profiles as an expression matrix aligned to the panel's genes."""
    profiles = read_table(spark, data_dir, "panel_profiles").drop("assayed_at")
    profiles = repartition_small_scan(profiles, "sample_col", many_passes=many_passes)
    return ExpressionMatrix.from_panel(
        profiles, read_table(spark, data_dir, "panel_genes")
    )


def prepare_panel(spark: SparkSession, data_dir: str) -> ModelData:
    """Read, split and preprocess the panel for model training."""
    return ModelData.prepare(
        read_panel(spark, data_dir, many_passes=True), PANEL_PREPARATION
    )
