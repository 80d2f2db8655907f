"""Train the study's classifiers and expose their weights as DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.arrays import array_literal
from cohortlab.models.base import (
    Classifier,
    LinearModel,
    MajorityModel,
    build_training_blocks,
)
from cohortlab.models.forest import Forest, fit_forest
from cohortlab.models.logistic import fit_logistic
from cohortlab.models.network import fit_network
from cohortlab.models.sparse_logistic import fit_sparse_logistic
from cohortlab.operators import markers
from cohortlab.operators.evaluation import NETWORK_MODEL
from cohortlab.operators.markers import FOREST_MODEL, L1_MODEL, L2_MODEL
from cohortlab.operators.preparation import ModelData, count_non_finite_features
from cohortlab.operators.profiling import item_table
from cohortlab.runtime.bounded import local_table
from cohortlab.runtime.session import run_concurrently
from cohortlab.settings import StudySettings
from cohortlab.sources.matrix_cache import Dataset
from cohortlab.sources.reports import to_single_sorted_partition

BASELINE_MODEL = "Dummy_majority"

# Treat a study as a single run so it can reuse the archive's evaluation and marker operators.
STUDY_RUN = 0


def prepare_dataset(dataset: Dataset, settings: StudySettings) -> ModelData:
    return ModelData.prepare(dataset.matrix, settings.preparation, settings.split)


def preparation_reports(dataset: Dataset, data: ModelData) -> dict[str, DataFrame]:
    """Report statistics before and after preprocessing, and the included and excluded classes."""
    n_missing, missing_fraction = dataset.gaps
    metrics = {
        "original_genes": dataset.matrix.n_genes,
        "original_missing_values": n_missing,
        "original_missing_fraction": missing_fraction,
        "genes_after_missing_variance_filter": data.preparation.n_usable,
        "selected_top_variable_genes": len(data.feature_names),
        "train_remaining_missing_values": count_non_finite_features(data.train),
        "test_remaining_missing_values": count_non_finite_features(data.test),
    }
    return {
        "model_preprocessing_report": item_table(data.matrix.spark, metrics),
        "classes": data.split.classes().coalesce(1),
        "classes_too_small": data.split.left_out().coalesce(1),
    }


def classical_models(settings: StudySettings) -> list[str]:
    """Return the names of the enabled models, excluding the neural network."""
    optional = {L1_MODEL: settings.run_l1, FOREST_MODEL: settings.run_forest}
    return [
        BASELINE_MODEL,
        L2_MODEL,
        *(name for name, enabled in optional.items() if enabled),
    ]


def fit_models(
    data: ModelData, names: Sequence[str], settings: StudySettings = StudySettings()
) -> dict[str, Classifier]:
    """Fit the named models concurrently, sharing one cached copy of the training samples."""
    class_sizes = data.train_sizes
    seed = settings.seed
    with build_training_blocks(data) as blocks:
        trainers = {
            BASELINE_MODEL: lambda: MajorityModel(class_sizes),
            L2_MODEL: lambda: fit_logistic(blocks, class_sizes),
            L1_MODEL: lambda: fit_sparse_logistic(blocks, class_sizes),
            FOREST_MODEL: lambda: fit_forest(
                data.train, class_sizes, settings.forest, seed
            ),
            NETWORK_MODEL: lambda: fit_network(
                blocks, class_sizes, settings.network, seed
            ),
        }
        return dict(
            zip(
                names,
                run_concurrently(
                    data.matrix.spark, *(trainers[name] for name in names)
                ),
            )
        )


def fit_model(
    data: ModelData, name: str, settings: StudySettings = StudySettings()
) -> Classifier:
    return fit_models(data, [name], settings)[name]


def run_table(
    spark: SparkSession, class_names: Sequence[str], feature_names: Sequence[str]
) -> DataFrame:
    schema = "run_id bigint, class_names array<string>, feature_names array<string>"
    return local_table(spark, [(STUDY_RUN, class_names, feature_names)], schema)


def weight_table(spark: SparkSession, models: Mapping[str, Classifier]) -> DataFrame:
    """Return linear model coefficients and forest feature importances, skipping other models."""
    rows = []
    for name, model in models.items():
        if isinstance(model, Forest):
            rows.append((STUDY_RUN, name, 0, model.importances()))
        elif isinstance(model, LinearModel):
            rows.extend(
                (STUDY_RUN, name, *row) for row in enumerate(model.coefficients)
            )
    schema = "run_id bigint, model_name string, row_idx bigint, weights array<double>"
    return local_table(spark, rows, schema)


def coefficient_table(data: ModelData, model: LinearModel) -> DataFrame:
    """Return ``cancer_type, gene, coef, intercept``. Binary models list only the second class."""
    per_class = local_table(
        data.matrix.spark,
        zip(
            data.class_names[-len(model.intercepts) :],
            model.coefficients,
            model.intercepts,
        ),
        "cancer_type string, coef array<double>, intercept double",
    )
    with_genes = per_class.withColumn(
        "gene", array_literal(data.feature_names, "string")
    )
    return with_genes.select(
        "cancer_type", F.inline(F.arrays_zip("gene", "coef")), "intercept"
    )


def marker_reports(
    data: ModelData, models: Mapping[str, Classifier]
) -> dict[str, DataFrame]:
    """Report candidate markers from the L2, L1 and forest models, and their overlap.

    The report for a missing model is empty.
    """
    spark = data.matrix.spark
    study_tables = weight_table(spark, models), run_table(
        spark, data.class_names, data.feature_names
    )
    l2_genes = markers.top_genes_per_class(*study_tables)
    l1_genes = markers.nonzero_genes(*study_tables)
    forest_genes = markers.forest_top_genes(*study_tables)
    overlap = markers.method_overlap(l2_genes, l1_genes, forest_genes)
    reports = {
        "top_genes_logreg_l2": to_single_sorted_partition(
            l2_genes.drop("class_idx"), "class_name", "rank"
        ),
        "nonzero_genes_logreg_l1": to_single_sorted_partition(l1_genes, "rank"),
        "top_genes_random_forest": to_single_sorted_partition(forest_genes, "rank"),
        "overlapping_top_genes": to_single_sorted_partition(
            overlap, F.desc("n_tables"), "gene"
        ),
    }
    return {name: report.drop("run_id") for name, report in reports.items()}
