"""Cohort selection and audit jobs based on file headers and clinical labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import catalogs, cohort, profiling
from cohortlab.runtime.session import run_concurrently
from cohortlab.settings import CohortSettings
from cohortlab.sources.inputs import StudyInputs
from cohortlab.sources.matrix_cache import report_skipped_files, with_resolved_types
from cohortlab.sources.reports import Reports, to_single_sorted_partition


def cohort_sample_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CohortSettings = CohortSettings(),
) -> DataFrame:
    """Select one primary tumour sample per patient from the most frequent cancer types.

    The selected types are stored in the metadata of the ``cancer_type`` column.
    """
    lines = StudyInputs.in_folder(data_dir).lines(spark)
    selected, _ = run_concurrently(
        spark,
        lambda: cohort.select_cohort(
            *_load_cohort_inputs(spark, data_dir, settings)
        ).require_samples(),
        lambda: report_skipped_files(lines, Reports.at(spark, output_dir)),
    )
    return selected.samples.withMetadata(
        "cancer_type", {"selected": selected.cancer_types}
    )


def cohort_preset_capped(
    spark: SparkSession,
    data_dir: str,
    cancer_types: str | Sequence[str] = "20",
    max_per_class: int = 1000,
    n_top_types: int | None = None,
) -> DataFrame:
    """Select a cohort by preset or type list, downsampling classes above ``max_per_class``."""
    settings = CohortSettings(
        cancer_types, n_top_types=n_top_types, max_per_class=max_per_class
    )
    selected = cohort.select_cohort(*_load_cohort_inputs(spark, data_dir, settings))
    counts = F.broadcast(
        cohort.available_counts_by_type(selected.samples, selected.n_available)
    )
    return selected.samples.join(counts, "cancer_type").select(
        "sample_col", "patient_barcode", "cancer_type", "n_available"
    )


def cohort_preset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort size for each preset so that presets can be compared."""
    columns, labels, _ = _load_cohort_inputs(spark, data_dir, CohortSettings())
    return cohort.preset_sizes(
        columns, labels, StudyInputs.in_folder(data_dir).type_catalog(spark)
    )


def cohort_exclusion_audit(
    spark: SparkSession, data_dir: str, settings: CohortSettings = CohortSettings()
) -> DataFrame:
    """Label each input sample column with ``kept`` or the rule that excluded it."""
    return cohort.audit_exclusions(*_load_cohort_inputs(spark, data_dir, settings))


def cohort_class_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CohortSettings = CohortSettings(),
) -> DataFrame:
    """Write and return the cohort's class distribution, with full cancer type names."""
    selected = cohort.select_cohort(*_load_cohort_inputs(spark, data_dir, settings))
    type_catalog = StudyInputs.in_folder(data_dir).type_catalog(spark)
    counts = profiling.class_counts(selected.samples, selected.n_samples, type_catalog)
    Reports.at(spark, output_dir).write(
        "class_counts", to_single_sorted_partition(counts, "cancer_type")
    )
    return counts


def _load_cohort_inputs(
    spark: SparkSession, data_dir: str, settings: CohortSettings
) -> tuple[DataFrame, DataFrame, CohortSettings]:
    inputs = StudyInputs.in_folder(data_dir)
    settings = with_resolved_types(spark, inputs, settings)
    columns = catalogs.header_columns(inputs.lines(spark))
    return columns, inputs.labels(spark, settings.project_prefix), settings
