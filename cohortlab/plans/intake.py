"""Ingestion and validation jobs that run before cohort selection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import catalogs, clinical, validation
from cohortlab.operators.assembly import assemble_unlabelled
from cohortlab.runtime.joins import attach
from cohortlab.runtime.session import run_concurrently, task_slots
from cohortlab.runtime.workspace import checkpoint, checkpoint_with_metrics
from cohortlab.settings import PROJECT_PREFIX
from cohortlab.sources.reports import Reports
from cohortlab.sources.tables import read_table

log = logging.getLogger(__name__)


def clinical_labels_load(
    spark: SparkSession, data_dir: str, project_prefix: str = PROJECT_PREFIX
) -> DataFrame:
    """Return the barcode and cancer type from each patient's earliest clinical record."""
    return clinical.patient_labels(
        read_table(spark, data_dir, "clinical_records"), project_prefix
    )


def clinical_sheet_harmonize(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    project_prefix: str = PROJECT_PREFIX,
) -> DataFrame:
    """Map other sites' sheets to a common schema and report any missing a required column."""
    sheets = read_table(spark, data_dir, "clinical_sheets")
    layouts = clinical.detect_sheet_layouts(sheets, project_prefix)
    rejected = layouts.where("lacks IS NOT NULL").select("sheet_no", "lacks")
    Reports.at(spark, output_dir).write("rejected_sheets", rejected)
    return clinical.harmonize_sheets(sheets, layouts, project_prefix)


def sample_header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sample columns of all expression files with their parsed barcodes."""
    return catalogs.header_columns(read_table(spark, data_dir, "expression_lines"))


def gene_name_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gene symbols of all expression files in matrix order."""
    return catalogs.build_gene_catalog(read_table(spark, data_dir, "expression_lines"))


def expression_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count errors per file and write rejected files and invalid lines for the data provider."""
    lines = read_table(spark, data_dir, "expression_lines")
    invalid_lines = checkpoint(validation.faulty_lines(lines))
    rejected = validation.rejected_files(validation.file_status(lines))
    Reports.at(spark, output_dir).write_all(
        {"rejected_files": rejected, "faulty_lines": invalid_lines}
    )
    return validation.file_summary(lines, invalid_lines)


def requested_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each request's sample columns exist, using only the file headers."""
    return validation.check_requests(_resolved_requests(spark, data_dir))


def expression_subset_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return long-format expression values for accepted requests and report rejected requests.

    Each sample column is parsed once, even if several requests reference it.
    """
    lines = read_table(spark, data_dir, "expression_lines")
    resolved, genes = run_concurrently(
        spark,
        lambda: checkpoint(_resolved_requests(spark, data_dir)),
        lambda: list(catalogs.find_first_gene_positions(lines)),
    )
    rejected = (
        validation.check_requests(resolved).where("NOT accepted").drop("accepted")
    )
    writer = Reports.at(spark, output_dir)
    if n_rejected := writer.write_counted("refused_requests", rejected):
        log.warning(
            "Refused %d requests; see %s", n_rejected, writer.path("refused_requests")
        )
    accepted = attach(
        resolved.dropna(),
        rejected.select("request_id"),
        ["request_id"],
        salt_by=["sample_col"],
        how="left_anti",
        lookup_bytes=32 * n_rejected,
    )
    matrix = assemble_unlabelled(lines, accepted.drop("request_id").distinct(), genes)
    profiles, metrics = checkpoint_with_metrics(
        matrix.profiles.select("sample_col", "expr_values"),
        bytes=F.expr(
            "ifnull(sum(octet_length(sample_col) + 5 * size(expr_values)), 0)"
        ),
    )
    accepted = accepted.repartition(task_slots(spark), "request_id", "sample_col")
    request_profiles = attach(
        accepted,
        profiles,
        ["sample_col"],
        salt_by=["request_id"],
        lookup_bytes=metrics["bytes"],
    )
    cells = matrix.with_profiles(request_profiles).cells("request_id", "sample_col")
    return matrix.name_genes(cells).select(
        "request_id", "sample_col", "gene", "expr_value"
    )


def _resolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "sample_requests")
    return validation.resolve_requests(requests, sample_header_catalog(spark, data_dir))
