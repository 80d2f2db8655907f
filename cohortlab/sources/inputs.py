"""Input locations and readers for a study's raw data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortlab.errors import require_columns
from cohortlab.operators import catalogs, clinical
from cohortlab.sources.delimited import read_clinical_files, read_expression_files
from cohortlab.sources.tables import table_path
from cohortlab.sources.type_catalog import read_type_catalog
from cohortlab.sources.workbooks import read_workbooks


@dataclass(frozen=True)
class StudyInputs:
    """Input paths or glob patterns. The format is inferred from the file extension.

    ``expression`` is a Parquet table of lines, or tab-separated files, plain or gzip.
    ``clinical`` is a Parquet table of clinical records, or ``.csv``, ``.tsv`` or ``.xlsx`` files.
    ``cancer_types`` is a Parquet table of full names and presets overriding the standard catalog.
    ``gene_column`` names the gene ID column in the expression files; it defaults to the first.
    """

    expression: str
    clinical: str
    cancer_types: str | None = None
    gene_column: str | None = None

    @classmethod
    def in_folder(cls, data_dir: str) -> StudyInputs:
        names = ("expression_lines", "clinical_records", "cancer_types")
        return cls(*(table_path(data_dir, name) for name in names))

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the numbered lines of all expression files."""
        if _has_suffix(self.expression, ".parquet"):
            lines = spark.read.parquet(self.expression)
            require_columns(
                lines, ["file_no", "line_no", "line_text"], "table of expression lines"
            )
        else:
            lines = read_expression_files(spark, self.expression)
        return (
            catalogs.move_gene_column_first(lines, self.gene_column)
            if self.gene_column
            else lines
        )

    def labels(self, spark: SparkSession, project_prefix: str) -> DataFrame:
        """Read the clinical data and return one cancer type label per patient."""
        if _has_suffix(self.clinical, ".xlsx"):
            return clinical.sheet_labels(
                read_workbooks(spark, self.clinical), project_prefix
            )
        if _has_suffix(self.clinical, ".parquet"):
            clinical_df = spark.read.parquet(self.clinical)
        else:
            separator = "\t" if _has_suffix(self.clinical, ".tsv") else ","
            clinical_df = read_clinical_files(spark, self.clinical, separator)
        return clinical.patient_labels(clinical_df, project_prefix)

    def type_catalog(self, spark: SparkSession) -> DataFrame:
        return read_type_catalog(spark, self.cancer_types)


def _has_suffix(path: str, suffix: str) -> bool:
    return path.lower().rstrip("/").removesuffix(".gz").endswith(suffix)
