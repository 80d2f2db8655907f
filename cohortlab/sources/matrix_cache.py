"""On-disk cache of cohort matrices built from raw files."""

from __future__ import annotations

import hashlib
import json
import logging
import posixpath
from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.errors import IntegrityError
from cohortlab.operators import catalogs, validation
from cohortlab.operators.assembly import PROFILE_SCHEMA, assemble_matrix
from cohortlab.operators.cohort import (
    SAMPLE_SCHEMA,
    Cohort,
    resolve_cancer_types,
    select_cohort,
)
from cohortlab.operators.matrix import ExpressionMatrix
from cohortlab.runtime.session import run_concurrently
from cohortlab.runtime.workspace import application_folder
from cohortlab.settings import CohortSettings
from cohortlab.sources import files
from cohortlab.sources.inputs import StudyInputs
from cohortlab.sources.reports import Reports
from cohortlab.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

# Bump this to invalidate cached entries when the storage layout or cell parsing rules change.
LAYOUT_VERSION = 2

# Profile rows are wide and readers buffer a whole row group, so small groups limit memory use.
PROFILE_OPTIONS = {"parquet.block.size": 32 << 20}


@dataclass(frozen=True)
class Dataset:
    """A cohort and its expression matrix."""

    cohort: Cohort
    matrix: ExpressionMatrix
    from_cache: bool = False

    @cached_property
    def gaps(self) -> tuple[int, float | None]:
        """The count and fraction of matrix cells that models treat as missing."""
        n_cells = self.cohort.n_samples * self.matrix.n_genes
        n_missing = n_cells - self.matrix.finite_cells().count()
        return n_missing, n_missing / n_cells if n_cells else None


@dataclass(frozen=True)
class MatrixCache:
    """A cache directory keyed by input files and cohort settings.

    Each entry contains the ``samples``, ``genes`` and ``profiles`` tables, and is committed only
    after all three are written and validation passes.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, cache_dir: str | None = None) -> MatrixCache:
        """Return the cache at ``cache_dir``, or an application-scoped cache by default."""
        return cls(
            spark, cache_dir or posixpath.join(application_folder(spark), "matrices")
        )

    def load(
        self,
        inputs: StudyInputs,
        settings: CohortSettings = CohortSettings(),
        rebuild: bool = False,
        on_written: Callable[[str], None] = lambda table: log.info(
            "Stored the %s", table
        ),
    ) -> Dataset:
        """Load the dataset, building it if needed. Call ``on_written`` for each table written."""
        settings = with_resolved_types(self.spark, inputs, settings)
        entry = VersionedFolder(
            self.spark, posixpath.join(self.root, self._key(inputs, settings))
        )
        if not rebuild and (cached_version := entry.latest()):
            return self._read(cached_version, from_cache=True)
        # If a concurrent job commits the entry first, the matrix built here is equivalent.
        with suppress(FileExistsError), entry.writing() as version:
            self._build(version, inputs, settings, on_written)
        return self._read(version, from_cache=False)

    def _key(self, inputs: StudyInputs, settings: CohortSettings) -> str:
        fingerprints = [
            files.fingerprint(self.spark, p)
            for p in (inputs.expression, inputs.clinical)
        ]
        payload = json.dumps(
            [LAYOUT_VERSION, fingerprints, inputs.gene_column, asdict(settings)]
        )
        return hashlib.sha256(payload.encode()).hexdigest()[:32]

    def _build(
        self,
        version: Version,
        inputs: StudyInputs,
        settings: CohortSettings,
        on_written: Callable[[str], None],
    ) -> None:
        lines = inputs.lines(self.spark)
        labels = inputs.labels(self.spark, settings.project_prefix)
        cohort, genes, _ = run_concurrently(
            self.spark,
            lambda: select_cohort(catalogs.header_columns(lines), labels, settings),
            lambda: list(catalogs.find_first_gene_positions(lines)),
            lambda: report_skipped_files(lines, Reports(self.spark, version.folder)),
        )
        matrix = assemble_matrix(
            lines, cohort.require_samples().samples, genes, cohort.n_samples
        )
        gene_table = matrix.gene_table().selectExpr("*", "gene_pos + 1 AS gene_order")
        gene_table.coalesce(1).write.parquet(version.path("genes"))
        on_written("genes")
        samples = cohort.samples.orderBy("cancer_type", "sample_col")
        profile_writer = matrix.profiles.write.options(**PROFILE_OPTIONS)
        run_concurrently(
            self.spark,
            lambda: samples.write.parquet(version.path("samples")),
            lambda: profile_writer.parquet(version.path("profiles")),
        )
        on_written("samples")
        on_written("profiles")
        version.facts.update(
            genes=genes, n_available=cohort.n_available, n_samples=cohort.n_samples
        )
        check_labels(self._read(version, from_cache=False))

    def _read(self, version: Version, from_cache: bool) -> Dataset:
        samples = self.spark.read.schema(SAMPLE_SCHEMA).parquet(version.path("samples"))
        profiles = self.spark.read.schema(PROFILE_SCHEMA).parquet(
            version.path("profiles")
        )
        cohort = Cohort(
            samples, version.facts["n_available"], version.facts["n_samples"]
        )
        return Dataset(
            cohort,
            ExpressionMatrix(profiles, tuple(version.facts["genes"])),
            from_cache,
        )


def with_resolved_types(
    spark: SparkSession, inputs: StudyInputs, settings: CohortSettings
) -> CohortSettings:
    """Return settings with the preset name or raw codes resolved to sorted upper-case codes."""
    if settings.cancer_types is None:
        return settings
    codes = resolve_cancer_types(settings.cancer_types, inputs.type_catalog(spark))
    return replace(settings, cancer_types=codes)


def report_skipped_files(lines: DataFrame, writer: Reports) -> None:
    """List files without a valid header in the ``skipped_files`` report, and warn if any exist."""
    skipped_files = validation.rejected_files(validation.file_status(lines))
    if n_skipped := writer.write_counted("skipped_files", skipped_files):
        log.warning(
            "Skipped %d expression files; see %s",
            n_skipped,
            writer.path("skipped_files"),
        )


def check_labels(dataset: Dataset) -> None:
    """Validate that the matrix's row, label and distinct sample counts equal the cohort size."""
    counts = dataset.matrix.profiles.agg(
        F.count("*"), F.count("cancer_type"), F.count_distinct("sample_col")
    ).first()
    if set(counts) != {dataset.cohort.n_samples}:
        raise IntegrityError(
            f"The cohort has {dataset.cohort.n_samples} samples, but its matrix has {counts[0]} rows"
            f" with {counts[1]} labels for {counts[2]} samples."
        )
