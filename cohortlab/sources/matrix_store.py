"""Versioned store for an incrementally loaded cohort matrix.

A new batch can change which column represents a patient and which types are the largest, so a
previously excluded column may enter the cohort later. The store therefore keeps the parsed profiles
of all columns, and each version appends only the new files' profiles and a new sample table.
Genes keep their original array index, so existing profiles are never rewritten.

Files are keyed by ``file_id``: the path for text input, or the file number for table input. Text
files are renumbered in path order whenever new ones arrive, matching a full reload.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.errors import InputError, SizeLimitError
from cohortlab.operators import catalogs
from cohortlab.operators.assembly import PROFILE_SCHEMA, assemble_unlabelled
from cohortlab.operators.cohort import SAMPLE_SCHEMA, Cohort, select_cohort
from cohortlab.operators.matrix import ExpressionMatrix
from cohortlab.runtime.bounded import MAX_GENES, collect_bounded, local_table
from cohortlab.runtime.joins import attach, broadcast_if_small
from cohortlab.runtime.session import run_concurrently
from cohortlab.runtime.workspace import checkpoint, checkpoint_with_metrics
from cohortlab.settings import CohortSettings
from cohortlab.sources.matrix_cache import PROFILE_OPTIONS, Dataset
from cohortlab.sources.versions import Version, VersionedFolder

HEADER_SCHEMA = "file_id string, file_no bigint, line_no bigint, line_text string"
BYTES_PER_MEMBER = 512


@dataclass(frozen=True)
class MatrixStore:
    """An append-only, versioned matrix store. Every committed version remains readable."""

    spark: SparkSession
    root: str

    def merge(
        self,
        lines: DataFrame,
        labels: DataFrame,
        settings: CohortSettings = CohortSettings(),
    ) -> int:
        """Ingest new files, reselect the cohort, and return the new version number.

        The result is equivalent to a full rebuild. Previously ingested files are not reparsed;
        resubmitting one with a different header raises ``InputError``.
        """
        by_path = "file_path" in lines.columns
        latest = self._versions.latest()
        metadata = latest.facts if latest else {"genes": {}, "by_path": by_path}
        if metadata["by_path"] != by_path:
            raise InputError(
                "A store holds either text files or tables of lines, not both."
            )
        lines = lines.withColumn(
            "file_id", F.expr("file_path" if by_path else "string(file_no)")
        )
        headers, n_new = _register_files(self._headers(latest), lines, by_path)

        with self._versions.writing() as version:
            version.facts.update(metadata, has_files=n_new > 0)
            columns = catalogs.header_columns(headers)
            steps = [
                lambda: self._write_cohort(
                    version, select_cohort(columns, labels, settings)
                ),
                lambda: headers.drop("is_new").write.parquet(version.path("headers")),
            ]
            if n_new:
                new_files = headers.where("is_new").select("file_id", "file_no")
                steps.append(lambda: self._write_profiles(version, lines, new_files))
            run_concurrently(self.spark, *steps)
        return version.number

    def cohort(self, version_number: int | None = None) -> Cohort:
        """Read the cohort at the given version, defaulting to the latest."""
        version = self._history(version_number)[-1]
        samples = self.spark.read.schema(SAMPLE_SCHEMA).parquet(version.path("samples"))
        return Cohort(samples, version.facts["n_available"], version.facts["n_samples"])

    def earlier_samples(self, version_number: int) -> DataFrame:
        """Return a version's samples with ``file_no`` remapped to the latest numbering."""
        old_files = self._headers(self._versions.get(version_number)).select(
            "file_id", "file_no"
        )
        latest_files = self._headers(self._versions.latest()).selectExpr(
            "file_id", "file_no AS latest_no"
        )
        samples = self.cohort(version_number).samples
        renumbered_df = attach(
            samples,
            old_files.join(latest_files, "file_id"),
            ["file_no"],
            salt_by=["column_no"],
        )
        return renumbered_df.withColumn("file_no", F.col("latest_no")).select(
            samples.columns
        )

    def read(self, version_number: int | None = None) -> Dataset:
        """Read the cohort and matrix at the given version, defaulting to the latest."""
        history = self._history(version_number)
        cohort = self.cohort(history[-1].number)
        paths = [
            version.path("profiles")
            for version in history
            if version.facts["has_files"]
        ]
        stored_profiles = self._read(paths, f"file_id string, {PROFILE_SCHEMA}")
        files = self._headers(history[-1]).select("file_id", "file_no")
        members = attach(cohort.samples, files, ["file_no"], salt_by=["column_no"])
        members = members.select("file_id", "file_no", "column_no", "cancer_type")
        members = broadcast_if_small(members, cohort.n_samples * BYTES_PER_MEMBER)
        profiles = stored_profiles.drop("file_no", "cancer_type").join(
            members, ["file_id", "column_no"]
        )
        first_seen = history[-1].facts["genes"]
        gene_to_idx = {gene: idx for idx, gene in enumerate(first_seen)}
        genes = sorted(first_seen, key=first_seen.get)
        return Dataset(
            cohort,
            ExpressionMatrix.aligned(profiles, genes, [gene_to_idx[g] for g in genes]),
        )

    @property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.root)

    def _history(self, version_number: int | None) -> list[Version]:
        history = [
            v
            for v in self._versions.all()
            if version_number is None or v.number <= version_number
        ]
        if not history or version_number not in (None, history[-1].number):
            raise InputError(
                f"The store {self.root} has no version {version_number or 'yet'}."
            )
        return history

    def _headers(self, version: Version | None) -> DataFrame:
        return self._read([version.path("headers")] if version else [], HEADER_SCHEMA)

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        if not paths:
            return local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write_cohort(self, version: Version, cohort: Cohort) -> None:
        cohort.samples.orderBy("cancer_type", "sample_col").write.parquet(
            version.path("samples")
        )
        version.facts.update(n_available=cohort.n_available, n_samples=cohort.n_samples)

    def _write_profiles(
        self, version: Version, lines: DataFrame, new_files: DataFrame
    ) -> None:
        """Write the new files' profiles and update the version metadata.

        The ``genes`` entry maps each stored gene, in array order, to its first occurrence.
        """
        lines = attach(
            lines.drop("file_no"), new_files, ["file_id"], salt_by=["line_no"]
        )
        first_seen = dict(version.facts["genes"])
        occurrences = catalogs.summarise_gene_occurrences(lines).select(
            "gene", "first.*"
        )
        file_key = "file_id" if version.facts["by_path"] else "file_no"
        positions = occurrences.join(new_files, "file_no").select(
            file_key, "line_no", "gene"
        )
        for *position, gene in sorted(collect_bounded(positions, MAX_GENES, "genes")):
            first_seen[gene] = min(position, first_seen.get(gene, position))
        if len(first_seen) > MAX_GENES:
            raise SizeLimitError(f"Found more than {MAX_GENES:,} genes.")
        matrix = assemble_unlabelled(
            lines, catalogs.header_columns(lines), list(first_seen)
        )
        profiles = attach(
            matrix.profiles, new_files, ["file_no"], salt_by=["column_no"]
        )
        profiles.write.options(**PROFILE_OPTIONS).parquet(version.path("profiles"))
        version.facts["genes"] = first_seen


def _register_files(
    existing_headers: DataFrame, lines: DataFrame, by_path: bool
) -> tuple[DataFrame, int]:
    """Return existing and incoming headers, merged with an ``is_new`` flag, and the new file count."""
    incoming_headers = lines.where("line_no = 0").selectExpr(
        "file_id", "line_text AS delivered"
    )
    headers, metrics = checkpoint_with_metrics(
        existing_headers.join(incoming_headers, "file_id", "full").selectExpr(
            "file_id",
            "0L AS line_no",
            "line_text IS NULL AS is_new",
            "line_text <> delivered AS differs",
            "coalesce(line_text, delivered) AS line_text",
        ),
        n_new=F.count_if("is_new"),
        conflict=F.expr("min(if(differs, file_id, NULL))"),
    )
    if metrics["conflict"] is not None:
        raise InputError(
            f"File {metrics['conflict']} is already stored with another header."
        )
    # The unpartitioned window processes one row per file, a list Spark already holds to plan a scan.
    file_no = (
        F.row_number().over(Window.orderBy("file_id")) if by_path else F.col("file_id")
    )
    file_numbers = headers.select("file_id", file_no.cast("bigint").alias("file_no"))
    return (
        checkpoint(headers.drop("differs").join(file_numbers, "file_id")),
        metrics["n_new"],
    )
