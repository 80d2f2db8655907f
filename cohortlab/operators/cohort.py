"""Select the cohort from header columns and patient labels, without reading expression values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.errors import InputError, SettingsError
from cohortlab.functions.identifiers import PRIMARY_TUMOUR_CODE
from cohortlab.functions.text import upper_case
from cohortlab.operators.catalogs import COLUMN_KEY
from cohortlab.operators.sampling import filter_by_rank_ranges
from cohortlab.runtime.bounded import MAX_CLASSES, collect_bounded, local_table
from cohortlab.runtime.joins import attach
from cohortlab.runtime.workspace import checkpoint
from cohortlab.settings import CohortSettings

SAMPLE_SCHEMA = (
    "sample_col string, sample_barcode string, patient_barcode string, sample_type_code string,"
    " cancer_type string, file_no bigint, column_no int"
)
SAMPLE_COLUMNS = [column.split()[0] for column in SAMPLE_SCHEMA.split(",")]


@dataclass(frozen=True)
class Cohort:
    """The selected sample columns and the uncapped sample count per selected cancer type."""

    samples: DataFrame
    n_available: dict[str, int]
    n_samples: int

    @property
    def cancer_types(self) -> list[str]:
        return sorted(self.n_available)

    def require_samples(self) -> Cohort:
        """Return this cohort, or raise ``InputError`` if it is empty."""
        if not self.n_samples:
            raise InputError(
                "No sample column matches a labelled patient under the cohort settings."
                " Do the expression files and the clinical records belong together?"
            )
        return self


def resolve_cancer_types(
    requested: str | Sequence[str] | None, type_catalog: DataFrame
) -> tuple[str, ...] | None:
    """Resolve a preset name or a list of codes to sorted, upper-case cancer type codes."""
    if requested is None:
        return None
    if not isinstance(requested, str):
        return tuple(sorted({code.upper() for code in requested}))
    members = collect_bounded(
        preset_members(type_catalog), MAX_CLASSES, "preset members"
    )
    codes = {
        code for preset, code in members if preset.lower() == requested.strip().lower()
    }
    if not codes:
        valid_presets = ", ".join(sorted({preset for preset, _ in members})) or "none"
        raise SettingsError(
            f"There is no preset {requested!r}. The valid presets are: {valid_presets}."
        )
    return tuple(sorted(codes))


def preset_members(type_catalog: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``preset`` and ``cancer_type``."""
    members = type_catalog.select(F.explode("presets"), upper_case("code"))
    return members.toDF("preset", "cancer_type").where("preset IS NOT NULL").distinct()


def select_cohort(
    columns: DataFrame, labels: DataFrame, settings: CohortSettings
) -> Cohort:
    """Keep one labelled column per patient, select the most frequent types, then cap each type.

    Types are ranked first because capping would hide their true sizes. A preset name in
    ``settings`` must already be resolved to codes.
    """
    if isinstance(settings.cancer_types, str):
        raise SettingsError("Resolve the preset name with resolve_cancer_types first.")
    labelled = labels.where("cancer_type IS NOT NULL")
    if settings.cancer_types is not None:
        codes = [code.upper() for code in settings.cancer_types]
        labelled = labelled.where(F.col("cancer_type").isin(codes))
    # Labels are per patient, so it is safe to deduplicate by patient before the join.
    deduplicated = _first_column_per_patient(columns.where(_is_eligible(settings)))
    candidates = checkpoint(
        deduplicated.join(labelled, "patient_barcode").select(SAMPLE_COLUMNS)
    )

    counts = candidates.groupBy("cancer_type").count()
    if settings.n_top_types is not None:
        counts = counts.orderBy(F.desc("count"), "cancer_type").limit(
            settings.n_top_types
        )
    sizes = dict(collect_bounded(counts, MAX_CLASSES, "cancer types"))

    cap = settings.max_per_class
    if cap is None or cap >= max(sizes.values(), default=0):
        samples = candidates.join(
            F.broadcast(available_counts_by_type(candidates, sizes)), "cancer_type"
        )
    else:
        ranges = [(name, 1, cap) for name in sizes]
        samples = filter_by_rank_ranges(
            candidates, "sample_col", sizes, ranges, settings.seed
        )
    n_samples = sum(min(size, cap or size) for size in sizes.values())
    return Cohort(samples.select(SAMPLE_COLUMNS), sizes, n_samples)


def available_counts_by_type(
    samples: DataFrame, n_available: dict[str, int]
) -> DataFrame:
    """Build a ``cancer_type, n_available`` lookup table to join to the samples."""
    schema = "cancer_type string, n_available bigint"
    return local_table(samples.sparkSession, n_available.items(), schema)


def audit_exclusions(
    columns: DataFrame, labels: DataFrame, settings: CohortSettings
) -> DataFrame:
    """Tag each header column with the first exclusion rule it matches, or with ``kept``."""
    cohort = select_cohort(columns, labels, settings)
    position = F.struct(*COLUMN_KEY)
    selected_patients = cohort.samples.selectExpr("patient_barcode", "true AS kept")
    patients = (
        columns.groupBy("patient_barcode")
        .agg(F.min(F.when(_is_eligible(settings), position)).alias("first"))
        .join(
            labels.selectExpr("patient_barcode", "cancer_type", "true listed"),
            "patient_barcode",
        )
        .join(selected_patients, "patient_barcode", "left")
    )
    outcome = (
        F.when(F.col("listed").isNull(), "no_clinical_record")
        .when(F.col("cancer_type").isNull(), "no_label")
        .when(~_is_eligible(settings), "not_primary")
        .when(position != F.col("first"), "repeat_patient")
        .when(F.col("kept"), "kept")
        .when(F.col("cancer_type").isin(cohort.cancer_types), "over_cap")
        .otherwise("rare_type")
    )
    enriched = attach(
        columns, patients, ["patient_barcode"], salt_by=COLUMN_KEY, how="left"
    )
    return enriched.select(
        *COLUMN_KEY, "sample_col", "cancer_type", outcome.alias("outcome")
    )


def preset_sizes(
    columns: DataFrame, labels: DataFrame, type_catalog: DataFrame
) -> DataFrame:
    """Compute the cohort size for each preset, with and without the primary-tumour filter."""
    counts_by_type = (
        columns.groupBy("patient_barcode")
        .agg(
            F.bool_or(F.col("sample_type_code") == PRIMARY_TUMOUR_CODE).alias(
                "has_primary"
            )
        )
        .join(labels, "patient_barcode")
        .groupBy("cancer_type")
        .agg(F.count("*").alias("n_any"), F.count_if("has_primary").alias("n_primary"))
    )
    class_size = F.expr("nullifzero(if(primary_only, n_primary, n_any))")
    return (
        preset_members(type_catalog)
        .join(counts_by_type, "cancer_type", "left")
        .selectExpr("*", "explode(array(true, false)) AS primary_only")
        .groupBy("preset", "primary_only")
        .agg(
            F.count("*").alias("n_listed"),
            F.count(class_size).alias("n_classes"),
            F.zeroifnull(F.sum(class_size)).alias("n_samples"),
            F.min(class_size).alias("smallest_class"),
            F.max(class_size).alias("largest_class"),
        )
    )


def _is_eligible(settings: CohortSettings) -> Column:
    is_primary = F.col("sample_type_code").eqNullSafe(PRIMARY_TUMOUR_CODE)
    return is_primary if settings.primary_only else F.lit(True)


def _first_column_per_patient(columns: DataFrame) -> DataFrame:
    column_struct = F.struct(
        "file_no", "column_no", "sample_col", "sample_barcode", "sample_type_code"
    )
    earliest = columns.groupBy("patient_barcode").agg(
        F.min(column_struct).alias("first")
    )
    return earliest.select("patient_barcode", "first.*")
