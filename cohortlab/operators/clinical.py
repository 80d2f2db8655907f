"""Extract patient labels from the clinical register and from spreadsheets with varying schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.errors import InputError, require_columns
from cohortlab.functions.identifiers import normalise_cancer_type, patient_barcode
from cohortlab.functions.text import WHITE_SPACE, trim_white_space
from cohortlab.runtime.joins import attach
from cohortlab.runtime.session import repartition_small_scan
from cohortlab.runtime.workspace import checkpoint
from cohortlab.settings import PROJECT_PREFIX

# Source column names that sites use for the patient and cancer type, in priority order.
PATIENT_COLUMNS = (
    "bcr_patient_barcode",
    "patient",
    "submitter_id",
    "case_submitter_id",
)
TYPE_COLUMNS = ("type", "cancer_type", "project_id", "cohort", "study")

# Number of leading non-null values to check for a barcode when inferring the patient column.
MAX_PROBE_VALUES = 20


def patient_labels(
    register: DataFrame, project_prefix: str = PROJECT_PREFIX
) -> DataFrame:
    """Return ``patient_barcode, cancer_type, row_no`` from each patient's earliest register row."""
    require_columns(register, ["row_no"], "clinical register")
    normalised = normalise_register(
        repartition_small_scan(register, "row_no"), project_prefix
    )
    return select_earliest_rows(normalised, ["patient_barcode"], "row_no")


def normalise_register(
    register: DataFrame, project_prefix: str = PROJECT_PREFIX
) -> DataFrame:
    """Normalise barcodes and cancer types, dropping rows with a null or blank barcode."""
    names = [name.strip(WHITE_SPACE) for name in register.columns]
    # Source column names may be duplicated or contain dots, so reference columns by position.
    aliases = (
        name if name == "row_no" else f"_{i}" for i, name in enumerate(register.columns)
    )
    register = register.toDF(*aliases)
    type_idx = _find_column_index(names, TYPE_COLUMNS)
    patient_idx = _find_column_index(names, PATIENT_COLUMNS)
    if patient_idx is None and type_idx is not None:
        # Blank out cancer types: they may have the project prefix and be mistaken for barcodes.
        patient_idx = _probe_register(
            register.withColumn(f"_{type_idx}", F.lit("")), project_prefix
        )
    for role, position, candidates in (
        ("cancer type", type_idx, TYPE_COLUMNS),
        ("patient", patient_idx, PATIENT_COLUMNS),
    ):
        if position is None:
            raise InputError(
                f"The clinical register has no {role} column: none of {', '.join(candidates)}"
                f" is among {', '.join(names)}."
            )
    return _normalise(
        register, register[patient_idx], register[type_idx], project_prefix, "row_no"
    )


def select_earliest_rows(
    df: DataFrame, keys: Sequence[str], order_col: str, *aggregates: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the ``cancer_type`` with the lowest ``order_col``.

    Partial aggregation runs before the shuffle, so heavily skewed keys stay cheap.
    """
    earliest = F.min(F.struct(order_col, "cancer_type"))
    return df.groupBy(*keys).agg(
        earliest["cancer_type"].alias("cancer_type"),
        earliest[order_col].alias(order_col),
        *aggregates,
    )


def detect_sheet_layouts(
    sheets: DataFrame, project_prefix: str = PROJECT_PREFIX
) -> DataFrame:
    """Detect each sheet's ``patient_column`` and ``type_column``.

    ``lacks`` holds the rejection reason, or null if the sheet is valid.
    """
    headers = sheets.where("sheet_row = 0").select(
        "sheet_no",
        F.transform("cells", lambda name: trim_white_space(name)).alias("names"),
    )
    header_matches = headers.select(
        "sheet_no",
        F.lit(True).alias("has_header"),
        _column_index_expr("names", PATIENT_COLUMNS).alias("named_column"),
        _column_index_expr("names", TYPE_COLUMNS).alias("type_column"),
    )
    unmatched = header_matches.where("named_column IS NULL").select("sheet_no")
    to_probe = attach(
        sheets.where("sheet_row > 0"), unmatched, ["sheet_no"], salt_by=["sheet_row"]
    )
    return checkpoint(
        sheets.select("sheet_no")
        .distinct()
        .join(header_matches, "sheet_no", "left")
        .join(_probe_sheets(to_probe, project_prefix), "sheet_no", "left")
        .withColumn("patient_column", F.coalesce("named_column", "probed_column"))
        .selectExpr(
            "sheet_no",
            "patient_column",
            "type_column",
            """CASE WHEN has_header IS NULL THEN 'header'
                    WHEN patient_column IS NULL AND type_column IS NULL
                        THEN 'patient and type column'
                    WHEN patient_column IS NULL THEN 'patient column'
                    WHEN type_column IS NULL THEN 'type column' END AS lacks""",
        )
    )


def harmonize_sheets(
    sheets: DataFrame, layouts: DataFrame, project_prefix: str = PROJECT_PREFIX
) -> DataFrame:
    """Return the earliest row per patient in each valid sheet, mapped to a common schema."""
    layout_cols = ["sheet_no", "patient_column", "type_column"]
    valid_layouts = layouts.where("lacks IS NULL").select(layout_cols)
    rows = attach(
        sheets.where("sheet_row > 0"),
        valid_layouts,
        ["sheet_no"],
        salt_by=["sheet_row"],
    )
    patient = F.get("cells", "patient_column")
    label = F.get("cells", "type_column")
    normalised = _normalise(
        rows, patient, label, project_prefix, "sheet_row", *layout_cols
    )
    return select_earliest_rows(
        normalised, [*layout_cols, "patient_barcode"], "sheet_row"
    ).select(
        "sheet_no",
        "patient_barcode",
        "cancer_type",
        "sheet_row",
        "patient_column",
        "type_column",
    )


def sheet_labels(sheets: DataFrame, project_prefix: str = PROJECT_PREFIX) -> DataFrame:
    """Return each patient's label from their earliest sheet. Raise if any sheet is invalid."""
    sheets = checkpoint(sheets)
    layouts = detect_sheet_layouts(sheets, project_prefix)
    if rejected := layouts.where("lacks IS NOT NULL").orderBy("sheet_no").first():
        raise InputError(f"Clinical sheet {rejected.sheet_no} has no {rejected.lacks}.")
    patients = harmonize_sheets(sheets, layouts, project_prefix)
    return select_earliest_rows(patients, ["patient_barcode"], "sheet_no")


def _normalise(
    df: DataFrame,
    patient: Column,
    label: Column,
    project_prefix: str,
    *passthrough_cols: str,
) -> DataFrame:
    barcode = patient.cast("string")
    return df.where(trim_white_space(barcode) != "").select(
        patient_barcode(barcode).alias("patient_barcode"),
        normalise_cancer_type(label.cast("string"), project_prefix).alias(
            "cancer_type"
        ),
        *passthrough_cols,
    )


def _probe_sheets(df: DataFrame, project_prefix: str) -> DataFrame:
    """Find each sheet's leftmost column with a barcode among its first non-null values.

    Spark applies the window limit before the shuffle.
    """
    column_window = Window.partitionBy("sheet_no", "position").orderBy("sheet_row")
    return (
        df.select(
            "sheet_no", "sheet_row", F.posexplode("cells").alias("position", "cell")
        )
        .where("cell IS NOT NULL")
        .withColumn("depth", F.row_number().over(column_window))
        .where(
            (F.col("depth") <= MAX_PROBE_VALUES)
            & F.col("cell").startswith(project_prefix)
        )
        .groupBy("sheet_no")
        .agg(F.min("position").alias("probed_column"))
    )


def _probe_register(register: DataFrame, project_prefix: str) -> int | None:
    cells = F.array(*(register[i].cast("string") for i in range(len(register.columns))))
    sheet = register.select(
        F.lit(1).alias("sheet_no"),
        F.col("row_no").alias("sheet_row"),
        cells.alias("cells"),
    )
    result = _probe_sheets(sheet, project_prefix).first()
    return result.probed_column if result else None


def _find_column_index(names: Sequence[str], candidates: Sequence[str]) -> int | None:
    return next((names.index(name) for name in candidates if name in names), None)


def _column_index_expr(names_col: str, candidates: Sequence[str]) -> Column:
    positions = (F.nullifzero(F.array_position(names_col, name)) for name in candidates)
    return (F.coalesce(*positions) - 1).cast("int")
