"""Test cohort selection and ingestion reports. All barcodes are synthetic."""

import pytest

from cohortlab import cli
from cohortlab.errors import InputError, SettingsError
from cohortlab.operators import catalogs, cohort
from cohortlab.operators.assembly import load_columns
from cohortlab.operators.sampling import class_sizes
from cohortlab.plans import cohorts, intake
from cohortlab.runtime.bounded import local_table
from cohortlab.settings import CohortSettings
from cohortlab.sources.inputs import StudyInputs
from cohortlab.sources.matrix_cache import with_resolved_types
from cohortlab.sources.tables import read_table
from cohortlab.sources.type_catalog import read_type_catalog
from tests.helpers import read_report

TYPES = ["HUGE"] * 9 + ["LARGE"] * 6 + ["MEDIUM"] * 5 + ["LESSER"] * 4


@pytest.fixture
def columns_and_labels(spark):
    patients = [f"OMXA-00-{n:04d}" for n in range(len(TYPES))]
    header = "\t".join(
        ["gene", f"{patients[0]}-11A", *(f"{patient}-01A" for patient in patients)]
    )
    lines_df = local_table(
        spark, [(1, 0, header)], "file_no bigint, line_no bigint, line_text string"
    )
    labels_df = local_table(
        spark, zip(patients, TYPES), "patient_barcode string, cancer_type string"
    )
    return catalogs.header_columns(lines_df), labels_df


def test_largest_requested_types_are_selected_before_class_cap(columns_and_labels):
    settings = CohortSettings(
        ["large", "Medium", "LESSER"], n_top_types=2, max_per_class=3
    )
    selected = cohort.select_cohort(*columns_and_labels, settings)
    assert selected.n_available == {"LARGE": 6, "MEDIUM": 5}
    assert class_sizes(selected.samples) == {"LARGE": 3, "MEDIUM": 3}
    audit_df = (
        cohort.audit_exclusions(*columns_and_labels, settings)
        .groupBy("outcome")
        .count()
    )
    assert dict(audit_df.collect()) == {
        "kept": 6,
        "over_cap": 5,
        "rare_type": 13,
        "not_primary": 1,
    }


@pytest.mark.parametrize(("primary_only", "code"), [(True, "01"), (False, "11")])
def test_earlier_normal_sample_is_selected_unless_primary_only(
    columns_and_labels, primary_only, code
):
    selected = cohort.select_cohort(
        *columns_and_labels, CohortSettings(primary_only=primary_only)
    )
    assert selected.samples.orderBy("column_no").first().sample_type_code == code
    assert selected.n_samples == selected.samples.count() == len(TYPES)


def test_require_samples_raises_on_empty_cohort(columns_and_labels):
    with pytest.raises(InputError, match="No sample column matches"):
        cohort.select_cohort(
            *columns_and_labels, CohortSettings(["OTHER"])
        ).require_samples()


def test_preset_names_are_normalised_and_error_lists_valid_presets(spark, awkward_dir):
    catalog = read_table(spark, awkward_dir, "cancer_types")
    assert cohort.resolve_cancer_types(" ALL ", catalog) == ("T0", "T1")
    with pytest.raises(SettingsError, match="valid presets are: 20, all, empty"):
        cohorts.cohort_preset_capped(spark, awkward_dir, "7")


def test_standard_presets_are_nested_and_have_expected_sizes(spark):
    catalog = read_type_catalog(spark)
    presets = [
        set(cohort.resolve_cancer_types(name, catalog))
        for name in ("5", "10", "20", "all")
    ]
    assert [len(codes) for codes in presets] == [5, 10, 20, 33]
    assert presets[0] < presets[1] < presets[2] < presets[3]


def test_sample_table_sets_type_metadata_and_reports_skipped_files(
    spark, awkward_dir, tmp_path
):
    samples_df = cohorts.cohort_sample_table(spark, awkward_dir, str(tmp_path))
    types = sorted({row.cancer_type for row in samples_df.collect()})
    assert samples_df.schema["cancer_type"].metadata == {"selected": types}
    skipped = {
        row["file_no"]: row["reason"] for row in read_report(tmp_path / "skipped_files")
    }
    assert skipped == {"0": "not_a_matrix", "5": "no_header"}


def test_rejected_sheets_report_lists_missing_header_or_column(
    spark, awkward_dir, tmp_path
):
    intake.clinical_sheet_harmonize(spark, awkward_dir, str(tmp_path))
    assert {
        row["sheet_no"]: row["lacks"]
        for row in read_report(tmp_path / "rejected_sheets")
    } == {
        "3": "type column",
        "4": "header",
        "5": "patient column",
        "6": "type column",
    }


def test_malformed_line_counts_match_file_summary(spark, awkward_dir, tmp_path):
    summary = intake.expression_file_validation(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    malformed_lines = read_report(tmp_path / "faulty_lines")
    assert (
        sum(int(row["n_bad_cells"]) for row in malformed_lines)
        == summary.n_bad_cells.sum()
        > 0
    )
    assert (
        sum(row["reason"] == "short_line" for row in malformed_lines)
        == summary.n_short.sum()
        > 0
    )
    assert len(read_report(tmp_path / "rejected_files")) == 2


def test_load_columns_raises_with_missing_column_count(spark, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "expression_lines")
    names_df = local_table(
        spark, [("control",), ("nowhere",), ("absent",)], "sample_col string"
    )
    with pytest.raises(InputError, match="2 of 3 requested columns"):
        load_columns(lines_df, names_df)
    assert load_columns(lines_df, names_df.limit(1)).profiles.first().file_no == 1


def test_preset_includes_all_types_unless_top_types_is_set(spark, large_dir):
    def parse_cohort_settings(*options):
        paths = ["--expression", "e", "--clinical", "c", "--output", "o"]
        return cli._build_cohort_settings(
            cli._build_parser().parse_args(["study", *paths, *options])
        )

    assert parse_cohort_settings("--preset", "33") == CohortSettings("33")
    assert parse_cohort_settings("--preset", "33", "--top-types", "5").n_top_types == 5
    assert parse_cohort_settings().n_top_types == 20

    inputs = StudyInputs.in_folder(large_dir)
    settings = with_resolved_types(spark, inputs, CohortSettings("33"))
    columns_df = catalogs.header_columns(inputs.lines(spark))
    selected = cohort.select_cohort(columns_df, inputs.labels(spark, "OMXA-"), settings)
    assert (len(selected.cancer_types), selected.n_samples) == (29, 882)
