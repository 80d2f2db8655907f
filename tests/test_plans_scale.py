"""Test the physical plan properties that jobs need in order to scale."""

import pytest

from cohortlab.operators import validation
from cohortlab.plans import archive_markers, archive_scores, intake, panel, samples
from cohortlab.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job",
    [
        archive_markers.top_gene_overlap,
        archive_scores.confusion_matrices,
        archive_scores.roc_auc_scores,
        intake.clinical_labels_load,
        panel.scaled_matrix_cells,
        samples.proportional_sample,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, small_dir, plan_of, job
):
    plan = plan_of(job(spark, small_dir))
    for antipattern in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "BatchEvalPython",
    ):
        assert antipattern not in plan


def test_header_filter_is_pushed_down_to_text_scans(spark, small_dir, plan_of):
    plan = plan_of(
        validation.file_status(read_table(spark, small_dir, "expression_lines"))
    )
    scans = [node for node in plan.split("\n\n") if "line_text:string" in node]
    assert scans and all("EqualTo(line_no,0)" in scan for scan in scans)


def test_split_assignment_does_not_shuffle_or_read_expression_values(
    spark, small_dir, plan_of
):
    plan = plan_of(samples.stratified_train_test_split(spark, small_dir))
    assert "hashpartitioning" not in plan and "expr_values" not in plan


def test_roc_auc_shuffles_scores_once(spark, small_dir, plan_of):
    plan = plan_of(archive_scores.roc_auc_scores(spark, small_dir))
    exchanges = [node for node in plan.split("\n\n") if ") Exchange" in node]
    assert len(exchanges) <= 7 and sum("is_positive" in node for node in exchanges) == 1
