"""Test evaluation metrics against known values, and round-trip the exported reports."""

import numpy as np
import pytest
from cohortlab.operators import evaluation
from cohortlab.plans import archive_scores
from cohortlab.runtime.bounded import local_table
from cohortlab.sources.reports import Reports
from cohortlab.study.training import STUDY_RUN, run_table
from tests.helpers import assert_same_rows

SCHEMA = (
    "run_id bigint, model_name string, sample_col string, y_true int, y_pred int,"
    " y_proba array<double>"
)


def make_prediction_log(spark, y_true, y_pred, y_proba=None):
    rows = zip(y_true, y_pred, [None] * len(y_true) if y_proba is None else y_proba)
    return local_table(
        spark, [(STUDY_RUN, "M", str(n), *row) for n, row in enumerate(rows)], SCHEMA
    )


def test_predicted_only_class_is_included_only_in_macro_averages(spark):
    run_df = run_table(spark, list("ABCD"), [])
    counts_df = evaluation.confusion_counts(
        make_prediction_log(spark, [0, 0, 0, 1], [0, 0, 2, 1]), run_df
    )
    metrics = evaluation.model_metrics(counts_df).first()
    assert metrics.balanced_accuracy == pytest.approx((2 / 3 + 1) / 2)
    assert metrics.macro_recall == pytest.approx((2 / 3 + 1 + 0) / 3)
    assert metrics.weighted_f1 == pytest.approx((3 * 0.8 + 1) / 4)
    macro_row = (
        evaluation.classification_reports(counts_df, run_df).where("row_no = 5").first()
    )
    assert macro_row.recall == pytest.approx((2 / 3 + 1) / 4)


def test_metrics_match_reference_for_twenty_class_confusion_matrix(spark):
    # Random forest results: true positives per class, errors as {true: {predicted: count}}, metrics.
    tp = [
        80,
        197,
        55,
        89,
        26,
        101,
        105,
        53,
        102,
        72,
        100,
        88,
        61,
        34,
        36,
        99,
        50,
        80,
        100,
        104,
    ]
    errors = {
        0: {10: 1, 16: 1},
        1: {2: 1, 5: 1, 16: 1},
        2: {1: 2, 5: 1, 19: 3},
        3: {0: 1},
        4: {5: 1, 17: 10},
        5: {11: 1, 16: 2},
        6: {7: 1, 16: 1},
        7: {0: 1, 6: 4},
        8: {16: 1},
        9: {7: 1, 16: 1},
        10: {0: 2, 11: 1},
        11: {0: 1, 2: 1, 5: 1, 10: 9},
        13: {17: 1},
        16: {1: 1, 17: 1},
        17: {4: 3},
        18: {19: 1},
        19: {1: 1, 16: 1},
    }
    expected = [
        0.964539,
        0.955114,
        0.962652,
        0.955114,
        0.957724,
        0.965556,
        0.964539,
        0.964268,
    ]
    rows = (
        errors.get(label, {}) | {label: n_correct} for label, n_correct in enumerate(tp)
    )
    pairs = [
        (t, p)
        for t, row in enumerate(rows)
        for p, count in row.items()
        for _ in range(count)
    ]
    run_df = run_table(spark, [f"T{n}" for n in range(20)], [])
    counts_df = evaluation.confusion_counts(
        make_prediction_log(spark, *zip(*pairs)), run_df
    )
    metrics_df = evaluation.model_metrics(counts_df)
    assert metrics_df.select(evaluation.METRICS).first() == pytest.approx(
        expected, abs=1e-6
    )


def test_exported_reports_match_job_output(spark, awkward_dir, tmp_path):
    for _ in range(2):
        archive_scores.evaluation_report_export(spark, awkward_dir, str(tmp_path))
    for name in (
        "confusion_matrices",
        "classification_reports",
        "per_class_accuracy",
        "top_confusion_pairs",
    ):
        expected_df = getattr(archive_scores, name)(spark, awkward_dir)
        exported_df = Reports(spark, str(tmp_path)).read(name, expected_df.schema)
        assert_same_rows(exported_df.toArrow(), expected_df.toArrow())
