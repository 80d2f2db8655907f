"""Test jobs against hand-computed results on small synthetic tables."""

from math import inf, nan

import pytest

from cohortlab.plans import (
    archive_charts,
    archive_markers,
    archive_scores,
    cohorts,
    panel,
    profiles,
)
from tests.helpers import write_table

PATIENTS = [f"OMXA-01-000{n}" for n in range(5)]
LINES = [
    "\t".join(
        ["id", *(f"{patient}-01" for patient in PATIENTS[:4]), f"{PATIENTS[4]}-11"]
    ),
    "WIDE\t0\t2\t4\t10\t99",
    "GAPPY\t1\tNA\t3\tNA\t99",
    "FLAT\t5\t5\tinf\t5\t99",
]
PREDICTIONS = {
    "MLP": [0, 0, 1, 1],
    "LogReg_L2": [0, 1, 1, 1],
    "Dummy_majority": [0, 0, 0, 0],
}
TABLES = {
    "expression_lines": [
        (1, line_no, "lab", text) for line_no, text in enumerate(LINES)
    ],
    "clinical_records": list(zip(range(5), PATIENTS, "XXXYY")),
    "cancer_types": [
        ("X", "", ["both"]),
        ("y", "", ["both"]),
        ("Z", "", ["both", "none"]),
    ],
    "panel_genes": [(0, "A"), (1, "B"), (2, "C"), (3, "D")],
    "panel_profiles": [("short", "X", None, [1, inf, nan]), ("void", None, None, None)],
    "model_runs": [(1, ["X", "Y"], ["A", "B"]), (2, ["Y", "Z"], ["B"])],
    "model_predictions": [
        (1, model, f"S{n}", n // 2, y_pred, None, None)
        for model, predictions in PREDICTIONS.items()
        for n, y_pred in enumerate(predictions)
    ],
    "model_weights": [
        (1, "LogReg_L2", 0, [2.0, -1.0]),
        (1, "RandomForest", 0, [0.75, 0.25]),
        (2, "LogReg_L2", 0, [-3.0]),
    ],
}
L2_F1 = (2 / 3 + 4 / 5) / 2
EXPECTED = {
    cohorts.cohort_preset_sizes: [
        ("both", False, 3, 2, 5, 2, 3),
        ("both", True, 3, 2, 4, 1, 3),
        ("none", False, 1, 0, 0, None, None),
        ("none", True, 1, 0, 0, None, None),
    ],
    profiles.gene_missingness: [
        ("FLAT", 0, 1, 0, None, None, False),
        ("GAPPY", 2, 0, 0.5, "Y", 1, False),
        ("WIDE", 0, 0, 0, None, None, True),
    ],
    profiles.top_variance_genes: [
        ("FLAT", 3, 3, 0),
        ("GAPPY", 2, 2, 2),
        ("WIDE", 1, 4, 56 / 3),
    ],
    panel.sample_missingness: [("short", "X", 2, 1, 0.5), ("void", None, 4, 0, 1)],
    archive_scores.best_model_confusion: [
        (1, "classical", 0, 0, "LogReg_L2", L2_F1, 1, 0.5),
        (1, "classical", 0, 1, "LogReg_L2", L2_F1, 1, 0.5),
        (1, "classical", 1, 0, "LogReg_L2", L2_F1, 0, 0),
        (1, "classical", 1, 1, "LogReg_L2", L2_F1, 2, 1),
        (1, "overall", 0, 0, "MLP", 1, 2, 1),
        (1, "overall", 0, 1, "MLP", 1, 0, 0),
        (1, "overall", 1, 0, "MLP", 1, 0, 0),
        (1, "overall", 1, 1, "MLP", 1, 2, 1),
    ],
    archive_markers.marker_recurrence_across_runs: [
        ("X", "A", 1, 2, 1, 1),
        ("X", "B", 1, 1, 1, 1),
        ("Y", "A", 1, 1, 2, 0.5),
        ("Y", "B", 2, 1, 2, 1),
        ("Z", "B", 1, 1, 1, 1),
    ],
    archive_charts.archive_chart_bars: [
        (1, "class_genes", 0, 1, "X", "A", -2),
        (1, "class_genes", 0, 2, "X", "B", 1),
        (1, "class_genes", 1, 1, "Y", "B", -1),
        (1, "class_genes", 1, 2, "Y", "A", 2),
        (1, "class_recall", 0, 1, "LogReg_L2", "X", 0.5),
        (1, "class_recall", 0, 2, "LogReg_L2", "Y", 1),
        (1, "classical_macro_f1", 0, 1, None, "Dummy_majority", 1 / 3),
        (1, "classical_macro_f1", 0, 2, None, "LogReg_L2", L2_F1),
        (1, "confusions", 0, 1, "LogReg_L2", "X \N{RIGHTWARDS ARROW} Y", 0.5),
        (1, "forest_genes", 0, 1, None, "B", 0.25),
        (1, "forest_genes", 0, 2, None, "A", 0.75),
        (1, "macro_f1", 0, 1, None, "Dummy_majority", 1 / 3),
        (1, "macro_f1", 0, 2, None, "LogReg_L2", L2_F1),
        (1, "macro_f1", 0, 3, None, "MLP", 1),
        (2, "class_genes", 0, 1, "Y", "B", 3),
        (2, "class_genes", 1, 1, "Z", "B", -3),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, tmp_path, job):
    for name, rows in TABLES.items():
        write_table(tmp_path, name, rows)
    actual = sorted(map(tuple, job(spark, str(tmp_path)).collect()))
    assert actual == [pytest.approx(row) for row in EXPECTED[job]]
