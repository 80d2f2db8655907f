"""Helpers for building small test tables and comparing results."""

import csv
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cohortlab.operators.matrix import ExpressionMatrix
from cohortlab.runtime.bounded import local_table

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
TIME = pa.timestamp("us")
TEXTS = pa.list_(TEXT)
FLOATS = pa.list_(pa.float32())
DOUBLES = pa.list_(pa.float64())
SCHEMAS = {
    "expression_lines": dict(file_no=LONG, line_no=LONG, centre=TEXT, line_text=TEXT),
    "clinical_records": dict(row_no=LONG, bcr_patient_barcode=TEXT, cancer_type=TEXT),
    "clinical_sheets": dict(sheet_no=LONG, sheet_row=LONG, cells=TEXTS),
    "cancer_types": dict(code=TEXT, full_name=TEXT, presets=TEXTS),
    "sample_requests": dict(request_id=LONG, sample_col=TEXT),
    "panel_genes": dict(gene_pos=LONG, gene=TEXT),
    "panel_profiles": dict(
        sample_col=TEXT, cancer_type=TEXT, assayed_at=TIME, expr_values=FLOATS
    ),
    "model_runs": dict(run_id=LONG, class_names=TEXTS, feature_names=TEXTS),
    "model_predictions": dict(
        run_id=LONG,
        model_name=TEXT,
        sample_col=TEXT,
        y_true=INT,
        y_pred=INT,
        y_proba=DOUBLES,
        scored_at=TIME,
    ),
    "model_weights": dict(run_id=LONG, model_name=TEXT, row_idx=LONG, weights=DOUBLES),
    "space_points": dict(
        run_id=LONG, space_name=TEXT, sample_col=TEXT, cancer_type=TEXT, coords=FLOATS
    ),
}


def write_table(folder, name, rows):
    records = [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))
    pq.write_table(table, Path(folder) / f"{name}.parquet")


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(conn.sql(sql))


def assert_same_rows(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and using a tolerance for floats."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        np.testing.assert_array_equal(
            actual[name].to_numpy(), expected[name].to_numpy(), name
        )
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        left = actual[name].to_numpy()
        right = expected[name].to_numpy()
        np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-10, err_msg=name)


def read_report(folder):
    """Read the rows of a CSV report as dictionaries of strings, in file order."""
    rows = []
    for part in sorted(Path(folder).glob("*.csv")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def sample_names(count):
    return [f"S{index:05d}" for index in range(count)]


def make_expression_matrix(spark, values, labels):
    """Build a multi-partition ``ExpressionMatrix`` from a NumPy array."""
    values = np.asarray(values, np.float32)
    rows = zip(sample_names(len(values)), labels, values.tolist())
    profiles = local_table(
        spark, rows, "sample_col string, cancer_type string, expr_values array<float>"
    )
    return ExpressionMatrix(
        profiles, tuple(f"G{index}" for index in range(values.shape[1]))
    )


def make_gaussian_blobs(class_sizes, width, separation, seed=0):
    """Generate Gaussian clusters around random centres and return the points and string labels."""
    rng = np.random.default_rng(seed)
    classes = np.repeat(np.arange(len(class_sizes)), class_sizes)
    centres = rng.normal(0, separation, (len(class_sizes), width))
    return centres[classes] + rng.normal(size=(len(classes), width)), [
        f"T{c:02d}" for c in classes
    ]


def pairwise_distances(points):
    points = np.asarray(points, np.float64)
    return np.stack([np.sqrt(((points - point) ** 2).sum(axis=1)) for point in points])


def knn_label_purity(points, labels, k=10):
    """Return the mean fraction of each point's ``k`` nearest neighbours that share its label."""
    distances = pairwise_distances(points)
    labels = np.asarray(labels)
    np.fill_diagonal(distances, np.inf)
    return (
        labels[distances.argsort(axis=1, kind="stable")[:, :k]] == labels[:, None]
    ).mean()


def silhouette_scores(points, labels):
    distances, labels = pairwise_distances(points), np.asarray(labels)
    scores = np.zeros(len(labels))
    for index, label in enumerate(labels):
        if (n_others := (labels == label).sum() - 1) > 0:
            a = distances[index, labels == label].sum() / n_others
            b = min(
                distances[index, labels == other].mean()
                for other in set(labels) - {label}
            )
            scores[index] = (b - a) / max(a, b) if max(a, b) else 0
    return scores
