"""Test the end-to-end study, its stages as standalone jobs, and the CLI."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from cohortlab import cli
from cohortlab.plans import exploration, profiles
from cohortlab.settings import (
    CohortSettings,
    FeatureSet,
    ForestSettings,
    NetworkSettings,
    PreparationSettings,
    SplitSettings,
    StudySettings,
)
from tests.helpers import knn_label_purity, read_report


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("study")


def embedding_purity(embedding):
    return knn_label_purity(
        embedding[["dim1", "dim2"]].to_numpy(), embedding.cancer_type
    )


def test_cli_options_map_to_study_settings():
    cli_args = "--test-size 0.3 --max-missing 0.1 --dropout 0.5 --n-trees 9 --gene-sets Few=5 all"
    options = cli._build_parser().parse_args(
        ["demo", "--output", "unused", *cli_args.split()]
    )
    assert cli._build_study_settings(options, CohortSettings()) == StudySettings(
        preparation=PreparationSettings(max_missing_fraction=0.1),
        split=SplitSettings(test_fraction=0.3),
        forest=ForestSettings(n_trees=9),
        network=NetworkSettings(dropout=0.5),
        feature_sets=[FeatureSet("Few", 5), FeatureSet("all genes", None)],
    )


def test_eda_embeddings_preserve_neighbourhoods(spark, small_dir, tmp_path):
    exploration.eda_matrix_prepare(spark, small_dir, str(tmp_path))
    matrix = pd.read_parquet(tmp_path / "exploration_matrix").sort_values("sample_col")
    left_vectors, singular_values, _ = np.linalg.svd(
        np.stack(matrix.features), full_matrices=False
    )
    scores = left_vectors * singular_values

    pca_pdf = (
        exploration.eda_pca_map(spark, small_dir).toPandas().sort_values("sample_col")
    )
    np.testing.assert_allclose(
        pca_pdf[["dim1", "dim2"]].abs(), np.abs(scores[:, :2]), atol=1e-6
    )
    np.testing.assert_allclose(
        pca_pdf.ratio1, singular_values[0] ** 2 / (singular_values**2).sum()
    )
    min_purity = max(
        0.7 * knn_label_purity(scores[:, :50], matrix.cancer_type),
        embedding_purity(pca_pdf),
    )
    for job in (exploration.eda_neighbour_map, exploration.eda_tsne_map):
        assert embedding_purity(job(spark, small_dir).toPandas()) > min_purity


def test_value_sample_has_expected_size(spark, medium_dir):
    assert (
        profiles.expression_value_sample(spark, medium_dir).distinct().count()
        == 200_000
    )


@pytest.mark.usefixtures("spark")
def test_demo_runs_with_all_optional_stages_skipped(tmp_path):
    size_args = ["--classes", "4", "--samples-per-class", "30", "--genes", "150"]
    stage_args = ["--map-method", "pca", "--skip", *cli.OPTIONAL_STAGES]
    assert cli.main(["demo", "--output", str(tmp_path), *size_args, *stage_args]) == 0
    accuracy = {
        row["model"]: float(row["accuracy"])
        for row in read_report(tmp_path / "all_model_metrics")
    }
    assert accuracy == {"LogReg_L2": 1.0, "Dummy_majority": 0.25}
    assert not [
        folder
        for folder in tmp_path.iterdir()
        if folder.name.startswith(("mlp", "feature_set"))
    ]


@pytest.mark.usefixtures("spark")
def test_cli_runs_jobs_and_reports_missing_input(small_dir, tmp_path, capsys):
    path_args = ["--data", small_dir, "--output", str(tmp_path)]
    assert cli.main(["job", "cohort_class_counts", *path_args]) == 0
    result = pd.read_parquet(tmp_path / "cohort_class_counts_result")
    assert sorted(result.cancer_type) == [
        row["cancer_type"] for row in read_report(tmp_path / "class_counts")
    ]
    missing_input_args = [
        "--expression",
        str(tmp_path / "none.tsv"),
        "--clinical",
        str(tmp_path / "none.csv"),
    ]
    assert cli.main(["study", "--output", str(tmp_path), *missing_input_args]) == 2
    assert "There is no input at" in capsys.readouterr().err
