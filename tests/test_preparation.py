"""Test medians, imputation, scaling and profiling edge cases."""

import numpy as np
import pytest

from cohortlab.operators import gene_statistics, profiling
from cohortlab.operators.preparation import ModelData, Preparation
from cohortlab.plans import panel
from cohortlab.settings import PreparationSettings
from tests.helpers import make_gaussian_blobs, make_expression_matrix


def collect_features(df):
    return np.stack(df.orderBy("sample_col").toPandas().features)


@pytest.mark.parametrize("gather_limit", [5, 1000])
def test_medians_are_exact_with_and_without_range_narrowing(
    spark, monkeypatch, gather_limit
):
    monkeypatch.setattr(gene_statistics, "GATHER_LIMIT", gather_limit)
    rng, n = np.random.default_rng(0), 600
    values = np.column_stack(
        [
            rng.standard_cauchy(n) ** 3,
            np.where(np.arange(n) % 3, 0, rng.normal(size=n)),
            np.where(np.arange(n) % 2, -1e30, 1e-30) * (1 + rng.random(n)),
            np.where(np.arange(n) < 101, rng.normal(size=n), np.inf),
            np.full(n, 0.1),
        ]
    ).astype(np.float32)
    finite = np.where(np.isfinite(values), values.astype(float), np.nan)
    stats = gene_statistics.describe_genes(
        make_expression_matrix(spark, values, ["A"] * n), n
    )
    stats = stats.orderBy("gene_pos").toPandas()
    np.testing.assert_array_equal(stats["median"], np.nanmedian(finite, axis=0))
    np.testing.assert_allclose(
        stats["variance"], np.nanvar(finite, axis=0, ddof=1), rtol=1e-12
    )


def test_approximate_medians_are_within_rank_error(spark, medium_dir):
    matrix = panel.read_panel(spark, medium_dir)
    values = np.stack(matrix.profiles.toPandas().expr_values).astype(float)
    estimates = {
        row.gene: row for row in panel.gene_medians_approx(spark, medium_dir).collect()
    }
    for gene, column in zip(matrix.genes, values.T):
        finite, (_, n_present, median) = column[np.isfinite(column)], estimates[gene]
        assert n_present == len(finite) and (median is None) == (n_present == 0)
        if n_present:
            assert (
                max((finite < median).sum(), (finite > median).sum())
                <= 0.501 * n_present + 1
            )


def test_held_out_values_do_not_leak_into_preprocessing_parameters(spark):
    values, labels = make_gaussian_blobs([20, 30], width=6, separation=2)
    values[::7, 2] = np.nan
    data = ModelData.prepare(
        make_expression_matrix(spark, values, labels),
        PreparationSettings(top_n_genes=4),
    )
    train = collect_features(data.train)
    assert train.shape == (40, 4)
    np.testing.assert_allclose(
        [train.mean(axis=0), train.std(axis=0) - 1], 0, atol=1e-12
    )

    values[[int(row.sample_col[1:]) for row in data.test.collect()]] = [
        1e9,
        np.nan,
        0,
        0,
        np.inf,
        0,
    ]
    perturbed = ModelData.prepare(
        make_expression_matrix(spark, values, labels),
        PreparationSettings(top_n_genes=4),
    )
    assert (
        perturbed.preparation.parameters.collect()
        == data.preparation.parameters.collect()
    )
    assert np.isfinite(collect_features(perturbed.test)).all()
    assert data.top(2).feature_names == data.feature_names[:2]


def test_missing_threshold_is_inclusive_and_variance_filter_is_optional(spark):
    columns = [[1, 2, 10, 20, np.inf], [1, 2, 3, np.nan, np.nan], [7] * 5, [np.nan] * 5]
    matrix = make_expression_matrix(spark, np.transpose(columns), "AAAAA")
    default_params = sorted(
        Preparation.fit(matrix, PreparationSettings()).parameters.collect()
    )
    assert [row.status for row in default_params] == [
        "usable",
        "too_missing",
        "constant",
        "too_missing",
    ]
    assert default_params[0].median == 6
    no_variance_filter = Preparation.fit(matrix, PreparationSettings(min_variance=None))
    assert no_variance_filter.feature_names == ["G0", "G2"]
    assert not collect_features(no_variance_filter.apply(matrix, "sample_col"))[
        :, 1
    ].any()


def test_histogram_handles_constant_and_all_missing_values(spark):
    bins_df = profiling.value_histogram(
        make_expression_matrix(spark, [[3, 3, np.inf]], "A"), 2
    ).orderBy("bin")
    assert bins_df.collect() == [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)]
    assert profiling.value_histogram(
        make_expression_matrix(spark, [[np.nan]], "A")
    ).isEmpty()


def test_profile_fractions_are_null_for_empty_matrix(spark):
    metrics = profiling.profile_items(
        make_expression_matrix(spark, np.zeros((2, 0)), "AB")
    )
    assert (metrics["n_samples"], metrics["n_classes"], metrics["n_values"]) == (
        2,
        2,
        0,
    )
    assert {value for name, value in metrics.items() if "fraction" in name} == {None}
