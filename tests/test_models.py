"""Test each model's mathematical properties and its performance on held-out samples."""

import numpy as np
import pandas as pd
import pytest

from cohortlab.errors import InputError
from cohortlab.models import forest, logistic, network, sparse_logistic
from cohortlab.models.base import balanced_class_weights, build_training_blocks
from cohortlab.operators.preparation import ModelData
from cohortlab.plans import panel, panel_models
from cohortlab.settings import ForestSettings, NetworkSettings
from tests.helpers import make_gaussian_blobs, make_expression_matrix, read_report


def make_model_data(spark, class_sizes, n_genes=12):
    values, labels = make_gaussian_blobs(class_sizes, n_genes, separation=0.8)
    # Duplicate one profile across labels so that no model can separate the classes perfectly.
    values[::9] = values[0]
    return ModelData.prepare(make_expression_matrix(spark, values, labels))


def collect_features_and_labels(df, column="features"):
    pdf = df.orderBy("sample_col").toPandas()
    return np.stack(pdf[column]), pdf.class_idx.to_numpy()


@pytest.fixture(scope="module")
def data(spark):
    return make_model_data(spark, [150, 60, 30, 10])


@pytest.fixture(scope="module")
def blocks(data):
    with build_training_blocks(data) as cached_blocks:
        yield cached_blocks


@pytest.mark.parametrize("hessian_side", [2500, 20, 4])
def test_l2_gradient_is_zero_at_solution(data, blocks, monkeypatch, hessian_side):
    monkeypatch.setattr(logistic, "MAX_HESSIAN_SIDE", hessian_side)
    model = logistic.fit_logistic(blocks, data.train_sizes)
    features, labels = collect_features_and_labels(data.train)
    weights = balanced_class_weights(data.train_sizes)[labels]
    residuals = (model.probabilities(features) - np.eye(4)[labels]).T * weights
    assert np.abs(residuals @ features + model.coefficients).max() < 0.01
    assert np.abs(residuals.sum(axis=1)).max() < 0.01


def test_l2_fit_is_unchanged_by_low_collect_and_hessian_limits(
    data, blocks, monkeypatch
):
    expected = logistic.fit_logistic(blocks, data.train_sizes)
    monkeypatch.setattr("cohortlab.runtime.blocks.MAX_COLLECTED_SUMS", 1)
    monkeypatch.setattr(logistic, "MAX_HESSIAN_SIDE", 20)
    monkeypatch.setattr(logistic, "SETTLING_PASSES", 3)
    model = logistic.fit_logistic(blocks, data.train_sizes)
    np.testing.assert_allclose(model.coefficients, expected.coefficients, atol=5e-3)


def test_binary_l2_fit_has_one_coefficient_vector_with_full_penalty(spark):
    data = make_model_data(spark, [80, 20])
    with build_training_blocks(data) as blocks:
        model = logistic.fit_logistic(blocks, data.train_sizes)
    (coef,), (intercept,) = model.coefficients, model.intercepts
    features, labels = collect_features_and_labels(data.train)
    positive_proba = 1 / (1 + np.exp(-features @ coef - intercept))
    residuals = (positive_proba - labels) * balanced_class_weights(data.train_sizes)[
        labels
    ]
    np.testing.assert_allclose(
        [*(residuals @ features + coef), residuals.sum()], 0, atol=1e-3
    )
    np.testing.assert_allclose(
        collect_features_and_labels(model.score(data.train), "y_proba")[0][:, 1],
        positive_proba,
    )


@pytest.mark.parametrize(("working", "entering"), [(384, 96), (5, 2)])
def test_l1_fit_satisfies_optimality_conditions(
    data, blocks, monkeypatch, working, entering
):
    monkeypatch.setattr(sparse_logistic, "MAX_WORKING_GENES", working)
    monkeypatch.setattr(sparse_logistic, "ENTERING_GENES", entering)
    model = sparse_logistic.fit_sparse_logistic(blocks, data.train_sizes)
    features, labels = collect_features_and_labels(data.train)
    ovr_proba = 1 / (1 + np.exp(-features @ model.coefficients.T - model.intercepts))
    one_hot = np.eye(4)[labels]
    weights = (
        len(labels)
        / 2
        / np.where(one_hot, data.train_sizes, len(labels) - data.train_sizes)
    )
    gradient = 0.5 * (weights * (ovr_proba - one_hot)).T @ features
    is_nonzero = model.coefficients != 0
    assert is_nonzero.any(axis=1).all() and not is_nonzero.all()
    assert np.abs(gradient + np.sign(model.coefficients))[is_nonzero].max() < 0.003
    assert np.abs(gradient)[~is_nonzero].max() < 1.003
    np.testing.assert_allclose(
        model.probabilities(features), ovr_proba / ovr_proba.sum(axis=1, keepdims=True)
    )


def test_l1_fit_converges_quickly_when_active_genes_exceed_working_set(
    data, blocks, monkeypatch, caplog
):
    expected = sparse_logistic.fit_sparse_logistic(blocks, data.train_sizes)
    monkeypatch.setattr(sparse_logistic, "MAX_WORKING_GENES", 2)
    monkeypatch.setattr(sparse_logistic, "ENTERING_GENES", 2)
    model = sparse_logistic.fit_sparse_logistic(
        blocks, data.train_sizes, max_iterations=20
    )
    assert "not converged" not in caplog.text
    np.testing.assert_allclose(model.coefficients, expected.coefficients, atol=5e-3)


def test_forest_and_network_are_independent_of_parallelism(spark, monkeypatch):
    def fit_models(n_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        train_df = data.train.repartition(n_cores)
        sizes = data.train_sizes
        rf = forest.fit_forest(
            train_df, sizes, ForestSettings(n_trees=30, max_tree_samples=500)
        )
        with build_training_blocks(data) as blocks:
            mlp = network.fit_network(blocks, sizes, NetworkSettings(max_epochs=4))
        return (
            collect_features_and_labels(rf.score(data.test), "y_proba")[0],
            mlp.history,
            mlp.kept_epoch,
        )

    data = make_model_data(spark, [3000, 1500, 300])
    for result_2_cores, result_16_cores in zip(fit_models(2), fit_models(16)):
        np.testing.assert_allclose(result_2_cores, result_16_cores, rtol=1e-5)


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    sizes = (4, 6, 5, 3)
    weights = network._init_weights(sizes, 0).astype(float)
    features = rng.normal(size=(9, 4))
    one_hot = np.eye(3)[rng.integers(0, 3, 9)]
    dropout_mask = (rng.random((9, 6)) < 0.75) / 0.75

    def loss(flat_weights):
        *_, log_p = network._forward(
            network._unflatten_layers(flat_weights, sizes), features, dropout_mask
        )
        return -(log_p * one_hot).sum()

    layers = network._unflatten_layers(weights, sizes)
    *inputs, log_p = network._forward(layers, features, dropout_mask)
    expected = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    gradient = network._backward(layers, inputs, np.exp(log_p) - one_hot, dropout_mask)
    np.testing.assert_allclose(gradient, expected, atol=1e-7)


def test_network_stops_early_and_restores_best_weights(data, blocks):
    model = network.fit_network(
        blocks, data.train_sizes, NetworkSettings(learning_rate=0.01, patience=3)
    )
    losses = [epoch.val_loss for epoch in model.history]
    assert (
        len(losses) == model.kept_epoch + 3
        and np.argmin(losses) + 1 == model.kept_epoch
    )
    probabilities, labels = collect_features_and_labels(
        model.score(data.train.where("is_validation")), "y_proba"
    )
    cross_entropy = -np.log(probabilities[np.arange(len(labels)), labels])
    loss = np.average(
        cross_entropy, weights=balanced_class_weights(data.train_sizes)[labels]
    )
    assert loss == pytest.approx(min(losses), rel=1e-4)


def test_build_training_blocks_raises_without_usable_genes(spark):
    with pytest.raises(InputError, match="0 usable genes"):
        build_training_blocks(
            ModelData.prepare(make_expression_matrix(spark, np.ones((6, 2)), "AAABBB"))
        )


@pytest.mark.parametrize(
    "job",
    [panel_models.logistic_l2_predictions, panel_models.random_forest_predictions],
)
def test_panel_models_classify_most_held_out_samples_correctly(
    spark, medium_dir, tmp_path, job
):
    predictions = job(spark, medium_dir, str(tmp_path)).toPandas()
    is_correct = predictions.predicted_type == predictions.cancer_type
    assert is_correct.mean() >= 0.8
    assert (predictions.true_probability <= predictions.probability).all()
    assert (predictions.true_probability == predictions.probability)[is_correct].all()
    saved_proba = (
        pd.read_parquet(tmp_path / "class_probabilities")
        .groupby("sample_col")
        .probability
    )
    np.testing.assert_allclose(saved_proba.sum()[predictions.sample_col], 1)


def test_l1_panel_models_are_sparse_and_accurate(spark, small_dir):
    coefficients = panel_models.logistic_l1_coefficients(spark, small_dir).toPandas()
    nonzero_by_class = coefficients.groupby("cancer_type").nonzero
    assert nonzero_by_class.any().all() and not nonzero_by_class.all().any()
    predictions = panel_models.logistic_l1_predictions(spark, small_dir).toPandas()
    assert (predictions.predicted_type == predictions.cancer_type).mean() >= 0.6


def test_markers_and_importances_identify_discriminative_genes(spark, medium_dir):
    data = panel.prepare_panel(spark, medium_dir)
    features, labels = collect_features_and_labels(data.train)
    means = np.stack(
        [features[labels == c].mean(axis=0) for c in range(len(data.class_names))]
    )

    importances = (
        panel_models.random_forest_importances(spark, medium_dir)
        .toPandas()
        .set_index("gene")
    )
    in_top = importances.in_top[data.feature_names]
    between_class_scatter = data.train_sizes @ means**2
    assert importances.importance.sum() == pytest.approx(1) and in_top.sum() == 30
    assert between_class_scatter[in_top].mean() > between_class_scatter[~in_top].mean()

    markers_df = panel_models.binary_logistic_markers(spark, medium_dir).where(
        "rank = 1"
    )
    negative, positive = sorted(markers_df.collect())
    assert (
        negative.coef < 0 < positive.coef
        and negative.class_direction_score == -negative.coef
    )
    class_indices = [
        data.class_names.index(marker.cancer_type) for marker in (negative, positive)
    ]
    assert np.diff(means[class_indices, data.feature_names.index(positive.gene)]) > 0


def test_panel_network_latent_space_separates_classes(spark, small_dir):
    history = panel_models.mlp_training_history(spark, small_dir).toPandas()
    (best_epoch,) = history[history.kept].itertuples()
    assert best_epoch.val_accuracy >= 0.5 and list(history.epoch) == [
        *range(1, min(best_epoch.epoch + 15, 120) + 1)
    ]

    latent_pdf = panel_models.mlp_latent_features(spark, small_dir).toPandas()
    latent = np.stack(latent_pdf.latent)
    test_pdf = latent_pdf[latent_pdf.subset == "test"]
    assert latent.shape == (200, 64) and latent.min() >= 0
    centroids = latent_pdf[latent_pdf.subset == "train"].groupby("cancer_type").latent
    centroids = centroids.apply(lambda vectors: np.stack(vectors).mean(axis=0))
    offsets = np.stack(test_pdf.latent)[:, None] - np.stack(centroids)
    nearest = np.linalg.norm(offsets, axis=2).argmin(axis=1)
    assert (centroids.index[nearest] == test_pdf.cancer_type).mean() >= 0.6


def test_all_unlabelled_samples_are_scored_and_written(spark, awkward_dir, tmp_path):
    predictions = panel_models.unlabelled_sample_scoring(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    assert len(predictions) == len(read_report(tmp_path / "predictions")) == 6
    assert predictions.probability.between(0.25, 1).all()
