"""Test random forest split gains, leaf purity, rare-class handling and shuffle volume."""

import numpy as np
import pytest

from cohortlab.models import forest
from cohortlab.models.trees import SamplePool, gini_decrease
from cohortlab.runtime.bounded import local_table
from cohortlab.settings import ForestSettings
from tests.helpers import sample_names


def make_training_df(spark, features, labels):
    rows = zip(sample_names(len(labels)), labels.tolist(), features.tolist())
    return local_table(
        spark, rows, "sample_col string, class_idx int, features array<double>"
    )


def test_split_gain_equals_gini_impurity_decrease():
    rng = np.random.default_rng(1)
    node_ids = np.repeat([0, 2], [25, 15])
    labels = rng.integers(0, 3, 40)
    weights = rng.random(40)
    totals = np.array(
        [
            np.bincount(labels[node_ids == n], weights[node_ids == n], 3)
            for n in (0, 0, 2)
        ]
    )

    def impurity(rows):
        class_weights = np.bincount(labels[rows], weights[rows])
        return class_weights.sum() - (class_weights**2).sum() / class_weights.sum()

    orders = np.array([np.arange(40), np.lexsort((rng.random(40), node_ids))])
    for order, actual in zip(
        orders, gini_decrease(labels[orders], weights[orders], node_ids, totals)
    ):
        for rows, gains in zip(np.split(order, [25]), np.split(actual, [25])):
            splits = (np.split(rows, [n]) for n in range(1, len(rows)))
            expected = [
                impurity(rows) - impurity(left) - impurity(right)
                for left, right in splits
            ]
            np.testing.assert_allclose(gains, [*expected, -np.inf], atol=1e-10)


def test_leaves_are_pure_when_most_genes_are_constant():
    rng = np.random.default_rng(0)
    features = np.hstack(
        [rng.integers(0, 2, (600, 4)), np.zeros((600, 30))], dtype=np.float32
    )
    labels = (features[:, :4] @ [1, 2, 4, 8]).astype(int)
    for _ in range(20):
        tree, gains = SamplePool(features, labels, 16).grow(rng, max_depth=30)
        np.testing.assert_array_equal(tree.probabilities(features), np.eye(16)[labels])
        assert gains[:4].sum() == pytest.approx(15) and not gains[4:].any()


@pytest.mark.parametrize(
    ("features", "max_depth"), [(np.ones((99, 3)), 30), (np.eye(99), 0)]
)
def test_unsplittable_leaf_uses_balanced_class_weights(features, max_depth):
    pool = SamplePool(features.astype(np.float32), np.repeat([0, 1], [80, 19]), 2)
    tree, _ = pool.grow(np.random.default_rng(0), max_depth)
    np.testing.assert_allclose(tree.probabilities(features), 0.5)


def test_separates_rare_classes_in_distribution_tail(spark, capsys):
    labels = np.repeat([0, 1, 2], [5940, 30, 30])
    features = (50 * labels + np.random.default_rng(0).normal(size=6000))[:, None]
    train_df = make_training_df(spark, features, labels)
    settings = ForestSettings(max_tree_samples=600)
    scored_df = forest.fit_forest(train_df, np.bincount(labels), settings).score(
        train_df
    )
    probabilities = np.stack(scored_df.toPandas().y_proba)
    assert (probabilities.argmax(axis=1) == labels).all()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    scored_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_shuffled_row_count_is_bounded_for_large_training_set(spark):
    train_df = spark.range(200_000).selectExpr(
        "string(id) AS sample_col", "int(id < 20) AS class_idx", "array(1D) AS features"
    )
    pools = forest.sample_pools(
        train_df, np.array([199_980, 20]), 8, 1000, seed=0
    ).toPandas()
    assert pools.groupby("grove").size().between(880, 1120).all()
    assert pools.groupby("grove").class_idx.sum().tolist() == [20] * 8
    assert pools.sample_col.nunique() > 7000
