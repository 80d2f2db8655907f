"""A random forest of fully grown trees, with classes balanced in every bootstrap sample.

Trees are trained in subforests, identified by the ``grove`` column. Spark samples a pool of
training rows for each subforest, bounded by the settings, and shuffles only those rows. One task
fits the subforest's trees on bootstrap samples of its pool, splitting on unbinned feature values.
Task, shuffle and model sizes stay bounded as the data grows, and scoring uses broadcast subforests.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.arrays import array_literal, map_vectors, to_matrix
from cohortlab.functions.numbers import uniform_hash
from cohortlab.models.trees import SamplePool, Tree
from cohortlab.runtime.blocks import serialize_arrays
from cohortlab.runtime.workspace import checkpoint
from cohortlab.settings import DEFAULT_SEED, ForestSettings

TREES_PER_SUBFOREST = 25


@dataclass(frozen=True)
class Forest:
    """Broadcast subforests, plus each feature's normalised gain summed over all trees."""

    groves: list[Broadcast]
    gain_shares: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        """Average the leaf class probabilities across trees, without a shuffle."""
        subforests = self.groves

        def predict_proba(features: np.ndarray) -> np.ndarray:
            features = features.astype(np.float32)
            trees = [
                Tree(*fields) for subforest in subforests for fields in subforest.value
            ]
            return sum(tree.probabilities(features) for tree in trees) / len(trees)

        return df.withColumn("y_proba", map_vectors("features", predict_proba)).drop(
            "features"
        )

    def importances(self) -> np.ndarray:
        """Return each feature's normalised impurity decrease, averaged over trees that split."""
        return self.gain_shares / (self.gain_shares.sum() or 1)


def fit_forest(
    train_df: DataFrame,
    class_sizes: np.ndarray,
    settings: ForestSettings = ForestSettings(),
    seed: int = DEFAULT_SEED,
) -> Forest:
    """Fit a forest on ``sample_col, class_idx, features``, reproducibly on any cluster."""

    def fit_subforest(table: pa.Table) -> pa.Table:
        table, start = (
            table.sort_by("sample_col"),
            table["grove"][0].as_py() * TREES_PER_SUBFOREST,
        )
        features = to_matrix(table["features"], dtype=np.float32)
        pool = SamplePool(features, table["class_idx"].to_numpy(), len(class_sizes))
        tree_ids = range(start, min(start + TREES_PER_SUBFOREST, settings.n_trees))
        fitted = [
            pool.grow(np.random.default_rng([seed, i]), settings.max_depth)
            for i in tree_ids
        ]
        importances = sum(gains / (gains.sum() or 1) for _, gains in fitted)
        return serialize_arrays(([tuple(tree) for tree, _ in fitted], importances))

    n_subforests = math.ceil(settings.n_trees / TREES_PER_SUBFOREST)
    pools_df = sample_pools(
        train_df, class_sizes, n_subforests, settings.max_tree_samples, seed
    )
    grouped = pools_df.repartitionById(n_subforests, "grove").groupBy("grove")
    subforests, total_importances = [], 0
    for row in checkpoint(
        grouped.applyInArrow(fit_subforest, "content binary")
    ).toLocalIterator():
        trees, importances = pickle.loads(row.content)
        subforests.append(train_df.sparkSession.sparkContext.broadcast(trees))
        total_importances += importances
    return Forest(subforests, total_importances)


def sample_pools(
    train_df: DataFrame,
    class_sizes: np.ndarray,
    n_subforests: int,
    pool_size: int,
    seed: int,
) -> DataFrame:
    """Sample about ``pool_size`` rows per subforest, or all rows if there are fewer.

    Trees weight all classes equally, so every class gets the same quota and only large classes are
    downsampled. All rows of a rare class appear in every pool.
    """
    sorted_sizes = np.sort(class_sizes)
    quotas = (pool_size - sorted_sizes.cumsum() + sorted_sizes) / np.arange(
        len(sorted_sizes), 0, -1
    )
    sampling_rates = array_literal(quotas.max() / np.maximum(class_sizes, 1), "double")
    return (
        train_df.withColumn(
            "grove", F.explode(F.sequence(F.lit(0), F.lit(n_subforests - 1)))
        )
        .where(
            uniform_hash(seed, "grove", "sample_col")
            < F.get(sampling_rates, "class_idx")
        )
        .select(
            "grove", "sample_col", "class_idx", F.col("features").cast("array<float>")
        )
    )
