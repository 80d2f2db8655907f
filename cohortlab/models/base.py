"""The classifier interface, shared helpers, and the majority-class and linear models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.errors import InputError
from cohortlab.functions.arrays import array_literal, map_vectors
from cohortlab.operators.preparation import ModelData
from cohortlab.runtime.blocks import Blocks


class Classifier(Protocol):
    def score(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` column with ``y_proba``, the probabilities by class index."""


@dataclass(frozen=True)
class MajorityModel:
    """Baseline that predicts the most frequent training class, breaking ties by lowest index."""

    train_sizes: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        one_hot = np.zeros(len(self.train_sizes))
        one_hot[np.argsort(-self.train_sizes, kind="stable")[:1]] = 1
        return df.withColumn("y_proba", array_literal(one_hot, "double")).drop(
            "features"
        )


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression with one row of ``coefficients`` per class.

    A binary model has a single row, for class 1. With ``one_vs_rest``, each row is an independent
    binary model and the probabilities are normalised to sum to one.
    """

    coefficients: np.ndarray
    intercepts: np.ndarray
    one_vs_rest: bool = False

    @property
    def layers(self) -> list[np.ndarray]:
        """The weights in the layout of a single-layer network."""
        return [np.vstack([self.coefficients.T, self.intercepts])]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.coefficients.T + self.intercepts
        if self.one_vs_rest:
            logits = -np.logaddexp(0, -logits)
        elif len(self.intercepts) == 1:
            logits = np.hstack([np.zeros_like(logits), logits])
        return np.exp(log_softmax(logits))

    def score(self, df: DataFrame) -> DataFrame:
        y_proba = map_vectors("features", self.probabilities)
        return df.withColumn("y_proba", y_proba).drop("features")


def build_training_blocks(data: ModelData) -> Blocks:
    """Pack the training samples into blocks that every fit in a study can reuse."""
    if not data.n_train or not data.feature_names:
        raise InputError(
            f"No model can be fitted on {data.n_train} train samples"
            f" with {len(data.feature_names)} usable genes."
        )
    train_df = data.train.select(
        "sample_col", "features", "class_idx", "is_validation", row_key()
    )
    return Blocks.of(train_df, data.n_train, len(data.feature_names))


def row_key() -> Column:
    """Hash the sample id into a per-sample random seed that is independent of partitioning."""
    return F.xxhash64("sample_col").alias("key")


def balanced_class_weights(class_sizes: np.ndarray) -> np.ndarray:
    """Return per-class sample weights that give every class the same total weight."""
    return class_sizes.mean() / np.maximum(class_sizes, 1)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Return the features in double precision with an intercept column of ones appended."""
    return np.hstack([features, np.ones((len(features), 1))])


def predicted_class() -> Column:
    """Return the argmax of ``y_proba``, breaking ties by lowest index."""
    return F.expr("int(array_position(y_proba, array_max(y_proba))) - 1")


def add_predicted_labels(scored_df: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Add the ``predicted_type`` and its ``probability`` to scored rows."""
    predicted_type = F.get(array_literal(class_names, "string"), predicted_class())
    return scored_df.withColumns(
        {"predicted_type": predicted_type, "probability": F.array_max("y_proba")}
    )


def held_out_predictions(scored_df: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Return each labelled sample's prediction with its predicted and true class probabilities."""
    return add_predicted_labels(scored_df, class_names).select(
        *("sample_col", "cancer_type", "predicted_type", "probability"),
        F.get("y_proba", "class_idx").alias("true_probability"),
    )


def class_probabilities(
    scored_df: DataFrame, class_names: Sequence[str], *keys: str
) -> DataFrame:
    """Explode ``y_proba`` to long format: the keys plus ``sample_col, class_name, probability``."""
    long_df = scored_df.select(
        *keys, "sample_col", F.posexplode("y_proba").alias("at", "probability")
    )
    class_name = F.get(array_literal(class_names, "string"), "at").alias("class_name")
    return long_df.select(*keys, "sample_col", class_name, "probability")
