"""Study configuration. Each class validates its values on construction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from cohortlab.errors import SettingsError

DEFAULT_SEED = 42
PROJECT_PREFIX = "OMXA-"
MAP_METHODS = ("pca", "tsne", "umap")
DEFAULT_TOP_TYPES = 20
MAX_TREE_SAMPLES = 1 << 20
MAX_FOREST_SAMPLES = 1 << 25


def require_positive(name: str, value: float | None) -> None:
    """Raise ``SettingsError`` if the value is zero or negative. ``None`` (no limit) is allowed."""
    if value is not None and value <= 0:
        raise SettingsError(f"{name} must be positive, not {value}.")


def require_fraction(name: str, value: float) -> None:
    """Raise ``SettingsError`` if the value is outside [0, 1]."""
    if not 0 <= value <= 1:
        raise SettingsError(f"{name} must lie between 0 and 1, not {value}.")


def map_method(name: str) -> str:
    """Normalise and validate an embedding method name, e.g. ``"t-SNE"`` becomes ``"tsne"``."""
    method = name.strip().lower().replace("-", "")
    if method not in MAP_METHODS:
        raise SettingsError(
            f"Unknown map method {name!r}; use one of: {', '.join(MAP_METHODS)}."
        )
    return method


@dataclass(frozen=True)
class CohortSettings:
    """Cohort selection criteria. Filters are applied in field order.

    ``cancer_types`` is a preset name, a list of codes, or ``None`` for all types.
    ``n_top_types`` keeps the N largest types; it defaults to 20 unless ``cancer_types`` is set.
    ``project_prefix`` is the barcode prefix, which is also stripped from cancer type labels.
    """

    cancer_types: str | Sequence[str] | None = None
    primary_only: bool = True
    n_top_types: int | Literal["auto"] | None = "auto"
    max_per_class: int | None = None
    seed: int = DEFAULT_SEED
    project_prefix: str = PROJECT_PREFIX

    def __post_init__(self) -> None:
        if self.n_top_types == "auto":
            limit = DEFAULT_TOP_TYPES if self.cancer_types is None else None
            object.__setattr__(self, "n_top_types", limit)
        require_positive("n_top_types", self.n_top_types)
        require_positive("max_per_class", self.max_per_class)


@dataclass(frozen=True)
class PreparationSettings:
    """Gene feature selection settings. ``None`` disables a limit or threshold."""

    max_missing_fraction: float = 0.2
    min_variance: float | None = 0.0
    top_n_genes: int | None = 2000

    def __post_init__(self) -> None:
        require_fraction("max_missing_fraction", self.max_missing_fraction)
        require_positive("top_n_genes", self.top_n_genes)


@dataclass(frozen=True)
class SplitSettings:
    """Train/validation/test split. ``validation_fraction`` applies to the non-test samples."""

    test_fraction: float = 0.2
    validation_fraction: float = 0.15
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_fraction("test_fraction", self.test_fraction)
        require_fraction("validation_fraction", self.validation_fraction)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Each tree's bootstrap sample is the size of the training set, capped at roughly
    ``max_tree_samples``. Above the cap, each tree trains on a different random subsample.
    """

    n_trees: int = 200
    max_depth: int = 30
    max_tree_samples: int = 10_000

    def __post_init__(self) -> None:
        require_positive("n_trees", self.n_trees)
        require_positive("max_depth", self.max_depth)
        upper_bound = min(MAX_TREE_SAMPLES, MAX_FOREST_SAMPLES // self.n_trees)
        if not 32 <= self.max_tree_samples <= upper_bound:
            raise SettingsError(
                f"max_tree_samples must lie between 32 and {upper_bound:,}."
            )


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture, training and early stopping settings for the neural classifier."""

    hidden_units: int = 256
    latent_units: int = 64
    dropout: float = 0.25
    batch_size: int = 128
    learning_rate: float = 1e-3
    max_epochs: int = 120
    patience: int = 15
    min_improvement: float = 1e-5

    def __post_init__(self) -> None:
        for name in (
            "hidden_units",
            "latent_units",
            "batch_size",
            "max_epochs",
            "patience",
        ):
            require_positive(name, getattr(self, name))
        require_positive("learning_rate", self.learning_rate)
        if not 0 <= self.dropout < 1:
            raise SettingsError(
                f"dropout must be at least 0 and below 1, not {self.dropout}."
            )


@dataclass(frozen=True)
class FeatureSet:
    """A named set of the top N most variable genes; ``None`` selects all usable genes."""

    name: str
    top_n_genes: int | None

    def __post_init__(self) -> None:
        require_positive("top_n_genes", self.top_n_genes)


@dataclass(frozen=True)
class StudySettings:
    """Top-level study configuration. ``seed`` is used for models, embeddings and clustering."""

    cohort: CohortSettings = CohortSettings()
    preparation: PreparationSettings = PreparationSettings()
    split: SplitSettings = SplitSettings()
    forest: ForestSettings = ForestSettings()
    network: NetworkSettings = NetworkSettings()
    feature_sets: Sequence[FeatureSet] = (
        FeatureSet("Top 2,000 variable genes", 2000),
        FeatureSet("All usable genes", None),
    )
    map_method: str = "umap"
    run_l1: bool = True
    run_forest: bool = True
    run_network: bool = True
    run_feature_sets: bool = True
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        map_method(self.map_method)
