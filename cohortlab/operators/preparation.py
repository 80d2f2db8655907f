"""Gene filtering, median imputation and standardisation, with separate fit and transform steps."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortlab.errors import IntegrityError
from cohortlab.functions.arrays import map_vectors, to_matrix
from cohortlab.functions.numbers import all_finite, finite_or_null
from cohortlab.operators.gene_statistics import describe_genes, rank_by_variance
from cohortlab.operators.matrix import ExpressionMatrix
from cohortlab.operators.splitting import Split
from cohortlab.runtime.bounded import MAX_GENES, collect_bounded, materialize_bounded
from cohortlab.runtime.session import use_small_batches
from cohortlab.runtime.workspace import checkpoint
from cohortlab.settings import PreparationSettings, SplitSettings

FITTED_VALUES = ("median", "variance", "mean", "scale")
PARAMETER_SCHEMA = (
    "gene_pos int, gene string, status string, n_missing bigint, missing_fraction double,"
    " median double, variance double, mean double, scale double, rank int"
)


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing parameters (one row per gene) and the number of top genes to select.

    A gene's ``status`` is ``too_missing``, ``constant`` (variance at or below the threshold) or
    ``usable``. Only usable genes have a median, variance, mean, scale and rank.
    """

    parameters: DataFrame
    top_n_genes: int | None = None

    @classmethod
    def fit(
        cls,
        matrix: ExpressionMatrix,
        settings: PreparationSettings,
        n_samples: int | None = None,
    ) -> Preparation:
        """Fit the preprocessing parameters on all samples in the matrix.

        Infinite values are treated as missing. Pass ``n_samples`` to avoid a count action.
        """
        n = matrix.profiles.count() if n_samples is None else n_samples
        stats = F.broadcast(describe_genes(matrix, n))
        moments = _with_imputed_moments(
            matrix.gene_table().join(stats, "gene_pos", "left"), n
        )
        exceeds_missing_limit = (
            F.col("missing_fraction") > settings.max_missing_fraction
        )
        status = (
            F.when(F.col("median").isNull() | exceeds_missing_limit, "too_missing")
            .when(F.col("variance") <= F.lit(settings.min_variance), "constant")
            .otherwise("usable")
        )
        genes = moments.withColumn("status", status).selectExpr(
            *("gene_pos", "gene", "status", "n_missing", "missing_fraction"),
            *(
                f"if(status = 'usable', {name}, NULL) AS {name}"
                for name in FITTED_VALUES
            ),
        )
        ranked = rank_by_variance(genes, matrix.n_genes)
        parameters = ranked.withColumn(
            "rank", F.expr("if(status = 'usable', rank, NULL)")
        )
        return cls(
            materialize_bounded(parameters, MAX_GENES, "genes"), settings.top_n_genes
        )

    def top(self, top_n_genes: int | None) -> Preparation:
        """Return a copy with a new feature count. Ranks are unaffected, so no refit is needed."""
        return replace(self, top_n_genes=top_n_genes)

    def selected(self) -> DataFrame:
        """Return the parameter rows of the genes selected as features."""
        return self.parameters.where(F.col("rank") <= (self.top_n_genes or MAX_GENES))

    @property
    def gene_names(self) -> list[str]:
        """All gene names in the fitted matrix, ordered by ``gene_pos``."""
        return [row.gene for row in sorted(self._rows, key=lambda row: row.gene_pos)]

    @property
    def feature_names(self) -> list[str]:
        return [row.gene for row in self._features]

    @property
    def n_usable(self) -> int:
        return sum(row.status == "usable" for row in self._rows)

    def features(self, values_column: str = "expr_values") -> Column:
        """Return a column of imputed, standardised features in rank order.

        Evaluating the column fails the job if any resulting value is not finite.
        """
        use_small_batches(self.parameters.sparkSession)
        positions, median, mean, scale = map(
            self._column, ("gene_pos", "median", "mean", "scale")
        )

        def impute_and_scale(profiles: np.ndarray) -> np.ndarray:
            selected = profiles[:, positions.astype(int)]
            scaled = (np.where(np.isfinite(selected), selected, median) - mean) / scale
            if not np.isfinite(scaled).all():
                raise IntegrityError(
                    "Values are still missing after filling and scaling."
                )
            return scaled

        return map_vectors(values_column, impute_and_scale)

    def count_filled(self, values_column: str = "expr_values") -> Column:
        """Count the features in each profile that need imputation (missing or infinite)."""
        positions = self._column("gene_pos").astype(int)

        @F.arrow_udf("bigint")
        def count(profiles: pa.Array) -> pa.Array:
            return pa.array(
                (~np.isfinite(to_matrix(profiles)[:, positions])).sum(axis=1)
            )

        return count(values_column)

    def apply(self, matrix: ExpressionMatrix, *columns: str) -> DataFrame:
        """Return the given sample columns and ``features``, checkpointed for repeated use."""
        return checkpoint(
            matrix.profiles.select(*columns, self.features().alias("features"))
        )

    def cells(self, matrix: ExpressionMatrix, *columns: str) -> DataFrame:
        """Return long-format features with ``filled``, imputed ``expr_value`` and ``scaled_value``.

        Evaluating ``scaled_value`` fails the job if any value is missing or infinite.
        """
        observed = finite_or_null(F.col("expr_value")).cast("double")
        imputed = F.coalesce(observed, "median")
        scaled = (imputed - F.col("mean")) / F.col("scale")
        validated = F.coalesce(
            finite_or_null(scaled), F.raise_error("A scaled cell is missing.")
        )
        return (
            matrix.cells(*columns)
            .join(F.broadcast(self.selected()), "gene_pos")
            .select(
                *columns,
                "gene",
                observed.isNull().alias("filled"),
                imputed.alias("expr_value"),
                validated.alias("scaled_value"),
            )
        )

    @cached_property
    def _rows(self) -> list[Row]:
        return collect_bounded(self.parameters, MAX_GENES, "genes")

    @cached_property
    def _features(self) -> list[Row]:
        usable = (row for row in self._rows if row.rank is not None)
        return sorted(usable, key=lambda row: row.rank)[: self.top_n_genes]

    def _column(self, name: str) -> np.ndarray:
        return np.array([row[name] for row in self._features])


@dataclass(frozen=True)
class ModelData:
    """A matrix with its train/test split and preprocessing fitted on the training set only."""

    matrix: ExpressionMatrix
    split: Split
    preparation: Preparation

    @classmethod
    def prepare(
        cls,
        matrix: ExpressionMatrix,
        preparation_settings: PreparationSettings = PreparationSettings(),
        split_settings: SplitSettings = SplitSettings(),
    ) -> ModelData:
        """Split the matrix, then fit preprocessing on the training set to prevent data leakage."""
        split = Split.of(matrix.profiles, split_settings)
        split_matrix = matrix.with_profiles(split.assign(matrix.profiles))
        train = split_matrix.where("subset = 'train'")
        n_train = sum(split.n_train.values())
        return cls(
            split_matrix, split, Preparation.fit(train, preparation_settings, n_train)
        )

    def top(self, top_n_genes: int | None) -> ModelData:
        """Return the data with a new feature count, reusing the split and fitted parameters."""
        preparation = self.preparation.top(top_n_genes)
        features_unchanged = preparation.feature_names == self.feature_names
        return self if features_unchanged else replace(self, preparation=preparation)

    @cached_property
    def rows(self) -> DataFrame:
        """All samples with ``cancer_type, class_idx, subset, is_validation`` and ``features``."""
        columns = ("sample_col", "cancer_type", "class_idx", "subset", "is_validation")
        return self.preparation.apply(self.matrix, *columns)

    @property
    def train(self) -> DataFrame:
        return self.rows.where("subset = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("subset = 'test'")

    @property
    def labelled(self) -> DataFrame:
        """All samples in the training and test sets."""
        return self.rows.where("subset <> 'unused'")

    @property
    def feature_names(self) -> list[str]:
        return self.preparation.feature_names

    @property
    def class_names(self) -> list[str]:
        return self.split.class_names

    @property
    def train_sizes(self) -> np.ndarray:
        """Training sample counts, indexed by ``class_idx``."""
        return np.array(list(self.split.n_train.values()), np.int64)

    @property
    def n_train(self) -> int:
        return sum(self.split.n_train.values())

    @property
    def n_test(self) -> int:
        return sum(self.split.sizes.values()) - self.n_train


def count_non_finite_features(df: DataFrame) -> int:
    """Count the non-finite values in the ``features`` column."""
    exploded = df.where(~all_finite("features")).select(
        F.explode("features").alias("value")
    )
    return exploded.where(finite_or_null(F.col("value")).isNull()).count()


def summarise_features(
    df: DataFrame, preparation: Preparation, agg_expr: Column
) -> DataFrame:
    """Aggregate ``scaled_value`` per feature and join the result to the fitted parameters."""
    cells = df.select(F.posexplode("features").alias("position", "scaled_value"))
    per_gene = cells.groupBy(F.expr("position + 1 AS rank")).agg(agg_expr)
    return preparation.selected().join(per_gene, "rank", "left")


def _with_imputed_moments(genes: DataFrame, n_samples: int) -> DataFrame:
    """Compute each gene's mean, variance and scale after median imputation.

    Pools the observed moments with ``n_missing`` copies of the median to avoid another matrix scan.
    """
    return genes.selectExpr(
        "*",
        f"{n_samples} - zeroifnull(n_present) AS n_missing",
        f"try_divide(n_missing, {n_samples}) AS missing_fraction",
        """zeroifnull(variance) * (n_present - 1)
           + n_present * missing_fraction * pow(mean - median, 2) AS squares""",
    ).selectExpr(
        "* EXCEPT (mean, variance)",
        f"squares / {max(n_samples - 1, 1)} AS variance",
        "mean + missing_fraction * (median - mean) AS mean",
        f"if(squares > 0, sqrt(squares / {max(n_samples, 1)}), 1) AS scale",
    )
