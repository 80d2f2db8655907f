"""The sample-by-gene expression matrix used as input to all analyses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.arrays import array_literal, resize_array
from cohortlab.functions.numbers import is_finite
from cohortlab.runtime.bounded import MAX_GENES, collect_bounded, local_table


@dataclass(frozen=True)
class ExpressionMatrix:
    """Expression data with one row per sample and exactly one ``expr_values`` element per gene.

    ``profiles`` has at least ``sample_col``, ``cancer_type`` and ``expr_values``, and may be a
    streaming DataFrame. Null and NaN elements are treated as missing. The order of ``genes``
    breaks ties between genes.
    """

    profiles: DataFrame
    genes: tuple[str, ...]

    @classmethod
    def from_panel(cls, profiles: DataFrame, panel: DataFrame) -> ExpressionMatrix:
        """Align expression arrays of any length to a panel of ``gene_pos, gene``."""
        rows = sorted(
            collect_bounded(panel.select("gene_pos", "gene"), MAX_GENES, "genes")
        )
        return cls.aligned(
            profiles, [gene for _, gene in rows], [position for position, _ in rows]
        )

    @classmethod
    def aligned(
        cls, profiles: DataFrame, genes: Sequence[str], positions: Sequence[int]
    ) -> ExpressionMatrix:
        """Select each gene's value by array position; out-of-range positions yield null."""
        if list(positions) == list(range(len(genes))):
            values = F.when(
                F.array_size("expr_values") == len(genes), F.col("expr_values")
            )
            values = values.otherwise(
                resize_array("expr_values", len(genes), F.lit(None).cast("float"))
            )
        else:
            values = F.transform(
                array_literal(positions, "bigint"),
                lambda position: F.get("expr_values", position.try_cast("int")),
            )
        return cls(profiles.withColumn("expr_values", values), tuple(genes))

    @property
    def spark(self) -> SparkSession:
        return self.profiles.sparkSession

    @property
    def n_genes(self) -> int:
        return len(self.genes)

    def with_profiles(self, profiles: DataFrame) -> ExpressionMatrix:
        return replace(self, profiles=profiles)

    def where(self, condition: Column | str) -> ExpressionMatrix:
        return self.with_profiles(self.profiles.where(condition))

    def select_genes(self, genes: Sequence[str]) -> ExpressionMatrix:
        """Select ``genes`` in the given order, filling those not in the matrix with nulls."""
        if tuple(genes) == self.genes:
            return self
        positions = {gene: position for position, gene in enumerate(self.genes)}
        return self.aligned(
            self.profiles, genes, [positions.get(gene, -1) for gene in genes]
        )

    def cells(self, *columns: Column | str) -> DataFrame:
        """Explode to long format: the given sample columns, ``gene_pos`` and ``expr_value``."""
        cell = F.posexplode("expr_values").alias("gene_pos", "expr_value")
        return self.profiles.select(*columns, cell)

    def finite_cells(self, *columns: Column | str) -> DataFrame:
        return self.cells(*columns).where(is_finite(F.col("expr_value")))

    def gene_table(self) -> DataFrame:
        return local_table(
            self.spark, enumerate(self.genes), "gene_pos int, gene string"
        )

    def name_genes(self, df: DataFrame) -> DataFrame:
        """Add the ``gene`` column with a broadcast join on ``gene_pos``."""
        return df.join(F.broadcast(self.gene_table()), "gene_pos")
