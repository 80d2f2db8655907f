"""Streaming statistics and predictions for panel samples.

These jobs read the ``profiles`` of an ``ExpressionMatrix`` with the given genes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.models.scoring import Scorer
from cohortlab.operators.gene_statistics import gene_moments
from cohortlab.operators.matrix import ExpressionMatrix
from cohortlab.operators.profiling import count_missing
from cohortlab.runtime.bounded import local_table
from cohortlab.settings import PreparationSettings
from cohortlab.sources.versions import Version
from cohortlab.streaming.base import StreamJob, UpsertJob


class GeneStatisticsStream(UpsertJob):
    """Track each gene's missing count, mean and variance, using constant-size state per gene."""

    keys = ("gene_pos",)
    schema = (
        "gene_pos int, n_present bigint, n_missing bigint, mean double, variance double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        genes: Sequence[str],
        max_missing_fraction: float = PreparationSettings.max_missing_fraction,
    ) -> None:
        super().__init__(spark, folder)
        self.genes = tuple(genes)
        self.max_missing_fraction = max_missing_fraction

    def transform(self, source: DataFrame) -> DataFrame:
        return gene_moments(ExpressionMatrix(source, self.genes)).drop("low", "high")

    def result(self) -> DataFrame:
        genes = local_table(
            self.spark, enumerate(self.genes), "gene_pos int, gene string"
        )
        missing_fraction = F.expr("try_divide(n_missing, n_present + n_missing)")
        passes_filter = (missing_fraction <= self.max_missing_fraction) & (
            F.col("variance") > 0
        )
        return (
            genes.join(super().result(), "gene_pos", "left")
            .withColumn("passes_filter", passes_filter)
            .fillna({"n_present": 0, "n_missing": 0, "passes_filter": False})
            .drop("gene_pos")
        )


class DailyProfileStream(UpsertJob):
    """Count samples, classes and missing values per assay day. State is one small row per day."""

    keys = ("assay_day",)
    schema = (
        "assay_day date, n_samples bigint, n_classes bigint, missing_values bigint,"
        " missing_fraction double, max_sample_missing_fraction double"
    )

    def __init__(self, spark: SparkSession, folder: str, genes: Sequence[str]) -> None:
        super().__init__(spark, folder)
        self.n_genes = len(genes)

    def transform(self, source: DataFrame) -> DataFrame:
        n_genes = F.lit(self.n_genes)
        return (
            source.withColumn("n_missing", count_missing("expr_values"))
            .groupBy(F.to_date("assayed_at").alias("assay_day"))
            .agg(
                F.expr("count(*) AS n_samples"),
                F.expr("bigint(size(collect_set(cancer_type))) AS n_classes"),
                F.expr("sum(n_missing) AS missing_values"),
                F.try_divide(F.avg("n_missing"), n_genes).alias("missing_fraction"),
                F.try_divide(F.max("n_missing"), n_genes).alias(
                    "max_sample_missing_fraction"
                ),
            )
        )


class ScoringStream(StreamJob):
    """Score each sample, setting ``disagrees`` if the prediction differs from the recorded type."""

    schema = (
        "sample_col string, cancer_type string, n_filled bigint, predicted_type string,"
        " probability double, disagrees boolean"
    )

    def __init__(
        self, spark: SparkSession, folder: str, genes: Sequence[str], scorer: Scorer
    ):
        super().__init__(spark, folder)
        self.genes, self.scorer = tuple(genes), scorer

    def transform(self, source: DataFrame) -> DataFrame:
        predictions = self.scorer.predict(ExpressionMatrix(source, self.genes))
        return predictions.selectExpr("*", "predicted_type <> cancer_type AS disagrees")

    def store(self, rows: DataFrame, version: Version) -> None:
        rows.write.parquet(version.path("predictions"))

    def result(self) -> DataFrame:
        return self.stored("predictions", self.schema)
