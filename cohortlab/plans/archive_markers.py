"""Jobs that extract candidate marker genes from the model weights of all archived runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import markers
from cohortlab.sources.tables import read_table


def top_genes_per_class(
    spark: SparkSession, data_dir: str, top_n: int = markers.GENES_PER_CLASS
) -> DataFrame:
    """Return each class's top genes by signed coefficient for every L2 logistic model."""
    return markers.top_genes_per_class(*_read_weights(spark, data_dir), top_n)


def nonzero_l1_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genes with nonzero coefficients in each L1 logistic model."""
    return markers.nonzero_genes(*_read_weights(spark, data_dir))


def forest_top_genes(
    spark: SparkSession, data_dir: str, top_n: int = markers.FOREST_GENES
) -> DataFrame:
    """Return the top genes by feature importance for each random forest."""
    return markers.forest_top_genes(*_read_weights(spark, data_dir), top_n)


def top_gene_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of a run's three methods select each gene.

    Genes selected by several methods are stronger marker candidates.
    """
    weights_and_runs = _read_weights(spark, data_dir)
    return markers.method_overlap(
        markers.top_genes_per_class(*weights_and_runs),
        markers.nonzero_genes(*weights_and_runs),
        markers.forest_top_genes(*weights_and_runs),
    )


def marker_recurrence_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each cancer type's markers recur across runs to identify stable ones."""
    return markers.marker_recurrence(top_genes_per_class(spark, data_dir))


def _read_weights(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_weights"), read_table(
        spark, data_dir, "model_runs"
    )
