"""Data profiling for a matrix: dimensions, missing values, class balance and value distribution.

These reports describe the raw data, so infinite values are not counted as missing.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.arrays import array_literal
from cohortlab.functions.numbers import (
    is_finite,
    is_infinite,
    is_missing,
    percent,
    uniform_hash,
)
from cohortlab.operators.matrix import ExpressionMatrix
from cohortlab.runtime.bounded import MAX_GENES, collect_bounded, local_table
from cohortlab.runtime.session import run_concurrently
from cohortlab.settings import DEFAULT_SEED, require_positive

# Metrics in the two profiling reports, in output order.
SUMMARY_ITEMS = (
    "n_samples",
    "n_genes",
    "n_classes",
    "missing_values",
    "missing_fraction",
)
MISSING_VALUE_ITEMS = (
    "n_values",
    "missing_values",
    "missing_fraction",
    "genes_with_any_missing",
    "genes_with_>20pct_missing",
    "samples_with_any_missing",
    "max_gene_missing_fraction",
    "max_sample_missing_fraction",
)


def item_table(spark: SparkSession, metrics: Mapping[str, float | None]) -> DataFrame:
    """Build a single-partition report with one ``item, value`` row per metric."""
    rows = [
        (name, None if value is None else float(value))
        for name, value in metrics.items()
    ]
    return local_table(spark, rows, "item string, value double").coalesce(1)


def count_missing(values: Column | str) -> Column:
    """Count the missing values in each expression profile."""
    return F.size(F.filter(values, is_missing)).cast("bigint")


def profile_items(matrix: ExpressionMatrix) -> dict[str, float | None]:
    """Compute metrics for both profiling reports. Fractions are ``None`` for an empty matrix."""
    per_sample = matrix.profiles.select(
        "cancer_type", count_missing("expr_values").alias("n")
    )
    per_gene = (
        matrix.cells()
        .where(is_missing(F.col("expr_value")))
        .groupBy("gene_pos")
        .count()
    )
    aggs = (
        "count(*) AS n_rows",
        "count_if(n > 0) AS n_affected",
        "zeroifnull(max(n)) AS worst",
    )
    stats, gene_rows = run_concurrently(
        matrix.spark,
        per_sample.selectExpr(*aggs, "count(DISTINCT cancer_type) AS n_classes").first,
        lambda: collect_bounded(per_gene, MAX_GENES, "genes"),
    )
    missing = [n_missing for _, n_missing in gene_rows]
    n_values = stats.n_rows * matrix.n_genes
    return {
        "n_samples": stats.n_rows,
        "n_genes": matrix.n_genes,
        "n_classes": stats.n_classes,
        "n_values": n_values,
        "missing_values": sum(missing),
        "missing_fraction": sum(missing) / n_values if n_values else None,
        "genes_with_any_missing": len(missing),
        "genes_with_>20pct_missing": sum(
            5 * n_missing > stats.n_rows for n_missing in missing
        ),
        "samples_with_any_missing": stats.n_affected,
        "max_gene_missing_fraction": (
            max(missing, default=0) / stats.n_rows if n_values else None
        ),
        "max_sample_missing_fraction": (
            stats.worst / matrix.n_genes if n_values else None
        ),
    }


def profile_reports(
    spark: SparkSession, items: Mapping[str, float | None]
) -> dict[str, DataFrame]:
    """Build the dataset summary and missing-value report from :func:`profile_items` output."""
    layouts = {
        "dataset_summary": SUMMARY_ITEMS,
        "missing_value_report": MISSING_VALUE_ITEMS,
    }
    return {
        name: item_table(spark, {item: items[item] for item in layout})
        for name, layout in layouts.items()
    }


def sample_summary(matrix: ExpressionMatrix) -> DataFrame:
    """Add each sample's missing and infinite counts, finite sum and most highly expressed gene."""
    finite = F.filter("expr_values", is_finite)
    top_position = F.array_position("expr_values", F.array_max(finite)).cast("int")
    return matrix.profiles.withColumns(
        {
            "n_genes": F.lit(matrix.n_genes).cast("bigint"),
            "n_missing": count_missing("expr_values"),
            "n_infinite": F.size(F.filter("expr_values", is_infinite)).cast("bigint"),
            "finite_sum": F.aggregate(finite, F.lit(0.0), lambda acc, x: acc + x),
            "top_gene": F.get(array_literal(matrix.genes, "string"), top_position - 1),
        }
    ).withColumn("missing_fraction", F.try_divide("n_missing", F.lit(matrix.n_genes)))


def gene_gaps(matrix: ExpressionMatrix, max_missing_fraction: float) -> DataFrame:
    """Report each gene's missing values and whether it passes the missing-value filter.

    ``worst_type`` is the cancer type with the highest missing fraction. The filter counts both
    missing and infinite values.
    """
    value = F.col("expr_value")
    type_sizes = matrix.profiles.groupBy("cancer_type").agg(
        F.count("*").alias("type_size")
    )
    n_samples = F.lit(matrix.profiles.count())
    sort_key = F.expr("struct(-n_missing / type_size AS negated_fraction, cancer_type)")
    per_gene = (
        matrix.cells("cancer_type")
        .where(value.isNull() | ~is_finite(value))
        .groupBy("gene_pos", "cancer_type")
        .agg(
            F.count_if(is_missing(value)).alias("n_missing"),
            F.count("*").alias("n_unusable"),
        )
        .join(type_sizes, "cancer_type", "left")
        .groupBy("gene_pos")
        .agg(
            F.sum("n_missing").alias("n_missing"),
            F.sum("n_unusable").alias("n_unusable"),
            F.min(F.when(F.col("n_missing") > 0, sort_key)).alias("worst"),
        )
    )
    return (
        matrix.gene_table()
        .join(per_gene, "gene_pos", "left")
        .fillna(0, ["n_missing", "n_unusable"])
        .select(
            "gene",
            "n_missing",
            F.expr("n_unusable - n_missing AS n_infinite"),
            F.try_divide("n_missing", n_samples).alias("missing_fraction"),
            F.expr("worst.cancer_type AS worst_type"),
            F.expr("-worst.negated_fraction AS worst_fraction"),
            (F.try_divide("n_unusable", n_samples) <= max_missing_fraction).alias(
                "passes_filter"
            ),
        )
    )


def class_counts(
    samples: DataFrame, n_samples: int, type_catalog: DataFrame
) -> DataFrame:
    """Return each cancer type's sample count, percentage and full name (its code if unknown)."""
    type_names = type_catalog.selectExpr("code AS cancer_type", "full_name")
    return (
        samples.groupBy("cancer_type")
        .agg(F.count("*").alias("n_samples"))
        .join(type_names, "cancer_type", "left")
        .select(
            "cancer_type",
            "n_samples",
            percent(F.col("n_samples"), n_samples).alias("sample_percent"),
            F.coalesce("full_name", "cancer_type").alias("full_name"),
        )
    )


def value_histogram(matrix: ExpressionMatrix, n_bins: int = 80) -> DataFrame:
    """Compute an equal-width histogram of finite values. The last bin includes its upper edge."""
    require_positive("n_bins", n_bins)
    cells = matrix.finite_cells()
    schema = "bin int, lower_edge double, upper_edge double"
    low, high = cells.agg(F.min("expr_value"), F.max("expr_value")).first()
    if low is None:
        return local_table(matrix.spark, [], f"{schema}, n_values bigint")
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + index * (high - low) / n_bins for index in range(n_bins + 1)]

    # Floating-point division can be off by one bin, so compare against the nearest inner edge.
    value = F.col("expr_value").cast("double")
    nearest_edge = ((value - low) * (n_bins / (high - low or 1)) + 0.5).cast("int")
    nearest_edge = F.least(nearest_edge, F.lit(n_bins - 1))
    bin_index = nearest_edge - (
        value < array_literal(edges, "double")[nearest_edge]
    ).cast("int")
    counts = cells.groupBy(bin_index.alias("bin")).agg(F.count("*").alias("n_values"))
    bins = local_table(matrix.spark, zip(range(n_bins), edges, edges[1:]), schema)
    return bins.join(counts, "bin", "left").fillna(0, "n_values")


def sample_values(
    matrix: ExpressionMatrix, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``size`` finite cells without replacement, taking the smallest seeded hashes.

    Hashes are uniform, so those more than ten standard deviations above the expected largest
    selected hash can safely be filtered out before sorting.
    """
    require_positive("The sample size", size)
    hash_threshold = (size + 10 * math.sqrt(size) + 100) / max(
        matrix.finite_cells().count(), 1
    )
    sampled = (
        matrix.finite_cells("sample_col")
        .withColumn("lot", uniform_hash(seed, "sample_col", "gene_pos"))
        .where(F.col("lot") < hash_threshold)
        .orderBy("lot", "sample_col", "gene_pos")
        .limit(size)
    )
    return matrix.name_genes(sampled).select("sample_col", "gene", "expr_value")


def gene_summary(matrix: ExpressionMatrix) -> DataFrame:
    """Return each gene's missing and infinite counts, finite sum and top sample.

    The top sample has the largest finite value, with ties broken by ascending ``sample_col``.
    """
    value = F.col("expr_value")
    finite = F.when(is_finite(value), value.cast("double"))
    top_cell = F.min(F.when(finite.isNotNull(), F.struct(0 - finite, "sample_col")))
    per_gene = (
        matrix.cells("sample_col")
        .groupBy("gene_pos")
        .agg(
            F.count_if(is_missing(value)).alias("n_missing"),
            F.count_if(is_infinite(value)).alias("n_infinite"),
            F.zeroifnull(F.sum(finite)).alias("finite_sum"),
            top_cell["sample_col"].alias("top_sample"),
        )
    )
    metrics = per_gene.columns[1:]
    return matrix.name_genes(per_gene).selectExpr(
        "gene", "gene_pos + 1 AS gene_order", *metrics
    )
