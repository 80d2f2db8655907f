"""Compute per-gene moments and medians of finite values for any number of samples.

Spark's built-in exact median collects all of a group's values in one task, regardless of size. This
module does so only up to ``GATHER_LIMIT``. Above that, it tracks bounds on each gene's middle
values and narrows them with histogram passes until the values in range are few enough to collect.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.arrays import to_matrix
from cohortlab.functions.numbers import finite_or_null, round_significant
from cohortlab.operators.matrix import ExpressionMatrix
from cohortlab.runtime.bounded import MAX_GENES, collect_bounded, materialize_bounded
from cohortlab.runtime.session import use_small_batches

GATHER_LIMIT = 1 << 21
NARROWING_BINS = 256
GENE_STATS_SCHEMA = "n_present bigint, mean double, variance double, median double"


def gene_moments(matrix: ExpressionMatrix) -> DataFrame:
    """Compute counts, range, mean and sample variance of finite values per ``gene_pos``."""
    value = finite_or_null(F.col("expr_value")).cast("double")
    return (
        matrix.cells()
        .select("gene_pos", value.alias("value"))
        .groupBy("gene_pos")
        .agg(
            F.expr("count(value) AS n_present"),
            F.expr("count(*) - count(value) AS n_missing"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
            F.expr("var_samp(value) * int(min(value) < max(value)) AS variance"),
        )
    )


def rank_by_variance(genes: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows by ``variance`` with ``rank``; nulls last, ties by ``gene_pos``."""
    sort_cols = [F.desc_nulls_last("sort_key"), F.col("gene_pos")]
    sorted_genes = genes.withColumn("sort_key", round_significant("variance")).orderBy(
        sort_cols
    )
    rank = F.row_number().over(Window.orderBy(sort_cols))
    return sorted_genes.limit(top_n).withColumn("rank", rank).drop("sort_key")


def approximate_medians(matrix: ExpressionMatrix, rank_error: float) -> DataFrame:
    """Compute ``gene_pos, n_present, median`` in one pass using fixed-size quantile sketches.

    The median's rank is off by at most ``rank_error`` times the number of values. Half of that
    error budget is reserved for merging sketches.
    """
    median = F.percentile_approx("expr_value", 0.5, math.ceil(2 / rank_error)).cast(
        "double"
    )
    by_gene = matrix.finite_cells().groupBy("gene_pos")
    return by_gene.agg(F.count("*").alias("n_present"), median.alias("median"))


def describe_genes(matrix: ExpressionMatrix, n_samples: int) -> DataFrame:
    """Return ``gene_pos, n_present, mean, variance`` and the exact ``median`` per gene.

    Genes with no finite values are omitted.
    """
    if n_samples <= GATHER_LIMIT:
        max_float = np.full((matrix.n_genes, 1), np.finfo(np.float32).max)
        stats = F.arrow_udf(_describe, GENE_STATS_SCHEMA)("parts").alias("described")
        gene_values = _collect_values_in_range(matrix, -max_float, max_float)
        return gene_values.select("gene_pos", stats).select("gene_pos", "described.*")
    moments = materialize_bounded(gene_moments(matrix), MAX_GENES, "genes")
    stats = _compute_medians_by_binning(matrix, moments).join(
        F.broadcast(moments), "gene_pos"
    )
    return stats.select("gene_pos", "n_present", "mean", "variance", "median")


def _compute_medians_by_binning(
    matrix: ExpressionMatrix, moments: DataFrame
) -> DataFrame:
    bounds = moments.where("n_present > 0").selectExpr(
        "gene_pos",
        "low",
        "high",
        "n_present AS n_inside",
        "(n_present + 1) div 2 AS first_rank",
        "n_present div 2 + 1 AS second_rank",
    )
    is_unresolved = F.col("low") < F.col("high")
    exceeds_limit = is_unresolved & (F.col("n_inside") > GATHER_LIMIT)
    while not bounds.where(exceeds_limit).isEmpty():
        narrowed = _narrow_median_bounds(matrix, bounds.where(exceeds_limit))
        bounds = materialize_bounded(
            bounds.where(~exceeds_limit).unionByName(narrowed), MAX_GENES, "genes"
        )
    resolved = bounds.where(~is_unresolved).selectExpr("gene_pos", "low AS median")
    low, high = np.full((2, matrix.n_genes, 1), np.nan)
    for row in collect_bounded(bounds.where(is_unresolved), MAX_GENES, "genes"):
        low[row.gene_pos], high[row.gene_pos] = row.low, row.high
    median = F.arrow_udf(_midpoint_of_ranks, "double")(
        "parts", "first_rank", "second_rank"
    )
    gene_values = _collect_values_in_range(matrix, low, high).join(
        F.broadcast(bounds), "gene_pos"
    )
    return resolved.unionByName(gene_values.select("gene_pos", median.alias("median")))


def _narrow_median_bounds(matrix: ExpressionMatrix, bounds: DataFrame) -> DataFrame:
    """Narrow each gene's bounds to the histogram bin that contains both middle ranks.

    If the two ranks fall in different bins, their values are the maximum of one bin and the
    minimum of the other, so both bounds are set to their midpoint.
    """
    cumulative_count = F.sum("n").over(Window.partitionBy("gene_pos").orderBy("bin"))

    def find_bin(rank_col: str) -> Column:
        contains_rank = F.expr(f"{rank_col} BETWEEN n_before + 1 AND n_before + n")
        return F.max(
            F.when(contains_rank, F.struct("n_before", "n", "smallest", "largest"))
        )

    return (
        matrix.cells()
        .join(F.broadcast(bounds), "gene_pos")
        .where("expr_value BETWEEN low AND high")
        .groupBy(
            "gene_pos",
            F.expr(f"int((expr_value - low) / (high - low) * {NARROWING_BINS}) AS bin"),
        )
        .agg(
            F.count("*").alias("n"),
            F.min("expr_value").cast("double").alias("smallest"),
            F.max("expr_value").cast("double").alias("largest"),
        )
        .withColumn("n_before", cumulative_count - F.col("n"))
        .join(F.broadcast(bounds), "gene_pos")
        .groupBy("gene_pos", "first_rank", "second_rank")
        .agg(find_bin("first_rank").alias("a"), find_bin("second_rank").alias("b"))
        .selectExpr(
            "gene_pos",
            "if(a = b, a.smallest, (a.largest + b.smallest) / 2) AS low",
            "if(a = b, a.largest, (a.largest + b.smallest) / 2) AS high",
            "a.n AS n_inside",
            "first_rank - a.n_before AS first_rank",
            "second_rank - a.n_before AS second_rank",
        )
    )


def _collect_values_in_range(
    matrix: ExpressionMatrix, low: np.ndarray, high: np.ndarray
) -> DataFrame:
    """Collect each gene's in-range values into ``parts``, one packed float32 buffer per batch."""
    use_small_batches(matrix.spark)

    def transpose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_gene = to_matrix(batch["expr_values"], len(low), np.float32).T.copy()
            in_range = (by_gene >= low) & (by_gene <= high)
            gene_indices = np.flatnonzero(in_range.any(axis=1)).astype(np.int32)
            parts = pa.array(
                [by_gene[i][in_range[i]].tobytes() for i in gene_indices], pa.binary()
            )
            yield pa.record_batch({"gene_pos": gene_indices, "part": parts})

    parts = matrix.profiles.select("expr_values").mapInArrow(
        transpose, "gene_pos int, part binary"
    )
    return parts.groupBy("gene_pos").agg(F.expr("collect_list(part) AS parts"))


def _sorted_values(parts: pa.Array) -> Iterator[np.ndarray]:
    return (
        np.sort(np.frombuffer(b"".join(buffers.as_py()), np.float32)).astype(float)
        for buffers in parts
    )


def _describe(parts: pa.Array) -> pa.Array:
    rows = []
    for values in _sorted_values(parts):
        n = len(values)
        median = (values[(n - 1) // 2] + values[n // 2]) / 2
        offsets = values - median
        rows.append(
            (n, median + offsets.mean(), offsets.var(ddof=1) if n > 1 else None, median)
        )
    stat_fields = dict.fromkeys(("mean", "variance", "median"), pa.float64())
    return pa.array(rows, pa.struct({"n_present": pa.int64()} | stat_fields))


def _midpoint_of_ranks(parts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    genes = zip(_sorted_values(parts), first.to_pylist(), second.to_pylist())
    return pa.array(
        [(values[a - 1] + values[b - 1]) / 2 for values, a, b in genes], pa.float64()
    )
