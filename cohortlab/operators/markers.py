"""Extract candidate marker genes from model weights across multiple runs.

``weights`` has ``run_id, model_name, row_idx, weights``, and ``runs`` has ``run_id, class_names,
feature_names``. Non-finite weights and weights without a gene name are ignored. Ties are always
broken by ascending gene position.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.numbers import is_finite

L2_MODEL = "LogReg_L2"
L1_MODEL = "LogReg_L1"
FOREST_MODEL = "RandomForest"
NONZERO_THRESHOLD = 1e-8

# Sizes of the three gene lists compared by method_overlap.
GENES_PER_CLASS = 15
SPARSE_GENES = 100
FOREST_GENES = 30


def top_genes_per_class(
    weights: DataFrame,
    runs: DataFrame,
    top_n: int = GENES_PER_CLASS,
    model_name: str = L2_MODEL,
) -> DataFrame:
    """Return the ``top_n`` genes per class, ranked by signed coefficient for that class.

    A binary model has one coefficient row, which is used as is for class 1 and negated for class 0.
    """
    class_weights = (
        _model_rows(weights, runs, model_name)
        .withColumn("is_binary", F.size("class_names") == 2)
        .where("row_idx >= 0 AND row_idx < if(is_binary, 1, size(class_names))")
        .selectExpr(
            "*", "explode(if(is_binary, array(0, 1), array(int(row_idx)))) AS class_idx"
        )
        .selectExpr("*", "if(is_binary AND class_idx = 0, -1, 1) AS direction")
    )
    return _rank_top_genes(class_weights, F.col("direction"), top_n).selectExpr(
        "run_id",
        "class_idx",
        "rank",
        "class_names[class_idx] AS class_name",
        "gene",
        "weight AS coef",
        "direction * weight AS class_direction_score",
        "abs(weight) AS abs_coef",
    )


def nonzero_genes(
    weights: DataFrame,
    runs: DataFrame,
    threshold: float = NONZERO_THRESHOLD,
    model_name: str = L1_MODEL,
) -> DataFrame:
    """Rank genes with a nonzero coefficient in any class by maximum absolute coefficient."""
    max_coefs = (
        weights.where(F.col("model_name") == model_name)
        .selectExpr("run_id", "posexplode(weights) AS (position, weight)")
        .where(is_finite(F.col("weight")) & (F.abs("weight") > threshold))
        .groupBy("run_id", "position")
        .agg(F.max(F.abs("weight")).alias("max_abs_coef"))
    )
    gene_names = runs.selectExpr(
        "run_id", "posexplode(feature_names) AS (position, gene)"
    ).dropna()
    rank_window = Window.partitionBy("run_id").orderBy(
        F.desc("max_abs_coef"), "position"
    )
    return max_coefs.join(gene_names, ["run_id", "position"]).select(
        "run_id", F.row_number().over(rank_window).alias("rank"), "gene", "max_abs_coef"
    )


def forest_top_genes(
    weights: DataFrame, runs: DataFrame, top_n: int = FOREST_GENES
) -> DataFrame:
    """Return each run's ``top_n`` genes by random forest feature importance."""
    importances = _model_rows(weights, runs, FOREST_MODEL).where("row_idx = 0")
    top_genes = _rank_top_genes(importances, F.lit(1), top_n)
    return top_genes.selectExpr("run_id", "rank", "gene", "weight AS importance")


def gene_overlap(gene_lists: Mapping[str, DataFrame]) -> DataFrame:
    """Flag membership in each list per run and gene, and count the matches in ``n_tables``."""
    tagged = (
        genes.select("run_id", "gene", F.lit(flag).alias("flag"))
        for flag, genes in gene_lists.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("run_id", "gene")
        .agg(*(F.bool_or(F.col("flag") == flag).alias(flag) for flag in gene_lists))
        .withColumn("n_tables", sum(F.col(flag).cast("int") for flag in gene_lists))
    )


def method_overlap(
    per_class: DataFrame, nonzero: DataFrame, forest: DataFrame
) -> DataFrame:
    """Compute the overlap between the L2, L1 and random forest gene lists."""
    top_nonzero = nonzero.where(F.col("rank") <= SPARSE_GENES)
    return gene_overlap({"in_l2": per_class, "in_l1": top_nonzero, "in_forest": forest})


def marker_recurrence(per_class: DataFrame) -> DataFrame:
    """Compute, per class name and gene, the fraction of that class's runs that list the gene."""
    markers = per_class.where("class_name IS NOT NULL")
    runs_per_class = markers.groupBy("class_name").agg(
        F.count_distinct("run_id").alias("n_class_runs")
    )
    return (
        markers.groupBy("class_name", "gene")
        .agg(
            F.count_distinct("run_id").alias("n_runs"), F.min("rank").alias("best_rank")
        )
        .join(runs_per_class, "class_name")
        .withColumn("recurrence", F.col("n_runs") / F.col("n_class_runs"))
    )


def _model_rows(weights: DataFrame, runs: DataFrame, model_name: str) -> DataFrame:
    return weights.where(F.col("model_name") == model_name).join(runs, "run_id")


def _rank_top_genes(df: DataFrame, direction: Column, top_n: int) -> DataFrame:
    """Add ``rank, gene, weight`` for the top genes, sorting within each row to avoid a shuffle."""
    entries = F.transform(
        "weights",
        lambda weight, position: F.struct(
            (-direction * weight).alias("order"),
            position.alias("position"),
            F.get("feature_names", position).alias("gene"),
            weight.alias("weight"),
        ),
    )
    valid_entries = F.filter(
        entries, lambda entry: is_finite(entry.weight) & entry.gene.isNotNull()
    )
    top_entries = F.posexplode(F.slice(F.sort_array(valid_entries), 1, top_n)).alias(
        "place", "entry"
    )
    return df.select("*", top_entries).selectExpr(
        "*", "place + 1 AS rank", "entry.gene", "entry.weight"
    )
