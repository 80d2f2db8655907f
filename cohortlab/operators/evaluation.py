"""Compute classifier metrics and confusion matrices across multiple runs and models.

``predictions`` has ``run_id, model_name, sample_col, y_true, y_pred``, and ``runs`` has ``run_id``
and ``class_names``. Predictions are aggregated to confusion counts before any join, so downstream
steps process at most k * k rows per model with k classes, regardless of run size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.numbers import safe_divide
from cohortlab.runtime.session import task_slots

MODEL_KEYS = ["run_id", "model_name"]
CELL_KEYS = [*MODEL_KEYS, "y_true", "y_pred"]
NETWORK_MODEL = "MLP"
METRICS = [
    "accuracy",
    "balanced_accuracy",
    "macro_precision",
    "macro_recall",
    "macro_f1",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
]
CLASS_PAIR_SEPARATOR = " \N{RIGHTWARDS ARROW} "


def has_valid_class_indices() -> Column:
    """Return a predicate that both class indices are non-null and non-negative."""
    return F.expr("y_true >= 0 AND y_pred >= 0")


def confusion_counts(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Count ``n_samples`` per non-empty confusion cell, dropping duplicate and invalid rows."""
    deduplicated = (
        predictions.where(has_valid_class_indices())
        .select(*CELL_KEYS, "sample_col")
        .distinct()
    )
    return filter_valid_cells(
        deduplicated.groupBy(CELL_KEYS).agg(F.count("*").alias("n_samples")), runs
    )


def filter_valid_cells(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep cells from known runs whose class indices are below the run's class count.

    The result is partitioned by run for all downstream steps.
    """
    class_counts = runs.select("run_id", F.size("class_names").alias("n_classes"))
    in_bounds = F.greatest("y_true", "y_pred") < F.col("n_classes")
    return (
        cells.repartition("run_id")
        .join(class_counts, "run_id")
        .where(in_bounds)
        .drop("n_classes")
    )


def with_rates(cells: DataFrame) -> DataFrame:
    """Add the ``support`` of each cell's true class, and the cell's ``rate`` within it."""
    support = F.sum("n_samples").over(Window.partitionBy(*MODEL_KEYS, "y_true"))
    return cells.withColumn("support", support).withColumn(
        "rate", safe_divide("n_samples", "support")
    )


def model_metrics(counts: DataFrame) -> DataFrame:
    """Compute each model's ``METRICS`` and its ``rank`` by macro F1 within the run.

    Macro averages cover classes present in ``y_true`` or ``y_pred``; balanced accuracy covers
    only those present in ``y_true``.
    """
    scores = {"precision": "precision", "recall": "recall", "f1": "f1_score"}
    metrics = (
        _with_scores(_class_totals(counts))
        .groupBy(MODEL_KEYS)
        .agg(
            F.expr("sum(support) AS n_samples"),
            F.expr("sum(correct) / sum(support) AS accuracy"),
            F.expr("avg(recall) FILTER (WHERE support > 0) AS balanced_accuracy"),
            *(F.avg(score).alias(f"macro_{name}") for name, score in scores.items()),
            *(
                _support_weighted_mean(score).alias(f"weighted_{name}")
                for name, score in scores.items()
            ),
        )
    )
    rank_window = Window.partitionBy("run_id").orderBy(
        F.round("macro_f1", 9).desc(), "model_name"
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return metrics.select(*MODEL_KEYS, rank, "n_samples", *METRICS)


def confusion_matrices(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Build dense confusion matrices with class names, ``n_samples``, ``support`` and ``rate``.

    Each model's counts are aggregated into one row of nested maps, which is exploded into the
    full matrix without another shuffle.
    """
    by_model = (
        counts.groupBy(*MODEL_KEYS, "y_true")
        .agg(
            F.expr("sum(n_samples) AS support"),
            _as_map("y_pred", "n_samples").alias("cells"),
        )
        .groupBy(MODEL_KEYS)
        .agg(_as_map("y_true", "struct(support, cells)").alias("lines"))
    )
    return (
        _with_class_names(by_model, runs)
        .selectExpr("*", "posexplode(class_names) AS (y_true, true_class)")
        .selectExpr("* EXCEPT (lines)", "lines[y_true] AS line")
        .selectExpr("*", "posexplode(class_names) AS (y_pred, predicted_class)")
        .selectExpr(
            *(*CELL_KEYS, "true_class", "predicted_class"),
            "zeroifnull(line.cells[y_pred]) AS n_samples",
            "zeroifnull(line.support) AS support",
        )
        .withColumn("rate", safe_divide("n_samples", "support"))
    )


def classification_reports(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Report per-class precision, recall and F1, then accuracy, macro and weighted averages."""
    scores = ("precision", "recall", "f1_score")
    accuracy = F.expr("sum(correct) / sum(support)")
    n_classes = F.count("*").cast("int")
    total_support = F.sum("support")

    def build_row(row_no: Column, name: Column, *values: Column) -> Column:
        fields = (
            v.cast("double").alias(c) for v, c in zip(values, [*scores, "support"])
        )
        return F.struct(row_no.alias("row_no"), name.alias("class_name"), *fields)

    class_rows = F.collect_list(
        build_row(*map(F.col, ("class_idx", "class_name", *scores, "support")))
    )
    summary_rows = F.array(
        build_row(n_classes, F.lit("accuracy"), accuracy, accuracy, accuracy, accuracy),
        build_row(
            n_classes + 1, F.lit("macro avg"), *map(F.avg, scores), total_support
        ),
        build_row(
            n_classes + 2,
            F.lit("weighted avg"),
            *map(_support_weighted_mean, scores),
            total_support,
        ),
    )
    return (
        _with_scores(_zero_filled_class_totals(counts, runs))
        .groupBy(MODEL_KEYS)
        .agg(F.concat(F.sort_array(class_rows), summary_rows).alias("lines"))
        .select(*MODEL_KEYS, F.inline("lines"))
    )


def per_class_accuracy(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute per-class accuracy and rank classes by ascending recall.

    Classes with zero support have null recall and an accuracy of 0.
    """
    rank_window = Window.partitionBy(MODEL_KEYS).orderBy(
        F.asc_nulls_last("class_recall"), "class_idx"
    )
    return (
        _zero_filled_class_totals(counts, runs)
        .select(
            *(*MODEL_KEYS, "class_idx", "class_name", "support", "correct"),
            F.try_divide("correct", "support").alias("class_recall"),
            safe_divide("correct", "support").alias("class_accuracy"),
        )
        .withColumn("weakness_rank", F.row_number().over(rank_window))
    )


def top_confusion_pairs(
    counts: DataFrame, runs: DataFrame, top_n: int = 15
) -> DataFrame:
    """Return each model's ``top_n`` most confused class pairs.

    Pairs are ranked by error rate within the true class so that large classes do not dominate.
    """
    rank_window = Window.partitionBy(MODEL_KEYS).orderBy(
        F.desc("rate"), F.desc("n_samples"), "y_true", "y_pred"
    )
    true_class = F.get("class_names", "y_true")
    predicted_class = F.get("class_names", "y_pred")
    return (
        with_rates(counts)
        .where("y_true <> y_pred")
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= top_n)
        .join(runs, "run_id")
        .select(
            *MODEL_KEYS,
            "rank",
            true_class.alias("true_class"),
            predicted_class.alias("predicted_class"),
            F.concat(true_class, F.lit(CLASS_PAIR_SEPARATOR), predicted_class).alias(
                "pair_label"
            ),
            "n_samples",
            F.col("rate").alias("error_rate"),
        )
    )


def best_models(metrics: DataFrame) -> DataFrame:
    """Return each run's best model in the ``overall`` and ``classical`` (non-MLP) categories."""
    categories = F.when(
        F.col("model_name") == NETWORK_MODEL, F.expr("array('overall')")
    )
    categories = categories.otherwise(F.expr("array('overall', 'classical')"))
    return (
        metrics.withColumn("contest", F.explode(categories))
        .groupBy("run_id", "contest")
        .agg(
            *(
                F.min_by(column, "rank").alias(column)
                for column in ("model_name", "macro_f1")
            )
        )
    )


def _class_totals(counts: DataFrame) -> DataFrame:
    """Aggregate ``support, correct, predicted`` for each class in ``y_true`` or ``y_pred``."""
    unpivot_expr = """inline(array(
        struct(y_true AS class_idx, n_samples AS support, 0L AS predicted),
        struct(y_pred AS class_idx, 0L AS support, n_samples AS predicted)))"""
    return (
        counts.selectExpr(*MODEL_KEYS, "y_true = y_pred AS is_hit", unpivot_expr)
        .groupBy(*MODEL_KEYS, "class_idx")
        .agg(
            F.expr("sum(support) AS support"),
            F.expr("sum(if(is_hit, support, 0)) AS correct"),
            F.expr("sum(predicted) AS predicted"),
        )
    )


def _zero_filled_class_totals(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return totals for every class in the run, zero-filling those absent from a model's counts."""
    totals = _as_map("class_idx", "struct(support, correct, predicted)").alias("totals")
    return (
        _with_class_names(_class_totals(counts).groupBy(MODEL_KEYS).agg(totals), runs)
        .selectExpr("*", "posexplode(class_names) AS (class_idx, class_name)")
        .withColumn("own", F.expr("totals[class_idx]"))
        .select(*MODEL_KEYS, "class_idx", "class_name", "own.*")
        .fillna(0, ["support", "correct", "predicted"])
    )


def _as_map(key: str, value: str) -> Column:
    return F.expr(f"map_from_entries(collect_list(struct({key}, {value})))")


def _with_class_names(models: DataFrame, runs: DataFrame) -> DataFrame:
    """Join ``class_names`` and repartition by model.

    These few rows are exploded downstream, which Spark cannot account for when sizing partitions.
    """
    joined = models.join(runs.select("run_id", "class_names"), "run_id")
    return joined.repartition(task_slots(models.sparkSession), *MODEL_KEYS)


def _with_scores(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "precision": safe_divide("correct", "predicted"),
            "recall": safe_divide("correct", "support"),
            "f1_score": safe_divide(
                F.expr("2 * correct"), F.expr("support + predicted")
            ),
        }
    )


def _support_weighted_mean(score: str) -> Column:
    return F.expr(f"sum({score} * support) / sum(support)")
