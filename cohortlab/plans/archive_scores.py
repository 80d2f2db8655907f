"""Jobs that evaluate the logged predictions of all archived runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import agreement, evaluation, roc
from cohortlab.operators.evaluation import METRICS, MODEL_KEYS
from cohortlab.runtime.session import repartition_small_scan
from cohortlab.runtime.workspace import checkpoint
from cohortlab.sources.reports import Reports
from cohortlab.sources.tables import read_table


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model and rank it within its run by macro F1, which weights classes equally."""
    counts, _ = read_counts(spark, data_dir)
    return evaluation.model_metrics(counts)


def roc_auc_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC from its predicted probabilities."""
    predictions, runs = _read_log(spark, data_dir)
    return roc.roc_auc(
        repartition_small_scan(predictions, *MODEL_KEYS, "sample_col"), runs
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix, including zero-count cells."""
    return evaluation.confusion_matrices(*read_counts(spark, data_dir)).drop("support")


def classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class and aggregate precision, recall and F1 for each model."""
    return evaluation.classification_reports(*read_counts(spark, data_dir))


def per_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class accuracy to identify each model's worst-performing classes."""
    return evaluation.per_class_accuracy(*read_counts(spark, data_dir))


def top_confusion_pairs(
    spark: SparkSession, data_dir: str, top_n: int = 15
) -> DataFrame:
    """Return each model's ``top_n`` most frequently confused class pairs."""
    return evaluation.top_confusion_pairs(*read_counts(spark, data_dir), top_n)


def best_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrices for each run's best overall model and best classical model."""
    counts, runs = read_counts(spark, data_dir)
    counts = checkpoint(counts)
    best_df = checkpoint(evaluation.best_models(evaluation.model_metrics(counts)))
    matrices = evaluation.confusion_matrices(
        counts.join(best_df, MODEL_KEYS, "left_semi"), runs
    )
    return best_df.join(matrices, MODEL_KEYS).select(
        "run_id",
        "contest",
        "y_true",
        "y_pred",
        "model_name",
        "macro_f1",
        "n_samples",
        "rate",
    )


def partition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model's predictions as a clustering, invariant to label permutation."""
    counts, _ = read_counts(spark, data_dir)
    return agreement.partition_agreement(counts, MODEL_KEYS, "y_true", "y_pred")


def evaluation_report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export five CSV reports covering all runs and return the exported metrics in long format."""
    counts, runs = read_counts(spark, data_dir)
    counts = checkpoint(counts)
    metrics = evaluation.model_metrics(counts).join(
        roc_auc_scores(spark, data_dir), MODEL_KEYS
    )
    writer = Reports.at(spark, output_dir)
    writer.write_all(
        {
            "model_metrics": metrics,
            "confusion_matrices": evaluation.confusion_matrices(counts, runs).drop(
                "support"
            ),
            "classification_reports": evaluation.classification_reports(counts, runs),
            "per_class_accuracy": evaluation.per_class_accuracy(counts, runs),
            "top_confusion_pairs": evaluation.top_confusion_pairs(counts, runs),
        }
    )
    exported = writer.read("model_metrics", metrics.schema)
    return exported.unpivot(MODEL_KEYS, [*METRICS, "roc_auc"], "metric", "score")


def read_counts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the confusion counts and run metadata for all archived runs."""
    predictions, runs = _read_log(spark, data_dir)
    return evaluation.confusion_counts(predictions, runs), runs


def _read_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    predictions = read_table(spark, data_dir, "model_predictions")
    return predictions, read_table(spark, data_dir, "model_runs")
