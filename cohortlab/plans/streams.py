"""Streaming jobs that process all available data in a table and return the persisted result.

Rerunning a job with the same ``state_dir`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators.matrix import ExpressionMatrix
from cohortlab.plans.panel_models import fit_panel_scorer
from cohortlab.runtime.workspace import new_folder
from cohortlab.sources.model_store import ModelStore
from cohortlab.sources.tables import read_table, stream_table
from cohortlab.streaming.confusion import ConfusionStream
from cohortlab.streaming.ingest import IngestStream
from cohortlab.streaming.labels import LabelStream
from cohortlab.streaming.panel import (
    DailyProfileStream,
    GeneStatisticsStream,
    ScoringStream,
)


def stream_expression_ingest(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Ingest readings from incoming expression lines and aggregate them per sample column."""
    job = IngestStream(spark, state_dir or new_folder(spark, "readings"))
    return job.catch_up(stream_table(spark, data_dir, "expression_lines"))


def stream_clinical_label_merge(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert incoming clinical records into the patient label table."""
    job = LabelStream(spark, state_dir or new_folder(spark, "labels"))
    return job.catch_up(stream_table(spark, data_dir, "clinical_records"))


def stream_gene_statistics(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Track each panel gene's missing count, mean and variance to detect failing probes early."""
    panel = _stream_panel(spark, data_dir)
    job = GeneStatisticsStream(
        spark, state_dir or new_folder(spark, "genes"), panel.genes
    )
    return job.catch_up(panel.profiles)


def stream_daily_profile(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Track sample volume and missing values per assay day to detect lab quality issues."""
    panel = _stream_panel(spark, data_dir)
    job = DailyProfileStream(spark, state_dir or new_folder(spark, "days"), panel.genes)
    return job.catch_up(panel.profiles)


def stream_confusion_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Incrementally update each model's confusion counts as predictions are logged."""
    runs = read_table(spark, data_dir, "model_runs")
    job = ConfusionStream(spark, state_dir or new_folder(spark, "confusions"), runs)
    return job.catch_up(stream_table(spark, data_dir, "model_predictions"))


def stream_sample_scoring(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Predict the cancer type of incoming samples and flag those that may be mislabelled.

    The model is fitted and saved on the first run only, so the same model scores all samples.
    """
    state_dir = state_dir or new_folder(spark, "scores")
    store = ModelStore.at(spark, state_dir)
    if not store.has_scorer():
        store.save_scorer(fit_panel_scorer(spark, data_dir))
    panel = _stream_panel(spark, data_dir)
    job = ScoringStream(spark, state_dir, panel.genes, store.load_scorer())
    return job.catch_up(panel.profiles)


def _stream_panel(spark: SparkSession, data_dir: str) -> ExpressionMatrix:
    profiles = stream_table(spark, data_dir, "panel_profiles")
    return ExpressionMatrix.from_panel(
        profiles, read_table(spark, data_dir, "panel_genes")
    )
