"""Deterministic jobs that split the panel samples or sample patients from the clinical records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import clinical, sampling
from cohortlab.operators.splitting import Split
from cohortlab.runtime.workspace import checkpoint
from cohortlab.settings import DEFAULT_SEED, SplitSettings
from cohortlab.sources.tables import read_table


def stratified_train_test_split(
    spark: SparkSession, data_dir: str, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Hold out a fraction of each class for testing. Classes too small to split are logged."""
    split = _panel_split(spark, data_dir, settings)
    assigned = split.assign(split.samples).where("subset <> 'unused'")
    return assigned.select("sample_col", "cancer_type", "subset")


def stratified_validation_split(
    spark: SparkSession, data_dir: str, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Hold out a stratified validation set from the training samples for early stopping."""
    split = _panel_split(spark, data_dir, settings)
    train = split.assign(split.samples).where("subset = 'train'")
    return train.selectExpr(
        "sample_col", "cancer_type", "if(is_validation, 'validation', 'fit') AS subset"
    )


def class_encoding_weights(
    spark: SparkSession, data_dir: str, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Label-encode the classes and compute balanced class weights for training."""
    return _panel_split(spark, data_dir, settings).classes()


def proportional_sample(
    spark: SparkSession, data_dir: str, size: int = 3000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample patients in proportion to class size, with at least one per class."""
    return sampling.draw_proportional(
        _load_labelled_patients(spark, data_dir), "patient_barcode", size, seed
    )


def equal_quota_sample(
    spark: SparkSession, data_dir: str, size: int = 3000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample patients with an equal quota per class, so rare types are visible in plots."""
    return sampling.draw_equal_quotas(
        _load_labelled_patients(spark, data_dir), "patient_barcode", size, seed
    )


def per_class_cap_sample(
    spark: SparkSession, data_dir: str, cap: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Downsample large classes for quick experiments, keeping small classes in full."""
    sampled = sampling.cap_per_class(
        _load_labelled_patients(spark, data_dir), "patient_barcode", cap, seed
    )
    return sampled.withColumn("draw_rank", sampled.draw_rank.cast("int"))


def _panel_split(spark: SparkSession, data_dir: str, settings: SplitSettings) -> Split:
    return Split.of(read_table(spark, data_dir, "panel_profiles"), settings)


def _load_labelled_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = clinical.patient_labels(read_table(spark, data_dir, "clinical_records"))
    return checkpoint(labels.select("patient_barcode", "cancer_type").dropna())
