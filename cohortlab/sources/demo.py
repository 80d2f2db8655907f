"""Synthetic dataset of configurable size, for running a study without real input files."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.arrays import array_literal, to_lists
from cohortlab.operators.cohort import Cohort
from cohortlab.operators.matrix import ExpressionMatrix
from cohortlab.runtime.session import task_slots
from cohortlab.runtime.workspace import checkpoint
from cohortlab.settings import DEFAULT_SEED, require_positive
from cohortlab.sources.matrix_cache import Dataset

# Each class has a block of upregulated genes. These set the stride between blocks, the block
# length, and the mean and standard deviation of the per-class expression shift.
BLOCK_STEP = 30
BLOCK_LENGTH = 50
SHIFT_MEAN = 2.5
SHIFT_DEVIATION = 0.3

CELLS_PER_TASK = 1 << 23


def demo_dataset(
    spark: SparkSession,
    n_classes: int = 5,
    samples_per_class: int = 80,
    n_genes: int = 1000,
    class_names: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> Dataset:
    """Generate standard normal noise with overlapping, class-specific blocks of upregulated genes.

    Classes without a supplied name get a numbered one. Each sample is seeded by its ID, so its
    values do not depend on partitioning.
    """
    require_positive(
        "Each size of the demo", min(n_classes, samples_per_class, n_genes)
    )
    default_names = (
        f"CANCER_{number:02d}" for number in range(len(class_names) + 1, n_classes + 1)
    )
    names = [*class_names, *default_names][:n_classes]
    n_samples = n_classes * samples_per_class
    shifts = np.random.default_rng(seed).normal(SHIFT_MEAN, SHIFT_DEVIATION, n_classes)

    @F.arrow_udf("array<float>")
    def generate_profiles(sample_ids: pa.Array) -> pa.Array:
        values = np.empty((len(sample_ids), n_genes), np.float32)
        for profile, sample_id in zip(values, sample_ids.to_pylist()):
            np.random.default_rng([seed, sample_id + 1]).standard_normal(
                dtype=np.float32, out=profile
            )
            class_idx = sample_id // samples_per_class
            profile[class_idx * BLOCK_STEP % n_genes :][:BLOCK_LENGTH] += shifts[
                class_idx
            ]
        return to_lists(values)

    n_partitions = max(task_slots(spark), n_samples * n_genes // CELLS_PER_TASK)
    class_name = array_literal(names, "string")[
        F.expr(f"int(id div {samples_per_class})")
    ]
    profiles = checkpoint(
        spark.range(n_samples, numPartitions=n_partitions).select(
            F.format_string("DEMO-%04d", "id").alias("sample_col"),
            class_name.alias("cancer_type"),
            generate_profiles("id").alias("expr_values"),
        )
    )
    cohort = Cohort(
        profiles.drop("expr_values"), dict.fromkeys(names, samples_per_class), n_samples
    )
    return Dataset(
        cohort,
        ExpressionMatrix(profiles, tuple(f"GENE_{n:04d}" for n in range(n_genes))),
    )
