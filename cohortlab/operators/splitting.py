"""Stratified train/validation/test splitting and class label indexing."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.identifiers import draw_key
from cohortlab.operators.sampling import class_sizes, filter_by_rank_ranges
from cohortlab.runtime.bounded import MAX_CLASSES, collect_bounded, local_table
from cohortlab.settings import SplitSettings

log = logging.getLogger(__name__)

MIN_CLASS_SIZE = 2


def allocate_holdout_counts(
    sizes: Mapping[str, int], fraction: float
) -> dict[str, int]:
    """Allocate ``ceil(fraction * n)`` holdout samples across classes.

    Uses the largest remainder method, with ties broken by ascending class name.
    """
    population = sum(sizes.values())
    total = math.ceil(Fraction(str(fraction)) * population)
    shares = {
        name: divmod(size * total, population or 1) for name, size in sizes.items()
    }
    counts = {name: quotient for name, (quotient, _) in shares.items()}
    by_remainder = sorted(shares, key=lambda name: (-shares[name][1], name))
    for name in by_remainder[: total - sum(counts.values())]:
        counts[name] += 1
    return counts


@dataclass(frozen=True)
class Split:
    """A stratified split of labelled samples.

    Each class is ordered by seeded hash: test samples first, then validation samples, then the
    samples used for fitting. The last two groups form the training set.

    Two boundary keys per class define the split, so assigning subsets never shuffles a matrix.
    """

    samples: DataFrame
    seed: int
    sizes: dict[str, int]
    n_train: dict[str, int]
    n_validation: dict[str, int]
    too_small: tuple[str, ...]

    @classmethod
    def of(cls, samples: DataFrame, settings: SplitSettings = SplitSettings()) -> Split:
        """Build a split from ``sample_col, cancer_type`` rows, excluding single-sample classes."""
        all_sizes = class_sizes(samples)
        sizes = {
            name: size for name, size in all_sizes.items() if size >= MIN_CLASS_SIZE
        }
        too_small = tuple(name for name in all_sizes if name not in sizes)
        if too_small:
            log.warning(
                "Classes too small to split are left out: %s", ", ".join(too_small)
            )
        n_test = allocate_holdout_counts(sizes, settings.test_fraction)
        n_train = {name: size - n_test[name] for name, size in sizes.items()}
        n_validation = allocate_holdout_counts(n_train, settings.validation_fraction)
        labels = samples.select("sample_col", "cancer_type")
        return cls(labels, settings.seed, sizes, n_train, n_validation, too_small)

    @property
    def class_names(self) -> list[str]:
        """Class names in ascending order, indexed by ``class_idx``."""
        return list(self.sizes)

    def classes(self) -> DataFrame:
        """Return each class's index, train and test counts, and balanced class weight."""
        mean_size = sum(self.n_train.values()) / max(len(self.sizes), 1)
        return local_table(
            self.samples.sparkSession,
            [
                (name, index, n, self.sizes[name] - n, mean_size / n if n else None)
                for index, (name, n) in enumerate(self.n_train.items())
            ],
            "cancer_type string, class_idx int, n_train bigint, n_test bigint, class_weight double",
        )

    def left_out(self) -> DataFrame:
        """Return the cancer types excluded for having too few samples to split."""
        return local_table(
            self.samples.sparkSession, zip(self.too_small), "cancer_type string"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``class_idx``, ``subset`` (train, test or unused) and ``is_validation``."""
        key = draw_key("sample_col", self.seed)
        is_test = key <= F.col("last_test_key")
        subset = F.when(F.col("class_idx").isNull(), "unused").when(is_test, "test")
        return df.join(F.broadcast(self._boundaries), "cancer_type", "left").select(
            *df.columns,
            "class_idx",
            subset.otherwise("train").alias("subset"),
            (~is_test & (key <= F.col("last_validation_key"))).alias("is_validation"),
        )

    @cached_property
    def _boundaries(self) -> DataFrame:
        """The inclusive upper-bound keys of each class's test and validation sets.

        A boundary at rank 0 uses the empty string, which sorts before every other key.
        """
        end_ranks = {}
        for name, size in self.sizes.items():
            n_test = size - self.n_train[name]
            end_ranks[name] = (n_test, n_test + self.n_validation[name])
        ranges = [
            (name, rank, rank)
            for name in end_ranks
            for rank in set(end_ranks[name]) - {0}
        ]
        bounds = filter_by_rank_ranges(
            self.samples, "sample_col", self.sizes, ranges, self.seed
        )
        keys = {
            (row.cancer_type, row.draw_rank): row.draw_key
            for row in collect_bounded(bounds, 2 * MAX_CLASSES, "class boundaries")
        }
        return local_table(
            self.samples.sparkSession,
            [
                (name, index, *(keys.get((name, rank), "") for rank in end_ranks[name]))
                for index, name in enumerate(self.sizes)
            ],
            "cancer_type string, class_idx int, last_test_key string, last_validation_key string",
        )
