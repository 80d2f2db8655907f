"""Deterministic stratified sampling with exact counts per class.

Rows are ranked within each class by a seeded hash of their ID. A window partitioned only by class
would send the whole class to one task, so large classes are bucketed by hash prefix. Cumulative
counts give each bucket's rank offset, and only buckets containing requested ranks are sorted.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.identifiers import draw_key
from cohortlab.runtime.bounded import MAX_CLASSES, collect_bounded, local_table
from cohortlab.runtime.joins import broadcast_if_small
from cohortlab.settings import DEFAULT_SEED, require_positive

BUCKET_ROWS = 8192
BUCKET_ROW_BYTES = 128

RankRange = tuple[str, int, int]


def class_sizes(rows: DataFrame) -> dict[str, int]:
    """Return the row count for each non-null ``cancer_type``, sorted by type."""
    counts = rows.where("cancer_type IS NOT NULL").groupBy("cancer_type").count()
    return dict(sorted(collect_bounded(counts, MAX_CLASSES, "cancer types")))


def filter_by_rank_ranges(
    rows: DataFrame,
    id_column: str,
    sizes: Mapping[str, int],
    ranges: Sequence[RankRange],
    seed: int,
) -> DataFrame:
    """Keep rows whose 1-based rank is in an inclusive ``(cancer_type, first, last)`` range.

    Adds ``draw_key``, ``draw_rank`` and ``class_size``. ``sizes`` comes from :func:`class_sizes`.
    """
    max_size = max(sizes.values(), default=0)
    prefix_len = (
        math.ceil(math.log(max_size / BUCKET_ROWS, 16)) if max_size > BUCKET_ROWS else 0
    )
    keyed = rows.withColumn("draw_key", draw_key(id_column, seed)).withColumn(
        "bucket", F.substring("draw_key", 1, prefix_len)
    )
    ranges_df = local_table(
        rows.sparkSession,
        [(name, first, last, sizes[name]) for name, first, last in ranges],
        "cancer_type string, first_rank bigint, last_rank bigint, class_size bigint",
    )
    n_buckets = sum(min(16**prefix_len, last - first + 1) for _, first, last in ranges)
    buckets = broadcast_if_small(
        _find_rank_buckets(ranges_df, keyed, prefix_len), n_buckets * BUCKET_ROW_BYTES
    )
    bucket_window = Window.partitionBy("cancer_type", "bucket", "first_rank").orderBy(
        "draw_key"
    )
    return (
        keyed.join(buckets, ["cancer_type", "bucket"])
        .withColumn("draw_rank", F.col("n_before") + F.row_number().over(bucket_window))
        .where("draw_rank BETWEEN first_rank AND last_rank")
        .select(*rows.columns, "draw_key", "draw_rank", "class_size")
    )


def cap_per_class(
    rows: DataFrame, id_column: str, cap: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Downsample each class to at most ``cap`` rows, keeping all rows of smaller classes."""
    require_positive("The cap per class", cap)
    sizes = class_sizes(rows)
    ranges = [(name, 1, cap) for name in sizes]
    return filter_by_rank_ranges(rows, id_column, sizes, ranges, seed).drop("draw_key")


def draw_proportional(
    rows: DataFrame, id_column: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample classes proportionally, with at least one row each, and add the class ``quota``."""
    require_positive("The sample size", size)
    sizes = class_sizes(rows)
    quotas = proportional_quotas(sizes, size)
    sampled = filter_by_rank_ranges(
        rows, id_column, sizes, [(c, 1, q) for c, q in quotas.items()], seed
    )
    quotas_df = local_table(
        rows.sparkSession, quotas.items(), "cancer_type string, quota bigint"
    )
    return sampled.join(F.broadcast(quotas_df), "cancer_type").select(
        *rows.columns, "class_size", "quota"
    )


def draw_equal_quotas(
    rows: DataFrame, id_column: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample an equal quota from each class, then fill any shortfall from the remaining rows.

    ``drawn_by`` marks each row as ``quota`` or ``fill``.
    """
    require_positive("The sample size", size)
    sizes = class_sizes(rows)
    quota = max(1, size // max(len(sizes), 1))
    shortfall = max(0, size - sum(min(quota, n) for n in sizes.values()))
    ranges = [(name, 1, quota + shortfall) for name in sizes]
    candidates = filter_by_rank_ranges(rows, id_column, sizes, ranges, seed)
    in_quota = F.col("draw_rank") <= quota
    fill_rows = candidates.where(~in_quota).orderBy("draw_key").limit(shortfall)
    drawn_by = F.when(in_quota, "quota").otherwise("fill").alias("drawn_by")
    return (
        candidates.where(in_quota)
        .unionByName(fill_rows)
        .select(*rows.columns, drawn_by)
    )


def proportional_quotas(sizes: Mapping[str, int], total: int) -> dict[str, int]:
    """Allocate quotas proportional to class size, at least 1 each, summing to ``total`` if possible.

    A shortfall is added one at a time to the class with the most unsampled rows, and an excess is
    removed from the largest quota. Ties are broken by descending class size, then ascending name.
    """
    population = sum(sizes.values())
    if population <= total:
        return dict(sizes)
    quotas = {name: max(1, total * size // population) for name, size in sizes.items()}
    shortfall = total - sum(quotas.values())

    def priority_key(name: str) -> tuple[int, int, str]:
        capacity = sizes[name] - quotas[name] if shortfall > 0 else quotas[name] - 1
        return -capacity, -sizes[name], name

    heap = sorted(map(priority_key, sizes))
    for _ in range(abs(shortfall)):
        neg_capacity, _, name = heap[0]
        if neg_capacity == 0:
            break
        quotas[name] += 1 if shortfall > 0 else -1
        heapq.heapreplace(heap, priority_key(name))
    return quotas


def _find_rank_buckets(
    ranges_df: DataFrame, keyed: DataFrame, prefix_len: int
) -> DataFrame:
    """Return the buckets that overlap the rank ranges, with their rank offsets within the class."""
    if prefix_len == 0:
        return ranges_df.selectExpr("*", "'' AS bucket", "0L AS n_before")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("cancer_type").orderBy("bucket")
    )
    return (
        keyed.groupBy("cancer_type", "bucket")
        .count()
        .withColumn("n_before", cumulative_count - F.col("count"))
        .join(F.broadcast(ranges_df), "cancer_type")
        .where("n_before < last_rank AND n_before + count >= first_rank")
        .drop("count")
    )
