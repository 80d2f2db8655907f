"""Point sets and pairwise comparison of points in bounded-size tiles."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.functions.arrays import find_run_starts, to_matrix
from cohortlab.functions.numbers import all_finite
from cohortlab.runtime.joins import attach, estimate_row_bytes
from cohortlab.runtime.session import choose_task_count
from cohortlab.runtime.workspace import checkpoint, checkpoint_with_metrics

# Square tiles minimise shuffled rows. Tile size is a quarter of the group, clamped to this range.
MIN_TILE_SIZE = 2048
MAX_TILE = 16384
ROWS_PER_TASK = 1 << 18
DISTANCES_PER_BATCH = 1 << 21
PAIRS_PER_BATCH = 1024

TileComparator = Callable[[pa.Table, pa.Table], tuple[np.ndarray, dict]]


@dataclass(frozen=True)
class Points:
    """The points of one feature space, with their row count and dimensionality."""

    rows: DataFrame
    n_rows: int
    width: int

    def as_space(self, name: str = "") -> DataFrame:
        return self.rows.withColumn("space", constant_space_key(name))


class SquaredDistances(NamedTuple):
    """Squared distances from a slice of query ``rows`` to all targets, with error bounds.

    Matrix multiplication loses precision when points nearly coincide, so recompute borderline
    pairs with :func:`exact_squared_distances`.
    """

    rows: slice
    values: np.ndarray
    relative_error: float
    margin: np.ndarray

    def within(self, threshold: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices in ``values`` of pairs within the threshold plus the error bound."""
        bound = np.maximum(threshold, 0) * (1 + self.relative_error) + self.margin
        is_candidate = self.values <= bound.astype(self.values.dtype)
        return np.divmod(np.flatnonzero(is_candidate), self.values.shape[1])


def constant_space_key(name: str = "") -> Column:
    """Return a constant ``space`` key. Spark would constant-fold a literal out of join keys."""
    return F.concat(F.lit(name), F.substring("sample_col", 1, 0)).alias("space")


def select_finite_points(points_df: DataFrame) -> DataFrame:
    """Select archived points with all-finite coordinates, keyed by run ID and space name."""
    return points_df.where(all_finite("coords")).select(
        F.struct("run_id", "space_name").alias("space"),
        "sample_col",
        "cancer_type",
        F.col("coords").alias("features"),
    )


def describe_spaces(points_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``n_points``, ``n_distinct``, maximum ``width`` and extra aggregates per space."""
    return checkpoint(
        points_df.groupBy("space").agg(
            F.count("*").alias("n_points"),
            F.count_distinct(F.xxhash64("features")).alias("n_distinct"),
            F.max(F.size("features")).alias("width"),
            *aggregates,
        )
    )


def compare_tiles(
    query_df: DataFrame,
    target_df: DataFrame,
    group_cols: Sequence[str],
    comparator: TileComparator,
    passthrough_cols: Sequence[str],
    result_ddl: str,
    single_target_tile: bool = False,
    min_tile_size: int = MIN_TILE_SIZE,
) -> DataFrame:
    """Compare each query with all targets in its group, one pair of tiles at a time.

    ``comparator`` reduces two tiles to a few results per query. It returns each result's query row
    index and the columns declared in ``result_ddl``, which are appended to that row's
    ``group_cols`` and ``passthrough_cols``. A task holds at most two tiles at a time, and point
    pairs are never materialised as rows.

    ``single_target_tile`` puts all of a group's targets in one tile and is intended for model
    centroids. A larger ``min_tile_size`` replicates fewer rows and works well when there are
    enough groups to keep all cores busy.
    """
    tile_size_sql = (
        f"least(greatest(n_queries / 4, n_targets / 4, {min_tile_size}), {MAX_TILE})"
    )
    tagged_df = query_df.selectExpr(*group_cols, "true AS asks").union(
        target_df.selectExpr(*group_cols, "false")
    )
    tile_counts_df, metrics = checkpoint_with_metrics(
        tagged_df.groupBy(*group_cols)
        .agg(
            F.expr("count_if(asks) AS n_queries"),
            F.expr("count_if(NOT asks) AS n_targets"),
        )
        .where("n_queries > 0 AND n_targets > 0")
        .selectExpr(
            "*",
            f"ceil(n_queries / {tile_size_sql}) AS query_tiles",
            f"if({single_target_tile}, 1, ceil(n_targets / {tile_size_sql})) AS target_tiles",
        ),
        bytes=F.sum(estimate_row_bytes(*group_cols, "n_queries", "n_targets")),
        rows=F.expr("sum(n_queries * target_tiles + n_targets * query_tiles)"),
        pairs=F.expr("sum(query_tiles * target_tiles)"),
    )
    min_tasks = math.ceil((metrics["rows"] or 0) / ROWS_PER_TASK)
    n_tasks = choose_task_count(query_df.sparkSession, metrics["pairs"] or 0, min_tasks)
    partition_id = F.pmod(
        F.hash(*group_cols) + F.expr("query_tile * target_tiles + target_tile"),
        F.lit(n_tasks),
    ).cast("int")

    def partition_by_tile_pair(
        df: DataFrame, side: str, other_side: str
    ) -> GroupedData:
        # Alias the columns to avoid ambiguity when both sides come from the same DataFrame.
        aliased_cols = [F.col(name).alias(name) for name in df.columns]
        return (
            attach(
                df,
                tile_counts_df,
                group_cols,
                salt_by=["sample_col"],
                lookup_bytes=metrics["bytes"] or 0,
            )
            .selectExpr(
                "*",
                f"pmod(xxhash64(sample_col), {side}_tiles) AS {side}_tile",
                f"explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile",
            )
            .select(
                *aliased_cols, "query_tile", "target_tile", partition_id.alias("task")
            )
            .repartitionById(n_tasks, "task")
            .groupBy("task", *group_cols, "query_tile", "target_tile")
        )

    query_cols = [*group_cols, *passthrough_cols]

    def compare_tile_pair(query_tile: pa.Table, target_tile: pa.Table) -> pa.Table:
        if not len(query_tile) or not len(target_tile):
            return pa.table({})
        indices, results = comparator(query_tile, target_tile)
        return pa.table(
            {name: query_tile[name].take(indices) for name in query_cols} | results
        )

    schema = StructType(
        [
            *query_df.select(query_cols).schema.toNullable(),
            *StructType.fromDDL(result_ddl),
        ]
    )
    tile_pairs = partition_by_tile_pair(query_df, "query", "target").cogroup(
        partition_by_tile_pair(target_df, "target", "query")
    )
    return tile_pairs.applyInArrow(compare_tile_pair, schema)


def group_by_query(
    query_indices: np.ndarray, output_col: str, **fields
) -> tuple[np.ndarray, dict]:
    """Group results into one list of structs per matched query. Input must be sorted by query."""
    run_starts = find_run_starts(query_indices)
    offsets = np.append(run_starts, len(query_indices)).astype(np.int32)
    columns = [column.combine_chunks() for column in pa.table(fields).columns]
    structs = pa.StructArray.from_arrays(columns, list(fields))
    return query_indices[run_starts], {
        output_col: pa.ListArray.from_arrays(offsets, structs)
    }


def to_feature_matrices(
    queries: pa.Table, targets: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the ``features`` of two tiles to matrices, zero-padded to the same width."""
    matrices = [to_matrix(tile["features"]) for tile in (queries, targets)]
    width = max(matrix.shape[1] for matrix in matrices)
    left, right = (
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])]) for matrix in matrices
    )
    return left, right


def iter_squared_distances(
    queries: np.ndarray, targets: np.ndarray, dtype: type = np.float64
) -> Iterator[SquaredDistances]:
    """Yield squared distances for each batch of queries, computed by matrix multiplication."""
    centroid = targets.mean(axis=0)
    queries, targets = queries - centroid, targets - centroid
    query_norms, target_norms = (
        np.einsum("ij,ij->i", x, x)[:, None] for x in (queries, targets)
    )
    if max(query_norms.max(), target_norms.max()) > 1e30:
        dtype = np.float64
    left = np.hstack([queries, query_norms, np.ones_like(query_norms)], dtype=dtype)
    right = np.hstack(
        [-2 * targets, np.ones_like(target_norms), target_norms], dtype=dtype
    )
    float_info = np.finfo(dtype)
    relative_error = max(8 * left.shape[1] * float(float_info.eps), 1e-9)
    batch_size = max(1, DISTANCES_PER_BATCH // len(targets))
    for start in range(0, len(queries), batch_size):
        rows = slice(start, start + batch_size)
        margin = relative_error * query_norms[rows] + float(float_info.tiny)
        yield SquaredDistances(rows, left[rows] @ right.T, relative_error, margin)


def find_nearest_indices(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each query's nearest target."""
    batches = iter_squared_distances(queries, targets)
    return np.concatenate([distances.values.argmin(axis=1) for distances in batches])


def exact_squared_distances(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute squared distances for the given row pairs from their element-wise differences."""
    squared_distances = np.empty(len(left_indices))
    for start in range(0, len(squared_distances), PAIRS_PER_BATCH):
        batch = slice(start, start + PAIRS_PER_BATCH)
        differences = left[left_indices[batch]] - right[right_indices[batch]]
        squared_distances[batch] = np.square(differences).sum(axis=1)
    return squared_distances
