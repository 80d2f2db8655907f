"""Feature rows cached as dense blocks for iterative model fitting.

Each pass broadcasts the current parameters, computes a partial sum per task, and combines the sums
with a tree reduction. The blocks are an RDD because DataFrames have no tree reduction and would be
replanned on every pass. Blocks lost to an executor failure are restored from a checkpoint.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count, groupby
from operator import attrgetter, itemgetter
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from cohortlab.functions.arrays import to_matrix
from cohortlab.runtime.session import use_small_batches
from cohortlab.runtime.workspace import checkpoint

Block = dict[str, np.ndarray]

# A block that reaches either size justifies the overhead of a separate task.
MIN_BLOCK_ROWS = 1 << 10
MIN_BLOCK_CELLS = 1 << 19
MAX_BLOCK_CELLS = 1 << 23
PIECE_CELLS = 1 << 20
MAX_SMALL_SHARDS = 8
REDUCE_FAN_IN = 8

# Limit driver traffic: each partial sum is as large as the model, and fits take hundreds of passes.
MAX_COLLECTED_SUMS = 4
MAX_FETCHED_BYTES = 48 << 20
MAX_BLOCKS_PER_TASK = 8
PASSES_PER_CHECKPOINT = 10


def choose_shard_count(preferred: int, required: int) -> int:
    """Choose a fit's shard count from data size alone, so it is the same on any cluster."""
    return max(2, min(preferred, MAX_SMALL_SHARDS), required)


def add(left: tuple, right: tuple) -> tuple:
    """Add two tuples of numbers or arrays element-wise."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


def reduce_partials(
    partials: RDD,
    combine: Callable,
    max_collected: int = 32,
    shrink: Callable | None = None,
) -> Any:
    """Reduce one value per partition, in partition order.

    With more than ``max_collected`` partitions, a tree reduction runs on the executors and only
    the total is collected. If given, ``shrink`` is applied to that total to cut the transfer size.
    """
    if partials.getNumPartitions() <= max_collected:
        return reduce(combine, partials.collect())
    combined = _tree_reduce(partials, combine)
    totals = combined.map(shrink) if shrink else combined
    try:
        return reduce(combine, totals.collect())
    finally:
        totals.cleanShuffleDependencies()


def _tree_reduce(partials: RDD, combine: Callable) -> RDD:
    while (n_partials := partials.getNumPartitions()) > 1:
        partials = _reduce_tree_level(
            _with_partition_index(partials), n_partials, combine
        )
    return partials


def _reduce_tree_level(indexed: RDD, n_partials: int, combine: Callable) -> RDD:
    """Reduce one tree level, merging in index order regardless of the input partitioning."""

    def merge(group: Iterator[tuple]) -> Iterator:
        if values := [value for _, value in sorted(group, key=itemgetter(0))]:
            yield reduce(combine, values)

    n_groups = math.ceil(n_partials / REDUCE_FAN_IN)
    return indexed.partitionBy(
        n_groups, lambda idx: idx // REDUCE_FAN_IN
    ).mapPartitions(merge)


def _with_partition_index(rdd: RDD) -> RDD:
    return rdd.mapPartitionsWithIndex(
        lambda idx, partition: ((idx, value) for value in partition)
    )


def pack_lower_triangles(matrices: np.ndarray) -> np.ndarray:
    """Pack symmetric matrices into their lower triangles, halving the data a task sends."""
    dim = matrices.shape[-1]
    return matrices.reshape(*matrices.shape[:-2], -1).take(
        np.flatnonzero(np.tri(dim)), axis=-1
    )


def unpack_lower_triangles(triangles: np.ndarray) -> np.ndarray:
    """Rebuild double-precision symmetric matrices from their packed lower triangles."""
    row, column = np.sort(
        np.indices([math.isqrt(2 * triangles.shape[-1])] * 2), axis=0
    )[::-1]
    return triangles.astype(np.float64).take(row * (row + 1) // 2 + column, axis=-1)


def serialize_arrays(content: Any) -> pa.Table:
    """Pickle arrays built from Arrow batches into a single-row ``content binary`` table."""
    return pa.table({"content": [pickle.dumps(content, pickle.HIGHEST_PROTOCOL)]})


def deserialize_arrays(rows: DataFrame) -> RDD:
    """Checkpoint rows produced by :func:`serialize_arrays` and unpickle them into an RDD."""
    return checkpoint(rows).rdd.map(lambda row: pickle.loads(row.content))


def _rechunk_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Rechunk batches into tables of ``n_rows`` rows. The last table may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > n_rows:
            table = pa.Table.from_batches(buffer)
            yield table[:n_rows]
            buffer = table[n_rows:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _concat_chunks(pieces: Iterator[Block]) -> Iterator[Block]:
    if chunks := list(pieces):
        yield {
            name: np.concatenate([chunk.pop(name) for chunk in chunks])
            for name in list(chunks[0])
        }


@dataclass(frozen=True)
class Blocks:
    """One block per partition. A block maps ``features`` to a matrix and other columns to vectors.

    Blocks are stored and processed in chunks, so task memory does not grow with block size.
    Use as a context manager to unpersist the cache on exit.
    """

    rdd: RDD
    n_rows: int
    width: int

    @classmethod
    def of(
        cls, rows: DataFrame, n_rows: int, width: int, dtype: type = np.float32
    ) -> Blocks:
        """Hash-partition rows of ``features`` and numeric columns into blocks by ``sample_col``."""
        use_small_batches(rows.sparkSession)
        n_cells = n_rows * width
        preferred_blocks = math.ceil(
            max(n_rows / MIN_BLOCK_ROWS, n_cells / MIN_BLOCK_CELLS)
        )
        n_blocks = choose_shard_count(
            preferred_blocks, math.ceil(n_cells / MAX_BLOCK_CELLS)
        )
        scalar_columns = [
            name for name in rows.columns if name not in ("sample_col", "features")
        ]

        def serialize_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _rechunk_batches(
                batches, math.ceil(PIECE_CELLS / max(width, 1))
            ):
                block = {name: table[name].to_numpy() for name in scalar_columns}
                block["features"] = to_matrix(table["features"], width, dtype)
                yield from serialize_arrays(block).to_batches()

        partitioned = rows.repartition(n_blocks, "sample_col").sortWithinPartitions(
            "sample_col"
        )
        rdd = deserialize_arrays(
            partitioned.mapInArrow(serialize_chunks, "content binary")
        )
        return cls(rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER), n_rows, width)

    @property
    def n_blocks(self) -> int:
        return self.rdd.getNumPartitions()

    def whole(self) -> Blocks:
        """Concatenate each block's chunks, reusing the cache, for work that is not a row sum."""
        return replace(self, rdd=self.rdd.mapPartitions(_concat_chunks))

    def map(self, transform: Callable[[Block], Block]) -> Blocks:
        """Apply ``transform`` to every chunk and cache the result separately."""
        return replace(
            self,
            rdd=self.rdd.map(transform).persist(StorageLevel.MEMORY_AND_DISK_DESER),
        )

    def total(
        self,
        compute_stats: Callable[..., Any],
        *parameters: Any,
        combine: Callable = add,
        shrink: Callable | None = None,
    ) -> Any:
        """Aggregate ``compute_stats(chunk, *parameters)`` over all chunks in one pass.

        The parameters are broadcast, so they must be plain numbers and arrays whose size depends
        on the model, never on the data.
        """
        params_bc = self.rdd.context.broadcast(parameters)

        def aggregate_partition(pieces: Iterator[Block]) -> Iterator:
            chunk_stats = (compute_stats(chunk, *params_bc.value) for chunk in pieces)
            for first in chunk_stats:
                yield reduce(combine, chunk_stats, first)

        partials = self.rdd.mapPartitions(aggregate_partition)
        try:
            return reduce_partials(partials, combine, MAX_COLLECTED_SUMS, shrink)
        finally:
            params_bc.destroy()

    def solve_each(
        self,
        compute_stats: Callable,
        solve: Callable,
        n_problems: int,
        *parameters: Any,
    ) -> list:
        """Solve problems in one pass when their combined statistics are too large for one node.

        ``compute_stats(blocks, *parameters)`` yields a partition's partial statistics for each
        problem in order. One task per problem calls ``solve(index, partials, *parameters)``, and
        only the solutions are collected.
        """
        params_bc = self.rdd.context.broadcast(parameters)

        def compute_partials(blocks: Iterator[Block]) -> Iterator[tuple]:
            if chunks := list(blocks):
                yield from enumerate(compute_stats(chunks, *params_bc.value))

        partials = (
            self.rdd.mapPartitions(compute_partials)
            .partitionBy(n_problems, int)
            .values()
        )
        solutions = partials.mapPartitionsWithIndex(
            lambda idx, stats: [solve(idx, stats, *params_bc.value)]
        )
        try:
            return solutions.collect()
        finally:
            solutions.cleanShuffleDependencies()
            params_bc.destroy()

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_: object) -> None:
        self.rdd.unpersist()


class DistributedPasses:
    """Runs passes over whole blocks for a fit whose state is too large to collect after each pass.

    The state is a single-record RDD initialized by ``start()``. Each block's task reads it from the
    cache, and the final reduce task updates it. Lost state is recomputed from its last checkpoint.
    Use as a context manager to unpersist the caches on exit.
    """

    def __init__(self, blocks: Blocks, start: Callable[[], Any]) -> None:
        self.blocks = blocks.whole().rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.state = blocks.rdd.context.parallelize([0], 1).map(lambda _: start())
        self.state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.n_passes = 0

    def advance(
        self, compute_stats: Callable, update: Callable, report: Callable
    ) -> Any:
        """Sum ``compute_stats(block, state)``, then set the state to ``update(state, total)``.

        Only ``report(new_state)`` is collected to the driver.
        """
        partials = self.blocks.cartesian(self.state).map(
            lambda pair: compute_stats(*pair)
        )
        total = _tree_reduce(partials, add)
        previous_state = self.state
        self.state = previous_state.cartesian(total).map(lambda pair: update(*pair))
        self.state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.n_passes += 1
        if self.n_passes % PASSES_PER_CHECKPOINT == 0:
            self.state.checkpoint()
        try:
            return self.fetch(report)
        finally:
            total.cleanShuffleDependencies(blocking=True)
            previous_state.unpersist()

    def fetch(self, part: Callable) -> Any:
        """Collect ``part(state)`` to the driver."""
        (value,) = self.state.map(part).collect()
        return value

    def __enter__(self) -> DistributedPasses:
        return self

    def __exit__(self, *_: object) -> None:
        self.blocks.unpersist()
        self.state.unpersist()


class IterationState(Protocol):
    """The state of an iterative fit between passes."""

    @property
    def parameters(self) -> tuple:
        """The parameters for the next pass; empty once the fit has finished."""

    @property
    def outcome(self) -> Any:
        """The result of the finished fit."""

    def after(self, total: tuple) -> IterationState:
        """Return the next state, given the statistics aggregated in a pass."""


def run_iterative_fit(
    state: IterationState, blocks: Blocks, compute_stats: Callable, shrink: Callable
) -> Any:
    """Run passes of :meth:`Blocks.total` until the fit finishes, and return its result.

    Collecting each pass's total is fastest, but larger datasets need more passes. Once the
    collected totals reach ``MAX_FETCHED_BYTES``, the fit continues on the executors and only its
    result is collected.
    """
    fetched_bytes = 0
    while parameters := state.parameters:
        if fetched_bytes >= MAX_FETCHED_BYTES:
            return _run_fit_on_executors(state, blocks, compute_stats, shrink)
        total = blocks.total(compute_stats, *parameters, shrink=shrink)
        fetched_bytes += sum(np.asarray(part).nbytes for part in total)
        state = state.after(total)
    return state.outcome


def _coalesce_blocks(blocks: Blocks) -> RDD:
    """Key chunks by block index and coalesce them into fewer partitions that still use all cores.

    Every task sends a few kilobytes of metrics to the driver, even if it returns no result. With
    one task per block, that overhead would grow with both the row count and the number of passes.
    """
    slots = blocks.rdd.context.defaultParallelism
    n_waves = math.ceil(blocks.n_blocks / (slots * MAX_BLOCKS_PER_TASK))
    return _with_partition_index(blocks.rdd).coalesce(slots * n_waves)


def _run_fit_on_executors(
    state: IterationState, blocks: Blocks, compute_stats: Callable, shrink: Callable
) -> Any:
    """Run the fit with its state in a single-record RDD. Block tasks read only the parameters."""

    def aggregate_blocks(pairs: Iterator[tuple]) -> Iterator[tuple]:
        for block_idx, group in groupby(pairs, key=lambda pair: pair[0][0]):
            chunk_stats = (
                compute_stats(chunk, *parameters) for (_, chunk), parameters in group
            )
            yield block_idx, reduce(add, chunk_stats)

    def update_state(pair: tuple) -> IterationState:
        previous_state, total = pair
        return previous_state.after(shrink(total) if should_shrink else total)

    # Round totals as if they were collected, so moving to the executors does not change the fit.
    should_shrink = blocks.n_blocks > MAX_COLLECTED_SUMS
    # A plain broadcast pickles the state's class by reference, which executors may fail to import.
    state_bc = blocks.rdd.context.broadcast(cloudpickle.dumps(state))
    state_rdd = blocks.rdd.context.parallelize([0], 1).map(
        lambda _: pickle.loads(state_bc.value)
    )
    coalesced = _coalesce_blocks(blocks).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    pending_cleanup = ExitStack()
    try:
        for iteration in count(1):
            # Release the previous pass's caches and shuffle files only once the new state is cached.
            with pending_cleanup, ExitStack() as caches:
                caches.callback(
                    state_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER).unpersist
                )
                if iteration % PASSES_PER_CHECKPOINT == 0:
                    state_rdd.checkpoint()
                params_rdd = state_rdd.map(attrgetter("parameters"))
                caches.callback(
                    params_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER).unpersist
                )
                if not any(params_rdd.map(bool).collect()):
                    return state_rdd.map(attrgetter("outcome")).collect()[0]
                pending_cleanup = caches.pop_all()
            partials = coalesced.cartesian(params_rdd).mapPartitions(aggregate_blocks)
            total = _tree_reduce(
                _reduce_tree_level(partials, blocks.n_blocks, add), add
            )
            pending_cleanup.callback(total.cleanShuffleDependencies, blocking=True)
            state_rdd = state_rdd.cartesian(total).map(update_state)
    finally:
        pending_cleanup.close()
        coalesced.unpersist()
        state_bc.destroy()
