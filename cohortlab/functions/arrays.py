"""Array column helpers and executor-side conversions between Arrow and NumPy."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array from a single JSON literal instead of one literal per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def resize_array(
    values: Column | str, length: Column | int, fill_value: Column
) -> Column:
    """Truncate or pad an array to ``length``. A null array is treated as empty."""
    padded = F.concat(F.coalesce(values, F.array()), F.array_repeat(fill_value, length))
    return F.slice(padded, 1, length)


def array_digest(array_col: str) -> Column:
    """Return a 96-bit digest to use as a grouping key in place of a long array."""
    return F.expr(f"concat(xxhash64({array_col}), '/', hash({array_col}))")


def map_vectors(
    vectors: Column | str, function: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix-to-matrix function to a column of equal-length vectors, batch by batch."""

    @F.arrow_udf("array<double>")
    def apply(batch: pa.Array) -> pa.Array:
        return to_lists(function(to_matrix(batch)))

    return apply(vectors)


def to_matrix(
    lists: pa.Array | pa.ChunkedArray,
    width: int | None = None,
    dtype: type = np.float64,
) -> np.ndarray:
    """Convert Arrow lists to matrix rows. Null elements become NaN; short lists are zero-padded."""
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    values = (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    )
    width = int(lengths.max(initial=0)) if width is None else width
    if len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to Arrow lists, replacing NaN with null."""
    return to_ragged_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_ragged_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths, replacing NaN with null."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values, from_pandas=True))


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
