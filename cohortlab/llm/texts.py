"""Executor-side text utilities: size-bounded batching and dictionary encoding of words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlab.functions.arrays import find_run_starts


def iter_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of about ``max_bytes`` of text. A text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into about ``max_bytes`` of ``text`` each to bound a task's working memory."""
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive their tasks and would otherwise keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to bytes, with null as empty. ``bytes.split`` splits on ASCII whitespace."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one row per consecutive segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of rows in 64-bit precision. An empty segment sums to zero."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=dtype
    )
    return sums


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(values, value_set.cast(values.type))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: ``codes`` are indices into ``distinct``.

    String operations on a word thus run once per batch instead of once per occurrence.
    """

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace. A null or blank text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        word_counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), word_counts)

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum over the words of each text, given one scalar or vector per distinct word."""
        return segment_sums(word_values.take(self.codes, axis=0), self.per_text)

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))
