"""Pack documents into training sequences using best-fit decreasing bin packing.

:func:`chunk_documents` tokenizes documents and splits only those longer than the context window,
:func:`pack_pieces` assigns each piece a sequence and offset, and :func:`build_sequences`
concatenates the token ids. Pieces are hash-partitioned into shards of a fixed target size, which
are packed independently. Each shard therefore reflects the corpus's length distribution, and no
source or group of duplicates can skew a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.errors import InputError, SettingsError
from cohortlab.llm import tokenizing
from cohortlab.llm.staging import stage
from cohortlab.llm.texts import (
    to_binary_array,
    concat_bytes,
    concat_ranges,
    rebatch,
    release_memory,
)

WINDOW = 2048
SHARD_PIECES = 1 << 13
PIECES_PER_BATCH = 256
SEQUENCE_IDS_PER_SHARD = 1 << 24
ID_BYTES = 4
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = WINDOW,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each ``doc_id, text``, append ``eos_id``, and split into full windows and a remainder.

    Each piece has ``doc_id, start, length, doc_tokens`` and ``ids`` as little-endian 32-bit integers.
    A null or empty text yields only the EOS token. Duplicate rows and rows with a null ``doc_id``
    are processed normally. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise SettingsError("A window holds at least one token.")
    vocabulary = tokenizing.broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch(batches, tokenizing.BATCH_BYTES):
            encoder = encoder or tokenizing.create_task_encoder(vocabulary)
            ids, lengths = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids, np.cumsum(lengths), eos_id)
            yield _build_piece_batch(batch["doc_id"], ids_with_eos, lengths + 1, window)
        del encoder
        release_memory()

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_and_chunk, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``doc_id, start, length`` rows, keeping other columns.

    Each piece, longest first, is assigned to the best-fitting open sequence; ties on length are
    broken by ``doc_id`` and ``start``. Pieces are contiguous from offset 0. Sequence ids are unique
    but not consecutive, and are independent of row order and cluster configuration. Duplicate rows
    are kept, existing output columns are overwritten, and a length outside 1..window is an error.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"), "pieces", compression="zstd")
    n_shards = max(1, math.ceil(pieces.count() / SHARD_PIECES))

    def assign_sequences(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        rows = pa.Table.from_struct_array(shard["piece"]).sort_by(sort_keys)
        sequences, offsets = pack_best_fit(rows["length"].to_pylist(), window)
        sequence_ids = pa.array(
            sequences + shard["shard"][0].as_py() * SEQUENCE_IDS_PER_SHARD
        )
        return rows.append_column("sequence_id", sequence_ids).append_column(
            "offset", [offsets]
        )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from assign_sequences(pa.Table.from_batches(batches)).to_batches(
            PIECES_PER_BATCH
        )
        release_memory()

    # Pieces with a null id are unrelated, so use a surrogate key to avoid skewing one shard.
    doc_key = F.coalesce(
        "doc_id", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    shard_id = F.pmod(F.xxhash64(doc_key, "start"), F.lit(n_shards))
    sharded = pieces.select(shard_id.alias("shard"), F.struct("*").alias("piece"))
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def build_sequences(
    packed: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, n_tokens, doc_ids, offsets, input_ids``.

    ``offsets`` are the document boundaries needed for an attention mask. ``input_ids`` is padded to
    ``window``, unless its length is a power of two and can be batched as is.
    """

    @F.arrow_udf("array<int>")
    def unpack_ids(ids: pa.Array) -> pa.Array:
        data, byte_offsets = concat_bytes(ids)
        return pa.ListArray.from_arrays(
            pa.array(byte_offsets // ID_BYTES, pa.int32()), data.view("<i4")
        )

    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    ids = unpack_ids(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.concat(ids, F.array_repeat(F.lit(pad_id), pad_length.cast("int"))).alias(
            "input_ids"
        ),
    )


def pack_best_fit(lengths: list[int], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces by best fit in the given order, returning each one's sequence index and offset."""
    open_sequences = CapacitySegmentTree(window)
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    n_sequences = 0
    for piece_idx, length in enumerate(lengths):
        if length is None or not 0 < length <= window:
            raise InputError(
                f"A piece of {length} tokens does not fit a window of {window}."
            )
        if capacity := open_sequences.tightest(length):
            sequence = open_sequences.take(capacity)
        else:
            sequence = n_sequences
            capacity = window
            n_sequences = n_sequences + 1
        sequences[piece_idx], offsets[piece_idx] = sequence, window - capacity
        if capacity > length:
            open_sequences.put(capacity - length, sequence)
    return sequences, offsets


class CapacitySegmentTree:
    """A max segment tree that indexes open sequences by remaining capacity."""

    def __init__(self, window: int) -> None:
        self.n_leaves = 1 << window.bit_length()
        self.largest = [0] * (2 * self.n_leaves)
        self.waiting: dict[int, list[int]] = {}

    def tightest(self, length: int) -> int:
        """Return the smallest available capacity of at least ``length``, or 0 if there is none."""
        if self.largest[1] < length:
            return 0
        node = 1
        while node < self.n_leaves:
            node = 2 * node + (self.largest[2 * node] < length)
        return node - self.n_leaves

    def put(self, capacity: int, sequence: int) -> None:
        self.waiting.setdefault(capacity, []).append(sequence)
        self._set_leaf(capacity, capacity)

    def take(self, capacity: int) -> int:
        sequence = self.waiting[capacity].pop()
        if not self.waiting[capacity]:
            self._set_leaf(capacity, 0)
        return sequence

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self.n_leaves + capacity
        while node and self.largest[node] != value:
            self.largest[node] = value
            value = max(value, self.largest[node ^ 1])
            node //= 2


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, window: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // window)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * window
    lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
    return pa.record_batch(
        [
            doc_ids.take(doc_indices),
            starts,
            lengths,
            doc_lengths[doc_indices],
            to_binary_array(ids, lengths),
        ],
        ["doc_id", "start", "length", "doc_tokens", "ids"],
    )
