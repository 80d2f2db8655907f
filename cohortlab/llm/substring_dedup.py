"""Substring deduplication: remove long passages that already occur in an earlier document.

1. :mod:`~cohortlab.llm.recompression` assigns every window of words an anchor: a high-level symbol
   shared by all occurrences of the window. Consecutive windows with the same anchor form a *span*,
   so the corpus is shuffled as roughly one short row per dozen words.
2. Anchors that occur in multiple documents identify candidate duplicates, with no false negatives.
3. A span whose words match a span in an earlier document is flagged as a duplicate in full.
4. Where spans with the same anchor differ, at the boundaries of a duplicate, the first occurrence
   of each is verified window by window.

Spans are matched on the anchor plus a separate 64-bit digest of the words. Every step is a min
aggregation, partially computed before the shuffle, and a join against a staged table, whose skewed
keys are split by adaptive query execution. No step collects the occurrences of a passage or
compares them pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.errors import SettingsError
from cohortlab.llm.recompression import compute_window_anchors
from cohortlab.llm.staging import Stage, scratch_tables, stage
from cohortlab.llm.texts import (
    lengths_to_offsets,
    concat_ranges,
    rebatch,
    to_utf8_bytes,
)

WINDOW = 50
MAX_WINDOW = 1 << 16
BATCH_BYTES = 1 << 19
WORDS_AT_ONCE = 1 << 18

# ``variant`` is a hash of the text that distinguishes different rows with the same id.
DOCUMENT_KEY = ["doc_id", "variant"]
SPAN_SCHEMA = "doc_id long, variant int, start int, stop int, anchor long, digest long"
SPAN_COLUMNS = [*DOCUMENT_KEY, "start", "stop", "anchor", "digest"]
CUT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:int,stop:int>>"


def remove_duplicate_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from each ``doc_id, text`` row the word windows also found under a smaller ``doc_id``.

    Returns ``doc_id, text, n_words, n_removed`` and ``removed``, the word ranges ``[start, stop)``.
    Words are not normalised, and windows are matched against the original input. The remaining text
    keeps its whitespace, and is empty if no words remain. Duplicates within a document are kept.

    Null, blank and short texts are returned unchanged, and long ones are searched in full. Rows
    with the same ``doc_id`` are all returned and are not deduplicated against each other. Rows with
    a null ``doc_id`` are excluded from matching and returned unchanged. Other columns are ignored,
    and empty input gives empty output.
    """
    return _with_deduplicated_text(docs.select("doc_id", "text"), window).select(
        "row.doc_id", "cut.*"
    )


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Deduplicate ``text`` as in :func:`remove_duplicate_spans`, preserving all other columns.

    Documents with all their words removed are dropped; those that never had any are kept.
    """
    deduplicated = _with_deduplicated_text(docs, window).where(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    return deduplicated.withColumn(
        "row", F.col("row").withField("text", F.col("cut.text"))
    ).select("row.*")


def find_duplicate_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return word ranges ``doc_id, variant, start, stop`` of all duplicates. Ranges may overlap."""
    if not 0 < window <= MAX_WINDOW:
        raise SettingsError(f"A window holds between 1 and {MAX_WINDOW:,} words.")
    texts = docs.select(*_document_key(), "text").dropna()
    with scratch_tables(docs.sparkSession) as store:
        spans = store(_extract_spans(texts, window), "spans")
        anchors = spans.groupBy("anchor").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            (F.min("digest") < F.max("digest")).alias("varied"),
        )
        shared_anchors = store(anchors.where("shared").drop("shared"), "shared-anchors")
        candidates = store(spans.join(shared_anchors, "anchor"), "candidate-spans")
        flagged_spans = store(_flag_duplicate_spans(candidates, store), "judged-spans")

        unresolved_spans = flagged_spans.where("varied AND NOT repeated")
        windows = store(
            _split_into_windows(texts, unresolved_spans, window), "edge-windows"
        )
        flagged_ranges = flagged_spans.drop("varied").unionByName(
            _flag_duplicate_spans(windows, store)
        )
        return stage(
            flagged_ranges.where("repeated").select(*DOCUMENT_KEY, "start", "stop"),
            "repeats",
        )


def _document_key() -> list[Column]:
    return [F.col("doc_id").cast("long"), F.hash("text").alias("variant")]


def _flag_duplicate_spans(spans: DataFrame, store: Stage) -> DataFrame:
    """Add a ``repeated`` flag: whether a smaller ``doc_id`` has a span with the same words."""
    doc_id_bounds = spans.groupBy("anchor", "digest").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    first_occurrences = store(
        doc_id_bounds.where("earliest < latest").drop("latest"), "earliest"
    )
    joined = spans.join(first_occurrences, ["anchor", "digest"], "left")
    return joined.withColumn("repeated", F.expr("(earliest < doc_id) IS TRUE")).drop(
        "earliest"
    )


def _extract_spans(texts: DataFrame, window: int) -> DataFrame:
    def extract_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, BATCH_BYTES):
            words, doc_offsets = _hash_words(batch["text"])
            n_windows = np.maximum(np.diff(doc_offsets) - window + 1, 0)
            if not n_windows.any():
                continue
            starts = concat_ranges(doc_offsets[:-1], n_windows)
            anchors = _compute_anchors(words, window)[starts]
            is_span_start = np.append(True, anchors[1:] != anchors[:-1])
            is_span_start[lengths_to_offsets(n_windows)[:-1][n_windows > 0]] = True
            first_windows = np.flatnonzero(is_span_start)
            stops = (
                starts[first_windows]
                + np.diff(first_windows, append=len(starts))
                + window
                - 1
            )
            yield _build_span_batch(
                batch,
                words,
                doc_offsets,
                starts[first_windows],
                stops,
                anchors[first_windows],
            )

    return texts.mapInArrow(extract_partition_spans, SPAN_SCHEMA)


def _split_into_windows(texts: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """Split each span into single-window spans."""

    def explode_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, BATCH_BYTES):
            words, doc_offsets = _hash_words(batch["text"])
            start, stop, anchor = (
                field.to_numpy() for field in batch["spans"].flatten().flatten()
            )
            base_offsets = np.repeat(
                doc_offsets[:-1], batch["spans"].value_lengths().to_numpy()
            )
            n_windows = stop - start - window + 1
            starts = concat_ranges(base_offsets + start, n_windows)
            anchors = np.repeat(anchor, n_windows)
            yield _build_span_batch(
                batch, words, doc_offsets, starts, starts + window, anchors
            )

    spans_per_doc = _collect_per_document(spans, "spans", "start", "stop", "anchor")
    return texts.join(spans_per_doc, DOCUMENT_KEY).mapInArrow(
        explode_spans, SPAN_SCHEMA
    )


def _collect_per_document(rows: DataFrame, name: str, *fields: str) -> DataFrame:
    """Collect one list per document, with a shuffle hash join hint to avoid sorting the texts."""
    grouped = rows.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct(*fields)).alias(name)
    )
    return grouped.hint("shuffle_hash")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the offsets that delimit the texts."""
    words = [text.split() for text in to_utf8_bytes(texts)]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
    )
    return hashes, lengths_to_offsets(np.fromiter(map(len, words), np.int64))


def _compute_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Compute window anchors in overlapping chunks.

    An anchor depends only on its window, so texts can be concatenated or split with an overlap.
    """
    chunks = [
        compute_window_anchors(words[start : start + WORDS_AT_ONCE + window], window)[
            :WORDS_AT_ONCE
        ].copy()
        for start in range(0, len(words), WORDS_AT_ONCE)
    ]
    return np.concatenate(chunks).view(np.int64)


def _build_span_batch(
    batch: pa.RecordBatch,
    words: np.ndarray,
    doc_offsets: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    anchors: np.ndarray,
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    span_words = map(
        memoryview(words).__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, span_words), np.uint64).view(
        np.int64
    )
    relative_bounds = [
        (bound - doc_offsets[doc_indices]).astype(np.int32) for bound in (starts, stops)
    ]
    keys = [batch[name].take(doc_indices) for name in DOCUMENT_KEY]
    return pa.record_batch([*keys, *relative_bounds, anchors, digests], SPAN_COLUMNS)


def _with_deduplicated_text(docs: DataFrame, window: int) -> DataFrame:
    """Return each input ``row`` with its deduplication result in ``cut``.

    The input columns are nested in a struct to avoid name collisions.
    """

    @F.arrow_udf(CUT_SCHEMA)
    def remove_ranges(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        ranges = np.column_stack(
            [field.to_numpy() for field in repeats.flatten().flatten()]
        )
        ranges_per_text = np.split(
            ranges, np.cumsum(repeats.value_lengths().fill_null(0))[:-1]
        )
        cleaned, n_words, n_removed, removed = zip(
            *map(_remove_word_ranges, to_utf8_bytes(texts), ranges_per_text),
            strict=True,
        )
        fields = {
            "text": pa.array(
                cleaned, pa.binary(), mask=texts.is_null().to_pylist()
            ).view(pa.string()),
            "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
            "removed": pa.array(
                removed, pa.list_(pa.struct({"start": "int32", "stop": "int32"}))
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    duplicate_ranges = _collect_per_document(
        find_duplicate_ranges(docs, window), "repeats", "start", "stop"
    )
    joined = docs.select(*_document_key(), F.struct("*").alias("row")).join(
        duplicate_ranges, DOCUMENT_KEY, "left"
    )
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return joined.select(
        "row", remove_ranges.asNondeterministic()("row.text", "repeats").alias("cut")
    )


def _remove_word_ranges(
    text: bytes, repeats: np.ndarray
) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    """Remove the given word ranges from a text.

    Returns the remaining text, the original and removed word counts, and the merged ranges.
    """
    if not len(repeats):
        return text, len(text.split()), 0, []
    starts, stops = np.sort(repeats, axis=0).T
    has_gap = starts[1:] > stops[:-1]
    starts = starts[np.append(True, has_gap)]
    stops = stops[np.append(has_gap, True)]

    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    n_words = len(word_starts) - 1
    retained_ranges = zip(
        [0, *word_starts[stops]], [*word_starts[starts], len(text)], strict=True
    )
    cleaned = b"".join(text[start:stop] for start, stop in retained_ranges)
    removed = list(zip(starts.tolist(), stops.tolist(), strict=True))
    n_removed = int((stops - starts).sum())
    return (
        cleaned.rstrip() if stops[-1] == n_words else cleaned,
        n_words,
        n_removed,
        removed,
    )
