"""Exact word counts for a corpus, and the bounded symbol vocabulary that a network predicts.

The most frequent words each get their own symbol. Every other word is hashed by suffix into one of
a few bucket symbols, and its probability within the bucket follows its add-one smoothed count. The
full count table grows with the corpus, so it stays distributed; only the head (the most frequent
words) is broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.errors import SettingsError
from cohortlab.functions.arrays import find_run_starts
from cohortlab.llm.heads import approx_top_rows
from cohortlab.llm.recurrent import END
from cohortlab.llm.staging import stage
from cohortlab.llm.texts import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    lookup_indices,
    rebatch,
    segment_sums,
)

N_SUFFIX_BUCKETS = 256
SUFFIX_LENGTH = 2
HEAD_WORDS = 1 << 18
MAX_HEAD_WORD_LENGTH = 64
BATCH_BYTES = 10 << 20
SYMBOL_DTYPE = np.dtype("<i2")

ENCODED_SCHEMA = (
    "doc_id long, symbols binary, n_tokens long, n_known long, log_counts double,"
    " log_masses double, tail array<string>"
)


@dataclass(frozen=True)
class Lexicon:
    """Word counts and the mapping from words to symbols.

    ``counts`` holds ``word, ending, n`` for all words. Each text also contributes one end token.

    A symbol's mass is its smoothed count: the sum of ``n + 1`` over its words, plus 1 in each suffix
    bucket for unseen words. After ``END``, symbols are numbered by descending mass.
    """

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    head: pa.RecordBatch
    ending_symbols: np.ndarray
    masses: np.ndarray

    @classmethod
    def count(cls, docs: DataFrame, n_word_symbols: int) -> Lexicon:
        """Build a lexicon by counting all ASCII-lowercased words in the ``text`` column."""
        if not 0 <= n_word_symbols < np.iinfo(SYMBOL_DTYPE).max - N_SUFFIX_BUCKETS:
            raise SettingsError("The symbols of a lexicon must fit 15 bits.")
        counts = stage(_count_words(docs), "word-counts")
        # The end token is stored as the empty string and aggregated outside the suffix buckets.
        by_bucket = counts.groupBy(
            F.when(F.col("word") != "", F.col("ending")).otherwise(N_SUFFIX_BUCKETS)
        )
        token_counts, distinct_counts = np.zeros((2, N_SUFFIX_BUCKETS + 1), np.int64)
        for bucket, *totals in by_bucket.agg(F.sum("n"), F.count("*")).collect():
            token_counts[bucket], distinct_counts[bucket] = totals
        short_words = counts.where(
            F.octet_length("word").between(1, MAX_HEAD_WORD_LENGTH)
        )
        head = approx_top_rows(short_words, F.col("n"), "word", HEAD_WORDS).toArrow()

        vocab = head[:n_word_symbols]
        vocab_masses = vocab["n"].to_numpy() + 1
        excluded_masses = np.bincount(
            vocab["ending"].to_numpy(), vocab_masses, N_SUFFIX_BUCKETS
        )
        masses = np.concatenate(
            [
                [token_counts[-1] + 1],
                (token_counts + distinct_counts)[:-1] - excluded_masses + 1,
                vocab_masses,
            ]
        )
        order = np.append(END, 1 + np.argsort(-masses[1:], kind="stable"))
        symbols = np.argsort(order).astype(SYMBOL_DTYPE)
        head_symbols = symbols[1 + head["ending"].to_numpy()]
        head_symbols[: len(vocab)] = symbols[1 + N_SUFFIX_BUCKETS :]
        columns = [
            head["word"].combine_chunks(),
            head["n"].combine_chunks(),
            head_symbols,
        ]
        return cls(
            counts,
            int(token_counts[-1]),
            int(token_counts.sum()),
            int(distinct_counts.sum()),
            pa.record_batch(columns, ["word", "n", "symbol"]),
            symbols[1 : 1 + N_SUFFIX_BUCKETS],
            masses[order],
        )

    def class_borders(self, n_classes: int) -> np.ndarray:
        """Return boundaries that split the symbols into classes of about equal total sqrt(mass).

        Frequent symbols fall into smaller classes.
        """
        sqrt_masses = np.sqrt(self.masses)
        classes = np.floor(
            (np.cumsum(sqrt_masses) - sqrt_masses) / sqrt_masses.sum() * n_classes
        )
        return np.append(find_run_starts(classes), len(sqrt_masses))

    def encode(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Encode ``doc_id, text`` as ``symbols`` and token statistics, keeping ``passthrough_cols``.

        ``log_masses`` sums the symbols' log10 masses. ``n_known`` and ``log_counts``, the sum of
        log10(n + 1), cover only the end token and head words; all other words are listed in ``tail``.
        """
        head_broadcast = docs.sparkSession.sparkContext.broadcast(self.head)
        suffix_symbols = self.ending_symbols
        n_end_tokens = self.n_texts
        log_masses = np.log10(self.masses)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, BATCH_BYTES):
                head = head_broadcast.value
                words = Words.of(pc.ascii_lower(batch["text"]))
                head_indices = lookup_indices(words.distinct, head["word"])
                word_counts = np.append(head["n"], 0)[head_indices]
                symbols = np.append(head["symbol"], END).astype(SYMBOL_DTYPE)[
                    head_indices
                ]
                symbols[head_indices < 0] = suffix_symbols[
                    _suffix_buckets(words.distinct.filter(head_indices < 0))
                ]
                tokens = np.insert(
                    symbols.take(words.codes), np.cumsum(words.per_text), END
                )
                in_tail = (head_indices < 0).take(words.codes)
                n_tail = segment_sums(in_tail, words.per_text)
                n_tokens = words.per_text + 1
                tail_offsets = pa.array(lengths_to_offsets(n_tail), pa.int32())
                tail_words = words.distinct.take(words.codes[in_tail])
                columns = {
                    "doc_id": batch["doc_id"],
                    "symbols": to_binary_array(tokens, n_tokens),
                    "n_tokens": n_tokens.astype(np.int64),
                    "n_known": words.per_text - n_tail + (n_end_tokens > 0),
                    "log_counts": words.sum_per_text(np.log10(word_counts + 1))
                    + np.log10(n_end_tokens + 1),
                    "log_masses": segment_sums(log_masses.take(tokens), n_tokens),
                    "tail": pa.ListArray.from_arrays(tail_offsets, tail_words),
                }
                yield pa.record_batch(
                    columns | {name: batch[name] for name in passthrough_cols}
                )

        texts = docs.select(
            F.col("doc_id").cast("long"), _valid_text(), *passthrough_cols
        )
        schema = ", ".join(
            [ENCODED_SCHEMA, *(f"{name} {dtype}" for name, dtype in texts.dtypes[2:])]
        )
        return texts.mapInArrow(encode_batches, schema)


def _valid_text() -> Column:
    return F.make_valid_utf8("text").alias("text")


def _count_words(docs: DataFrame) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, BATCH_BYTES):
            words = Words.of(pc.ascii_lower(batch["text"]))
            distinct_tokens = pa.concat_arrays(
                [words.distinct, pa.array([""], words.distinct.type)]
            )
            counts = np.append(words.frequencies(), len(batch))
            yield pa.record_batch({"word": distinct_tokens, "n": counts})

    partial_counts = docs.select(_valid_text()).mapInArrow(
        count_batch_words, "word string, n long"
    )
    suffix_bucket = (
        F.crc32(F.right("word", F.lit(SUFFIX_LENGTH)).cast("binary")) % N_SUFFIX_BUCKETS
    )
    return partial_counts.groupBy("word").agg(
        suffix_bucket.alias("ending"), F.sum("n").alias("n")
    )


def _suffix_buckets(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH).dictionary_encode()
    checksums = [
        zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()
    ]
    return (np.array(checksums, np.int64) % N_SUFFIX_BUCKETS)[
        suffixes.indices.to_numpy()
    ]
