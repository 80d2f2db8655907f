"""Split texts into passages and extract character, word and repetition features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from cohortlab.functions.arrays import mix64
from cohortlab.llm.texts import concat_bytes, concat_ranges

PASSAGE_BYTES = 384
PHRASE_BYTES = 24
WORD_LENGTH_BINS = 16
WORD_BUCKETS = 128
# Vocabulary features overfit most easily, so scale them down relative to structural features.
WORD_WEIGHT = 0.25
N_ASCII_CODES = 128

# Two additional classes cover the remaining ASCII characters and all non-ASCII characters.
CHAR_CLASSES = (
    " \t",
    "\n\v\f\r",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,'\"",
)
N_CHAR_CLASSES = len(CHAR_CLASSES) + 2
N_FEATURES = (
    N_ASCII_CODES + N_CHAR_CLASSES**2 + WORD_LENGTH_BINS + WORD_BUCKETS + 2 + 2 + 2
)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``PASSAGE_BYTES``; a null or empty text yields
    one empty passage. Features are the square roots of the relative frequencies of ASCII characters,
    character class bigrams, word lengths, hashed words, repeated phrases and consecutive duplicate
    words, plus the scaled passage length and log passage count.
    """
    data, text_offsets = concat_bytes(texts)
    text_lengths = np.diff(text_offsets)
    passage_counts = np.maximum(-(-text_lengths // PASSAGE_BYTES), 1)
    passage_to_text = np.repeat(np.arange(len(text_lengths)), passage_counts)
    passage_positions = concat_ranges(np.zeros_like(passage_counts), passage_counts)
    n_bytes = (text_lengths[passage_to_text] + passage_positions) // passage_counts[
        passage_to_text
    ]
    byte_to_passage = np.repeat(np.arange(len(passage_to_text)), n_bytes)

    def sqrt_frequencies(
        rows: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * n_bins + values, minlength=len(passage_to_text) * n_bins
        )
        counts = counts.reshape(-1, n_bins).astype(np.float32)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    char_classes = _build_char_class_table().take(data)
    prev_classes = np.append(np.uint8(0), char_classes)
    prev_classes[text_offsets] = 0
    starts, stops = _find_word_boundaries(char_classes >= 2, text_offsets)
    word_to_passage = byte_to_passage[starts]
    word_hashes, is_repeated = _hash_words_and_flag_repeats(
        data, starts, stops, text_offsets[1:][passage_to_text[word_to_passage]]
    )
    buckets = (word_hashes % WORD_BUCKETS).astype(np.int64)
    same_passage = np.diff(word_to_passage) == 0
    features = [
        sqrt_frequencies(
            byte_to_passage, np.minimum(data, N_ASCII_CODES - 1), N_ASCII_CODES
        ),
        sqrt_frequencies(
            byte_to_passage,
            prev_classes[:-1] * N_CHAR_CLASSES + char_classes,
            N_CHAR_CLASSES**2,
        ),
        sqrt_frequencies(
            word_to_passage,
            np.minimum(stops - starts, WORD_LENGTH_BINS) - 1,
            WORD_LENGTH_BINS,
        ),
        sqrt_frequencies(word_to_passage, buckets, WORD_BUCKETS) * WORD_WEIGHT,
        sqrt_frequencies(word_to_passage, is_repeated, 2),
        sqrt_frequencies(
            word_to_passage[1:][same_passage],
            (np.diff(word_hashes) == 0)[same_passage],
            2,
        ),
        (n_bytes / PASSAGE_BYTES)[:, None],
        np.log10(passage_counts)[passage_to_text, None] / 4,
    ]
    return np.concatenate(features, axis=1, dtype=np.float32), passage_counts


def _build_char_class_table() -> np.ndarray:
    table = np.repeat(
        np.uint8([len(CHAR_CLASSES), len(CHAR_CLASSES) + 1]), N_ASCII_CODES
    )
    for class_id, characters in enumerate(CHAR_CLASSES):
        table[list(characters.encode())] = class_id
    return table


def _find_word_boundaries(
    in_word: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _hash_words_and_flag_repeats(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, text_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's first eight bytes and flag words that start a phrase repeated in their text."""
    padded = np.append(data, np.zeros(PHRASE_BYTES + 8, np.uint8))
    uint64_windows = np.ndarray(len(data) + PHRASE_BYTES, "<u8", padded, strides=(1,))
    excess_bits = (8 * np.maximum(8 - (stops - starts), 0)).astype(np.uint64)
    word_hashes = mix64(uint64_windows[starts] << excess_bits)

    full_phrase_indices = np.flatnonzero(starts + PHRASE_BYTES <= text_ends)
    phrase_hashes = mix64(text_ends[full_phrase_indices].astype(np.uint64))
    for offset in range(0, PHRASE_BYTES, 8):
        phrase_hashes = mix64(
            phrase_hashes ^ uint64_windows[starts[full_phrase_indices] + offset]
        )
    order = np.argsort(phrase_hashes)
    duplicate_indices = np.flatnonzero(np.diff(phrase_hashes[order]) == 0)
    is_repeated = np.zeros(len(starts), np.int64)
    is_repeated[
        full_phrase_indices[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    ] = 1
    return word_hashes, is_repeated
