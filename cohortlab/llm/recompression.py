"""Recompression: replace runs and pairs level by level, so equal passages get equal symbols.

Each phase first replaces every run of a repeated symbol with a new symbol. It then repeatedly
partitions the alphabet into left and right symbols and merges each adjacent left-right pair. A
symbol's hash and side are derived from its content, so all tasks agree on them without a shared
dictionary, and the phases need no shuffle.

Only the boundaries of a passage are parsed differently across occurrences. Every symbol therefore
tracks its dependency range, the words that determined it. A symbol is *interior* to a window that
contains this range, and is then produced in every occurrence of that window, in any document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cohortlab.functions.arrays import find_run_starts, mix64

PAIRINGS_PER_PHASE = 3
LENGTH_BITS = 6

# Odd multipliers for order-sensitive hashing of a pair's halves and of a run's symbol and length.
PAIR_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
RUN_HASH_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Symbols:
    """Symbol hashes (``names``), lengths in words and dependency ranges ``[low, high)``."""

    names: np.ndarray
    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(
            self.names[indices],
            self.lengths[indices],
            self.low[indices],
            self.high[indices],
        )


def compute_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor (longest interior symbol) of the window starting at each word.

    An anchor depends only on the window's words, so equal windows have equal anchors. Many
    consecutive windows share one anchor. Entries whose window extends past the end are undefined.
    """
    # Level k holds the highest priority applied to the 2^k windows starting at each position.
    sparse_table = np.zeros((window.bit_length(), len(word_hashes)), np.uint64)
    sparse_table[0] = word_hashes >> np.uint64(LENGTH_BITS)
    for symbols in iter_new_symbols(word_hashes, window):
        first_window = np.maximum(symbols.high - window, 0)
        interior = np.flatnonzero(first_window <= symbols.low)
        symbols = symbols.take(interior)
        first_window = first_window[interior]
        lengths = np.minimum(symbols.lengths, (1 << LENGTH_BITS) - 1).astype(np.uint64)
        priority = lengths << np.uint64(64 - LENGTH_BITS) | symbols.names >> np.uint64(
            LENGTH_BITS
        )
        level = np.frexp(symbols.low - first_window + 1)[1].astype(np.int64) - 1
        for start in (first_window, symbols.low + 1 - (1 << level)):
            np.maximum.at(
                sparse_table.reshape(-1), level * len(word_hashes) + start, priority
            )
    for level in range(len(sparse_table) - 1, 0, -1):
        lower_level = sparse_table[level - 1]
        half = 1 << (level - 1)
        np.maximum(lower_level, sparse_table[level], out=lower_level)
        np.maximum(
            lower_level[half:], sparse_table[level, :-half], out=lower_level[half:]
        )
    return sparse_table[0]


def iter_new_symbols(word_hashes: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield the symbols created by each step, over enough phases to exceed the window length."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, np.ones_like(positions), positions, positions + 1)
    end_sentinel = len(word_hashes) + window
    for phase in range(max(1, window.bit_length() - 2)):
        symbols, new_symbols = _compress_runs(symbols, end_sentinel)
        yield new_symbols
        for pairing in range(PAIRINGS_PER_PHASE):
            symbols, new_symbols = _compress_pairs(
                symbols, phase * PAIRINGS_PER_PHASE + pairing, end_sentinel
            )
            yield new_symbols


def _compress_runs(symbols: Symbols, end_sentinel: int) -> tuple[Symbols, Symbols]:
    """Merge runs of equal symbols and return the compressed sequence and the new symbols.

    A run also depends on both neighbouring symbols, because they determine its boundaries.
    """
    starts = find_run_starts(symbols.names)
    run_lengths = np.diff(starts, append=len(symbols.names))
    hashes = symbols.names[starts]
    runs = np.flatnonzero(run_lengths > 1)
    hashes[runs] = mix64(
        hashes[runs] * RUN_HASH_MULTIPLIER + run_lengths[runs].astype(np.uint64)
    )
    lengths = symbols.lengths[starts] * run_lengths.astype(np.int32)
    merged = Symbols(
        hashes,
        lengths,
        *_dependency_ranges(symbols, starts - 1, starts + run_lengths, end_sentinel),
    )
    return merged, merged.take(runs)


def _compress_pairs(
    symbols: Symbols, side_bit: int, end_sentinel: int
) -> tuple[Symbols, Symbols]:
    """Merge left-right pairs and return the compressed sequence and the new symbols.

    A pair depends on its halves. An unpaired symbol also depends on the neighbour it could not
    merge with.
    """
    is_right = (symbols.names & np.uint64(1 << side_bit)) != 0
    is_pair_start = np.append(~is_right[:-1] & is_right[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    is_paired = is_pair_start[starts]
    ends = starts + is_paired
    pairs = np.flatnonzero(is_paired)
    hashes = symbols.names[starts]
    lengths = symbols.lengths[starts]
    hashes[pairs] = mix64(
        hashes[pairs] * PAIR_HASH_MULTIPLIER + symbols.names[ends[pairs]]
    )
    lengths[pairs] += symbols.lengths[ends[pairs]]
    dependencies = _dependency_ranges(
        symbols, starts - is_right[starts], ends + ~is_right[ends], end_sentinel
    )
    merged = Symbols(hashes, lengths, *dependencies)
    return merged, merged.take(pairs)


def _dependency_ranges(
    symbols: Symbols, starts: np.ndarray, ends: np.ndarray, end_sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word range that each inclusive range of symbols depends on.

    Indices past either end map to sentinel positions that no window contains.
    """
    return (
        np.append(symbols.low, np.int32(-1))[starts],
        np.append(symbols.high, np.int32(end_sentinel))[ends],
    )
