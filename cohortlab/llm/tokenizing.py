"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from cohortlab.errors import SettingsError, SizeLimitError
from cohortlab.llm.texts import (
    lengths_to_offsets,
    concat_bytes,
    lookup_indices,
    concat_ranges,
    segment_sums,
    to_utf8_bytes,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_VOCABULARY_BYTES = 64 << 20
BATCH_BYTES = 4 << 20
REMEMBERED_FRAGMENTS = 1 << 20
FRAGMENTS_PER_CALL = 64
TEXTS_PER_CALL = 256

# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError("Pass the path of a tokenizer file, or set TOKENIZER_DIR.")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a vocabulary file so that executors do not need a local copy."""
    file = Path(path or vocabulary_path())
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise SizeLimitError(f"{file} is larger than {MAX_VOCABULARY_BYTES:,} bytes.")
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class Encoder:
    """Per-task tokenizer that adds no special tokens and treats null texts as empty.

    Byte-level BPE never merges across the space before a word. Texts are split there into
    fragments, and each distinct fragment is tokenized once and cached, which gives the same ids
    several times faster. Other tokenizer types encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_fragments = _splits_before_words(self.tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.opens_word = np.arange(256) > ord(" ")
        self.opens_word[list(UNICODE_SPACE_LEAD_BYTES)] = False
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(token.content.encode())
            self.opens_word[token.content.encode()[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        if not self.by_fragments:
            return self._tokenize(to_utf8_bytes(texts))
        cache_indices, fragment_counts = self._fragments(texts)
        lengths = np.diff(self.borders)[cache_indices]
        return self.ids[
            concat_ranges(self.borders[cache_indices], lengths)
        ], segment_sums(lengths, fragment_counts)

    def _tokenize(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, "<u4")], []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = [text.decode() for text in texts[start : start + TEXTS_PER_CALL]]
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(chain.from_iterable(enc.ids for enc in encodings), "<u4")
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), np.array(lengths, np.int64)

    def _fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into cached fragments; return their cache indices and the count per text."""
        data, text_offsets = concat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self.opens_word[data[spaces + 1]]
        is_boundary[np.maximum(text_offsets - 1, 0)] = False
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()

        if len(self.known) > REMEMBERED_FRAGMENTS:
            self._forget()
        cache_indices = lookup_indices(encoded.dictionary, self.known)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.known) + np.arange(len(misses))
        if len(misses):
            self._remember(encoded.dictionary.take(misses))
        return cache_indices[encoded.indices.to_numpy()], np.diff(
            np.searchsorted(offsets, text_offsets)
        )

    def _remember(self, fragments: pa.Array) -> None:
        """Tokenize fragments in batches and cache them, splitting the ids by byte offset."""
        data, offsets = concat_bytes(fragments)
        starts = offsets[:-1]
        second_byte_idx = np.minimum(starts + 1, offsets[1:] - 1)
        can_concat = (data[starts] == ord(" ")) & self.opens_word[data[second_byte_idx]]
        can_concat[::FRAGMENTS_PER_CALL] = False
        batch_ranges = pairwise([*starts[~can_concat].tolist(), len(data)])
        ids, _ = self._tokenize(
            [data[start:stop].tobytes() for start, stop in batch_ranges]
        )
        ends = np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets[1:])
        self.borders = np.concatenate([self.borders, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])
        self.known = pa.concat_arrays([self.known, fragments])

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_binary())
        self.ids = np.empty(0, "<u4")
        self.borders = np.zeros(1, np.int64)


def create_task_encoder(vocabulary: Broadcast) -> Encoder:
    """Create an encoder with parallelism off by default, since a task has only one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary.value)


def _splits_before_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )
