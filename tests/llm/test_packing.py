"""Tests for tokenizer parity, best-fit packing against brute force, and token id round trips."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlab.errors import InputError
from cohortlab.llm import jobs, packing, tokenizing
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    read,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [" ", "  ", "\n", "\t", "\u00a0", "\u3000", "\x1c"]
TEXT_FRAGMENTS += ["a", "'s", "é", "語", "1", "<|endoftext|>"]
edge_case_texts = (
    st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizing.vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_FRAGMENTS", 100)
    tokenizer = Tokenizer.from_file(tokenizing.vocabulary_path(name))
    encoder = tokenizing.Encoder(tokenizer.to_str())
    assert encoder.by_fragments == name.startswith("byte")

    @settings(max_examples=300, deadline=None)
    @given(st.lists(edge_case_texts, min_size=1))
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_ids_match()


@given(st.lists(st.integers(1, 16)), st.integers(16, 21))
def test_best_fit_picks_sequence_with_smallest_sufficient_capacity(lengths, window):
    remaining_capacity = {}
    for length, sequence, offset in zip(
        lengths, *packing.pack_best_fit(lengths, window)
    ):
        best_capacity = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= length
            ),
            default=window,
        )
        assert (
            remaining_capacity.get(sequence, window) == best_capacity == window - offset
        )
        remaining_capacity[sequence] = best_capacity - length


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(InputError):
        packing.pack_best_fit([length], 8)


def test_sequences_contain_every_token_exactly_once(spark, monkeypatch, ids_of):
    monkeypatch.setattr(packing, "SHARD_PIECES", 100)
    rows = [
        *make_edge_case_rows(),
        *((n, generate_random_text(n, n % 40)) for n in range(150)),
    ]
    pieces_df = add_conflicting_columns(
        packing.chunk_documents(documents(spark, rows), window=500)
    )
    packed_df = packing.pack_pieces(pieces_df, 500)
    sequences = {
        row.sequence_id: row
        for row in packing.build_sequences(packed_df, 500).collect()
    }
    actual = [
        (
            p.doc_id,
            p.start,
            sequences[p.sequence_id].input_ids[p.offset : p.offset + p.length],
        )
        for p in packed_df.collect()
    ]
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    expected = [
        (i, s, ids[s : s + 500]) for i, ids in encoded for s in range(0, len(ids), 500)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert sum(row.n_tokens for row in sequences.values()) == sum(
        len(ids) for _, ids in encoded
    )
    for row in sequences.values():
        assert len(row.input_ids) == (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 500
        )


def test_empty_input_returns_no_sequences(spark):
    packed_df = packing.pack_pieces(packing.chunk_documents(documents(spark, [])))
    assert packing.build_sequences(packed_df).collect() == []


def test_job_packs_corpus_with_little_padding(spark, medium_dir, ids_of):
    ids_by_doc = read(medium_dir, "documents").set_index("doc_id").text.map(ids_of)
    pieces = jobs.packed_pieces(spark, medium_dir).toPandas().sort_values("offset")
    for piece in pieces.itertuples():
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids)
    assert (
        pieces.groupby("doc_id").length.sum().to_dict() == ids_by_doc.map(len).to_dict()
    )
    lengths = pieces.groupby("sequence_id").length
    assert (lengths.cumsum() - pieces.length == pieces.offset).all()
    assert lengths.sum().max() == 2048 and lengths.sum().mean() > 0.99 * 2048
