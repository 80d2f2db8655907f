"""Tests for recompression anchors, and for substring deduplication against brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.functions.arrays import mix64
from cohortlab.llm import jobs, jobs_sql, substring_dedup
from cohortlab.llm.recompression import compute_window_anchors
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    run_sql,
)

short_sequences = st.lists(st.integers(1, 3), min_size=1, max_size=7)
repetitive_sequences = st.lists(
    st.tuples(short_sequences, st.integers(1, 12)), min_size=1, max_size=8
).map(
    lambda parts: [
        symbol for pattern, n_repeats in parts for symbol in pattern * n_repeats
    ]
)


def compute_reference_dedup(rows, window):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(
        entry for entry in tokenized_docs if entry[0] is not None
    ):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        duplicate_mask = np.zeros(len(words), bool)
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            duplicate_mask[start : start + window] |= (
                first_doc_by_ngram[tuple(words[start : start + window])] < doc_id
            )
        yield doc_id, len(words), int(duplicate_mask.sum()), [
            w for w, is_duplicate in zip(words, duplicate_mask) if not is_duplicate
        ]


@settings(max_examples=300, deadline=None)
@given(repetitive_sequences, repetitive_sequences, repetitive_sequences)
def test_window_anchor_is_independent_of_context(prefix, passage, suffix):
    standalone_anchors = compute_window_anchors(mix64(np.uint64(passage)), len(passage))
    embedded_anchors = compute_window_anchors(
        mix64(np.uint64(prefix + passage + suffix)), len(passage)
    )
    assert standalone_anchors[0] == embedded_anchors[len(prefix)]


def test_anchors_are_sparse_and_rarely_collide():
    word_hashes = mix64(
        np.random.default_rng(0).integers(1, 50, (2, 20_000)).astype(np.uint64)
    )
    first_anchors, second_anchors = (
        set(compute_window_anchors(hashes, 50)[:-49]) for hashes in word_hashes
    )
    assert len(first_anchors) < 20_000 / 7 and len(first_anchors & second_anchors) < 5


@pytest.mark.parametrize("window", [50, 4])
def test_duplicate_span_removal_matches_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "WORDS_AT_ONCE", 1000)
    rng = np.random.default_rng(0)
    source = generate_random_text(1, 300).split()
    texts = [
        " ".join(source),
        " ".join(source[:49]),
        " ".join(source[:50]),
        "\n".join(source),
    ]
    texts += [
        "a " * 200,
        "b a " + "a " * 60,
        "a b " * 90,
        "b a " * 26,
        " ".join(source).upper(),
    ]
    for seed, (start, length) in enumerate(rng.integers(30, 110, (25, 2)), 10):
        texts.append(
            " ".join(
                [
                    generate_random_text(seed, 9),
                    *source[start : start + length],
                    generate_random_text(seed, 30),
                ]
            )
        )
    texts += [
        generate_random_text(2, 60) + " " + generate_random_text(2, 60),
        generate_random_text(99, 40_000)[60_000:120_000],
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (2, generate_random_text(3, 70)),
        (2, generate_random_text(3, 70)),
        (None, texts[0]),
    ]
    actual = [
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in substring_dedup.remove_duplicate_spans(
            documents(spark, rows), window
        ).collect()
    ]
    assert sorted(actual, key=str) == sorted(
        compute_reference_dedup(rows, window), key=str
    )


def test_deduplication_preserves_whitespace_and_schema_and_drops_emptied_documents(
    spark,
):
    rows = [
        (1, "a b c"),
        (2, " x\ty\n\na b c z \n"),
        (3, "a\nb c"),
        (4, None),
        (5, "q a b c\n"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = substring_dedup.deduplicate_substrings(docs, window=3)
    assert deduplicated_df.dtypes == docs.dtypes
    texts = dict(deduplicated_df.select("doc_id", "text").collect())
    assert texts == {1: "a b c", 2: " x\ty\n\nz \n", 4: None, 5: "q"}


def test_empty_input_returns_no_rows(spark):
    assert substring_dedup.remove_duplicate_spans(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, small_dir):
    actual = jobs.repeated_passages(spark, small_dir).toArrow()
    assert_same_rows(actual, run_sql(jobs_sql.DEDUPLICATED_WORD_COUNTS_SQL, small_dir))
