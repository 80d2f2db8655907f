"""Tests for the RNN language model: numerics, exact token counts and held-out performance."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import jobs, language_model, lexicon, recurrent
from cohortlab.llm.language_model import (
    RecurrentSettings,
    fit_and_score,
    text_log_probabilities,
)
from cohortlab.llm.recurrent import END, PADDING, Predictions, UnrolledStates
from cohortlab.llm.texts import to_binary_array
from tests.llm.corpora import documents, numeric_gradients, make_edge_case_rows, read

BIN_EDGES = np.array([0, 1, 3, 7])


@pytest.fixture
def weights():
    initial_weights = recurrent.init_weights(
        np.arange(7.0, 0, -1), BIN_EDGES, 2, 3, seed=0
    )
    rng = np.random.default_rng(0)
    return {
        name: tensor + rng.normal(0, 0.5, tensor.shape)
        for name, tensor in initial_weights.items()
    }


def compute_reference_counts(rows, is_training_doc):
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


def assert_exact_counts(scores, rows, is_training_doc):
    columns = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    actual = sorted((tuple(row[name] for name in columns) for row in scores), key=str)
    expected = sorted(compute_reference_counts(rows, is_training_doc), key=str)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    np.testing.assert_allclose(
        [row[4] for row in actual], [row[4] for row in expected], atol=1e-9
    )


def test_gradients_match_finite_differences(weights):
    symbols = np.array([[3, END], [5, 1], [END, 6], [2, END], [4, PADDING]])

    def forward():
        unrolled = UnrolledStates(weights, symbols[:-1], np.full((3, 2), 0.3))
        return unrolled, Predictions(weights, BIN_EDGES, unrolled.states, symbols[1:])

    unrolled, predictions = forward()
    d_layers, d_states = predictions.gradients()
    actual = d_layers | unrolled.gradients(d_states)
    expected = numeric_gradients(lambda: -forward()[1].log_probabilities.sum(), weights)
    for name in weights:
        np.testing.assert_allclose(
            actual[name], expected[name], atol=1e-7, err_msg=name
        )


def test_factored_probabilities_sum_to_one(weights):
    predictions = Predictions(
        weights, BIN_EDGES, np.full((1, 3, 7), 0.4), np.arange(7)[None]
    )
    assert np.exp(predictions.log_probabilities).sum() == pytest.approx(1)


def test_score_is_independent_of_window_size_and_batching(weights):
    rng = np.random.default_rng(0)
    texts = [
        np.int16([*rng.integers(1, 7, length), END]) for length in (40, 0, 3, 17, 17, 9)
    ]

    def score(window, *texts):
        packed = to_binary_array(np.concatenate(texts), np.array(list(map(len, texts))))
        return text_log_probabilities(weights, BIN_EDGES, window, packed)

    np.testing.assert_allclose(
        score(4, *texts), [score(100, text)[0] for text in texts]
    )


def test_learns_word_order_and_counts_edge_case_rows_exactly(spark, monkeypatch):
    monkeypatch.setattr(lexicon, "HEAD_WORDS", 20)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 8000)
    phrase = "One two THREE four five six "
    rows = [
        *((n, phrase * 20) for n in range(100)),
        *make_edge_case_rows(),
        (2000, "unseen one twice"),
    ]
    settings = RecurrentSettings(word_symbols=10, sweeps=2)
    model, scores = fit_and_score(
        documents(spark, rows), F.col("doc_id") < 2000, settings
    )
    scores = scores.collect()
    assert_exact_counts(
        scores, rows, lambda doc_id: doc_id is not None and doc_id < 2000
    )
    assert all(-math.inf < row.score < 0 for row in scores)

    unseen_df = documents(
        spark, [(1, phrase * 5), (2, " ".join(reversed(phrase.split() * 5)))]
    )
    forward_row, reversed_row = sorted(model.score(unseen_df).collect())
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert forward_row.score > max(reversed_row.score, forward_row.base_score) + 10


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "a b")]])
def test_handles_empty_training_set(spark, rows):
    _, scores = fit_and_score(documents(spark, rows), F.lit(False))
    assert_exact_counts(scores.collect(), rows, lambda _: False)


def test_job_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    def is_training_doc(doc_id):
        return zlib.crc32(b"%d" % doc_id) % 7 != 2

    docs = read(medium_dir, "documents")
    scores = jobs.language_model_scores(spark, medium_dir).collect()
    assert_exact_counts(scores, zip(docs.doc_id.tolist(), docs.text), is_training_doc)
    assert all(row.held_out != is_training_doc(row.doc_id) for row in scores)
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.9
