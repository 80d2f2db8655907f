"""Tests for language identification on synthetic languages and held-out documents."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortlab.llm import jobs
from cohortlab.llm.language_id import LanguageIdentifier, LanguageSettings
from tests.llm.corpora import documents, make_edge_case_rows, generate_random_text, read

SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    ("aa", "Kala kala, moko! 12 ñuñu"),
    *[("bb", "tiri tiri siti kalat")] * 3,
    (None, "kala " * 9),
    ("aa", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageIdentifier.fit(documents(spark, TRAINING_ROWS, SCHEMA))


def test_word_is_scored_by_longest_known_feature(model):
    evidence = model._evidence(
        pa.array(["kala", "mokx", "xñx", "語"]), pd.Index(model.gram_keys)
    )
    # Matches: the word "kala", the 4-gram " mok" and the letter "ñ". The languages have 4 words
    # each, and 64 and 68 n-grams. A feature unseen in one is smoothed to 0.5 / the larger total.
    expected_frequencies = [
        [2 / 4, 0.5 / 4],
        [1 / 64, 0.5 / 68],
        [2 / 64, 0.5 / 68],
        [1, 1],
    ]
    np.testing.assert_allclose(np.exp(evidence[:, :2]), expected_frequencies, rtol=1e-6)
    assert evidence[:, 2].tolist() == [1, 1, 1, 0]


def test_predicts_every_row_including_edge_cases(spark, model):
    texts = [
        "KALA",
        "kalat",
        "mokolo",
        "12 + 3 \u0301",
        "語語",
        "kala " * 50 + "tiri " * 30_000,
    ]
    predictions = model.predict(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    ).collect()
    assert [
        row.lang_pred for row in predictions[:9]
    ] == "aa bb aa und aa bb und und und".split()
    assert [row.score > 0.5 for row in predictions[:9]] == [1, 1, 1, 0, 0, 1, 0, 0, 0]
    assert len(predictions) == 16 and all(0 <= row.score <= 1 for row in predictions)
    assert model.predict(documents(spark, [])).collect() == []


def test_unidentified_documents_are_dropped(spark, model):
    docs = documents(spark, [(1, "kala"), (1, "kala"), (2, None), (3, "語"), (4, "42")])
    assert model.keep_identified(docs).collect() == docs.collect()[:2]


def test_empty_model_drops_only_texts_without_letters(spark):
    model = LanguageIdentifier.fit(documents(spark, [], SCHEMA))
    docs = documents(spark, [(1, "kala"), (2, "42"), (3, None)])
    assert {row[1:] for row in model.predict(docs).collect()} == {("und", 0)}
    assert model.keep_identified(docs).collect() == docs.collect()[:1]


def test_identifies_rare_language_despite_sampling_and_feature_limit(spark):
    rows = [("big", generate_random_text(n, 20, "abcdef")) for n in range(300)]
    rows.append(("rare", generate_random_text(0, 20, "defghi")))
    settings = LanguageSettings(max_documents=20, max_features=200)
    model = LanguageIdentifier.fit(documents(spark, rows, SCHEMA), settings)
    unseen_df = documents(
        spark,
        [
            (1, generate_random_text(400, 30, "abcdef")),
            (2, generate_random_text(401, 30, "defghi")),
        ],
    )
    assert len(model.words) == len(model.gram_keys) == 200
    assert [row.lang_pred for row in model.predict(unseen_df).collect()] == [
        "big",
        "rare",
    ]


def test_job_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions = jobs.document_languages(spark, medium_dir).toPandas()
    docs = read(medium_dir, "documents").merge(predictions, how="left")
    assert docs.held_out.equals(
        docs.doc_id.map(lambda i: zlib.crc32(b"%d" % i) % 4 == 2)
    )
    assert (docs.lang_pred == docs.lang)[docs.held_out].mean() >= 0.99
