"""Tests for the quality classifier: gradients, attention and accuracy on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa

from cohortlab.llm import descent, jobs, passages, quality
from cohortlab.llm.quality import BagForwardPass, QualityModel, QualitySettings
from tests.llm.corpora import (
    documents,
    numeric_gradients,
    make_edge_case_rows,
    generate_random_text,
    read,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = quality.init_weights(QualitySettings(encoding_units=3, attention_units=2))
    weights["output"] += rng.normal(size=3)
    inputs = rng.random((7, passages.N_FEATURES)), np.array([1, 4, 2])
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - BagForwardPass(weights, *inputs).scores)
        ).mean()

    actual = BagForwardPass(weights, *inputs).gradients(labels)
    for name, expected in numeric_gradients(compute_loss, weights).items():
        np.testing.assert_allclose(actual[name], expected, atol=1e-8, err_msg=name)


def test_passage_features_are_independent_of_batching():
    texts = [text for _, text in make_edge_case_rows()] * 2
    unbatched_features = [
        passages.extract_passage_features(pa.array([text], pa.string()))[0]
        for text in texts
    ]
    batched_features, passage_counts = passages.extract_passage_features(
        pa.array(texts)
    )
    np.testing.assert_array_equal(batched_features, np.concatenate(unbatched_features))
    assert passage_counts.tolist() == list(map(len, unbatched_features))


def test_attention_finds_single_spam_passage_in_long_text(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARD_BYTES", 150_000)
    monkeypatch.setattr(descent, "FAN_IN", 2)

    def make_text(seed, n_passages, spam_index):
        # The spam text is synthetic. Each part is exactly one passage long.
        parts = [
            generate_random_text([seed, part], 64) + " " for part in range(n_passages)
        ]
        return "".join(
            "WIN $$$ " * 48 if k == spam_index else p for k, p in enumerate(parts)
        )

    training_rows = [(n, make_text(n, 5, None if n % 2 else n % 5)) for n in range(160)]
    labels = [
        *((n, n % 2) for n in range(160)),
        (1, 1),
        (1000, 1),
        (1003, None),
        (None, 0),
        (3, 7),
    ]
    model = QualityModel.fit(
        documents(spark, training_rows + make_edge_case_rows()),
        documents(spark, labels, LABEL_SCHEMA),
    )
    rows = [
        (1, make_text(500, 20, None)),
        (2, make_text(501, 20, 19)),
        *make_edge_case_rows(),
    ]
    clean_row, spam_row, *edge_case_rows = model.score(documents(spark, rows)).collect()
    assert clean_row.score > 0.9 and spam_row.score < 0.1
    assert (spam_row.n_passages, spam_row.key_passage) == (20, 19)
    assert [row.doc_id for row in edge_case_rows] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert all(0 <= row.score <= 1 for row in edge_case_rows)


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, make_edge_case_rows())
    model = QualityModel.fit(docs, documents(spark, [], LABEL_SCHEMA))
    assert {row.score for row in model.score(docs).collect()} == {0.5}
    assert model.score(docs.limit(0)).collect() == []


def test_job_predicts_held_out_labels(spark, medium_dir):
    scores = jobs.quality_scores(spark, medium_dir).toPandas()
    assert len(scores) == len(read(medium_dir, "documents"))
    assert scores.held_out.equals(
        scores.doc_id.map(lambda i: zlib.crc32(b"%d" % i) % 5 == 0)
    )
    labelled = scores[scores.held_out].merge(read(medium_dir, "labels"))
    assert (labelled.predicted == labelled.quality).groupby(
        labelled.quality
    ).mean().min() >= 0.8
