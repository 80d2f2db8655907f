"""Tests for each pipeline stage using targeted cases. All texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortlab.llm.staging import stage
from tests.llm.corpora import documents, generate_random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_random_text(1, 30)
PASSAGE = generate_random_text(2, 60)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [0], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return tmp_path


def test_each_stage_removes_only_its_target_cases(spark, data_dir):
    clean = {
        1: generate_random_text(3, 30_000),
        2: f"{generate_random_text(4, 200)} {PASSAGE}",
        3: generate_random_text(5, 3),
    }
    contaminated = {10: f"{generate_random_text(6, 100)} {ITEM}"}
    substring_duplicates = {
        20: f"{PASSAGE} {generate_random_text(7, 200)}",
        21: PASSAGE,
    }
    near_duplicates = {30: clean[2].upper(), 31: clean[1] + " end"}
    without_letters = {40: None, 41: "", 42: "1234 ++"}
    texts = (
        clean | contaminated | substring_duplicates | near_duplicates | without_letters
    )
    rows = [
        (i, text, None if i == 2 else "xx", None, None) for i, text in texts.items()
    ]
    docs = input_df = documents(
        spark, [*rows, rows[2], (None, "abc", None, None, None)], SCHEMA
    )

    expected_by_stage = [
        clean | contaminated | substring_duplicates | near_duplicates | {None: "abc"},
        clean | contaminated | substring_duplicates,
        clean | contaminated | {20: generate_random_text(7, 200)},
        clean | {20: generate_random_text(7, 200)},
    ]
    for (name, run_stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = stage(run_stage(spark, docs, str(data_dir)), name)
        assert docs.dtypes == input_df.dtypes
        assert dict(docs.select("doc_id", "text").collect()) == expected, name
    assert sorted(docs.select("doc_id", "n_chars").collect()) == [
        (i, len(expected[i])) for i in expected
    ]

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, str(data_dir))
        .toPandas()
        .groupby("doc_id")
    )
    assert list(pieces.groups) == list(expected)
    assert pieces.length.sum().equals(pieces.doc_tokens.max())


def test_empty_corpus_returns_no_pieces(spark, data_dir):
    documents(spark, [], SCHEMA).write.parquet(str(data_dir / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(data_dir)).collect() == []


@pytest.mark.parametrize(
    "name", ["language_id", "simhash_near_dedup", "substring_dedup", "packing"]
)
def test_stage_limits_arrow_batch_size(spark, data_dir, name):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    docs = documents(
        session, [(1, generate_random_text(1, 60), "xx", None, None)], SCHEMA
    )
    assert dict(corpus_pipeline.STAGES)[name](session, docs, str(data_dir)).count() == 1
    texts_df = session.range(0, 2000, 1, 1).selectExpr(
        "repeat('word ', 1000) || id AS text"
    )
    assert max(texts_df.mapInArrow(get_batch_sizes, "size long").collect()).size < 2e6
