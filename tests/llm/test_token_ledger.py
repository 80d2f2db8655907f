"""Tests that incrementally maintained token totals match a full recount."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlab.llm import jobs, token_ledger
from cohortlab.llm.token_ledger import COUNT_SCHEMA, TokenLedger, count_tokens
from cohortlab.llm.tokenizing import vocabulary_path
from cohortlab.sources import files
from tests.llm.corpora import documents, make_edge_case_rows, read


def make_token_counter(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


@pytest.fixture
def batch(spark):
    return lambda *rows: documents(spark, rows, COUNT_SCHEMA)


def test_totals_reflect_inserts_updates_and_deletes(ledger, batch, monkeypatch):
    monkeypatch.setattr(token_ledger, "MAX_JOURNAL_TABLES", 2)
    assert ledger.totals().collect() == [] and ledger.commit("nothing", batch())
    inserts = [
        (1, "web", "en", "v1", 10),
        (2, "web", "en", "v1", 5),
        (3, None, None, "v1", 0),
    ]
    null_key_rows = [(None, "web", "en", "v1", 99), (4, "web", "en", None, 99)]
    ledger.commit(
        "load", batch(*inserts, inserts[0], (1, "web", "en", "v2", 8), *null_key_rows)
    )
    assert set(ledger.totals().collect()) == {
        ("web", "en", "v1", 2, 15),
        ("web", "en", "v2", 1, 8),
        (None, None, "v1", 1, 0),
    }

    updates = [
        (1, "web", "en", "v1", 11),
        (1, "web", "en", "v1", 12),
        (2, "web", "de", "v1", 5),
    ]
    deletes = [
        (3, "web", "en", "v1", 7),
        (3, None, None, "v1", None),
        (9, None, None, "v1", None),
    ]
    ledger.commit("fix", batch(*updates, *deletes))
    assert set(ledger.totals().collect()) == {
        ("web", "en", "v1", 1, 12),
        ("web", "de", "v1", 1, 5),
        ("web", "en", "v2", 1, 8),
    }

    ledger.synchronise(
        "snapshot", batch((2, "web", "de", "v1", 5), (3, "web", "de", "v1", 1))
    )
    assert ledger.totals().collect() == [("web", "de", "v1", 2, 6)]


def test_batch_commits_exactly_once_despite_interruption_and_replay(
    ledger, batch, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    first_batch = batch((1, "web", "en", "v1", 10))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_text", raise_interrupted)
        ledger.commit("first", first_batch)
    assert ledger.totals().collect() == []
    assert ledger.commit("first", first_batch) and ledger.commit(
        "second", batch((1, "a", "b", "v1", 3))
    )
    assert not ledger.commit("first", first_batch) and not ledger.synchronise(
        "second", first_batch
    )
    assert ledger.batches() == ["first", "second"]
    assert ledger.totals().collect() == [("a", "b", "v1", 1, 3)]


def test_counts_tokens_in_edge_case_texts_for_each_tokenizer(spark):
    paths = {"bytes": vocabulary_path(), "words": vocabulary_path("word_bpe_49k.json")}
    null_columns = dict.fromkeys(["source", "lang"], F.lit(None).cast("string"))
    counts = count_tokens(
        documents(spark, make_edge_case_rows()).withColumns(null_columns), paths
    ).collect()
    for version, path in paths.items():
        token_counter = make_token_counter(path)
        actual = [
            (row.doc_id, row.n_tokens) for row in counts if row.tokenizer == version
        ]
        assert actual == [
            (doc_id, token_counter(text)) for doc_id, text in make_edge_case_rows()
        ]


def test_job_matches_direct_token_count(spark, small_dir):
    docs = read(small_dir, "documents")
    groups = docs.text.map(make_token_counter(vocabulary_path())).groupby(
        [docs.source, docs.lang]
    )
    expected = {
        (*key, "byte_bpe_50k", len(counts), counts.sum()) for key, counts in groups
    }
    assert set(jobs.token_totals(spark, small_dir).collect()) == expected


def test_incremental_totals_match_full_load(spark, small_dir, monkeypatch):
    commit_history = []
    original_commit = TokenLedger.commit

    def spy_commit(ledger, batch_id, changes):
        committed = original_commit(ledger, batch_id, changes)
        commit_history.append(
            (
                committed,
                *ledger.totals().agg(F.sum("n_docs"), F.sum("n_tokens")).first(),
            )
        )
        return committed

    monkeypatch.setattr(TokenLedger, "commit", spy_commit)
    totals = jobs.token_totals_from_changes(spark, small_dir).collect()
    assert set(totals) == set(jobs.token_totals(spark, small_dir).collect())
    committed, n_docs, n_tokens = zip(*commit_history)
    assert committed == (True, True, True, True, False)
    assert n_docs[2] < n_docs[0] == n_docs[1] < n_docs[3] == n_docs[4]
    assert n_tokens[0] < n_tokens[1] > n_tokens[2]
