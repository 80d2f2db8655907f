"""Tests for job-specific command-line options. All texts and URLs are synthetic."""

from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortlab.llm.__main__ import main


@pytest.fixture
def run(spark, tmp_path):
    run_ids = count()

    def run_job(job, table_name, columns, *options):
        (run_dir := tmp_path / f"run-{next(run_ids)}").mkdir()
        pq.write_table(pa.table(columns), run_dir / f"{table_name}.parquet")
        main([job, "--data", str(run_dir), "--output", str(run_dir / "out"), *options])
        return pq.read_table(run_dir / "out").to_pylist()

    return run_job


def test_ledger_tracks_corpus_changes_across_runs(run, tmp_path):
    def run_token_totals(batch_id, texts):
        labels = {"source": ["web"] * len(texts), "lang": ["en"] * len(texts)}
        docs = {"doc_id": list(texts), "text": list(texts.values()), **labels}
        options = "--ledger-dir", str(tmp_path / "ledger"), "--batch-id", batch_id
        (row,) = run("token_totals", "documents", docs, *options)
        return row["n_docs"], row["n_tokens"]

    monday_texts = {1: "one two", 2: "three", 3: "four"}
    assert run_token_totals("monday", monday_texts) == (3, 4)
    assert run_token_totals("tuesday", {1: "one two three four", 4: "five"}) == (2, 5)
    assert run_token_totals("monday", monday_texts) == (2, 5)


def test_custom_url_lists_override_defaults(run):
    urls = [
        "http://a.example/ads/1",
        "http://a.example/ads/own/1",
        "http://example.net/",
    ]
    pages = {"page_id": [1, 2, 3], "url": urls}
    rows = run(
        "url_verdicts",
        "pages",
        pages,
        "--block",
        "/ads/",
        "--allow",
        "a.example/ads/own",
    )
    assert {row["page_id"]: row["verdict"] for row in rows} == {
        1: "block",
        2: "allow",
        3: "allow",
    }
