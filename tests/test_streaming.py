"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortlab.errors import InputError
from cohortlab.plans import streams, streams_sql
from cohortlab.runtime.bounded import local_table
from cohortlab.sources.tables import stream_table
from cohortlab.streaming import base
from cohortlab.streaming.ingest import LINE_SCHEMA, IngestStream
from cohortlab.streaming.labels import LabelStream
from tests.helpers import assert_same_rows, run_sql

CASES = [
    (
        streams.stream_expression_ingest,
        "expression_lines",
        streams_sql.READINGS_PER_COLUMN,
    ),
    (
        streams.stream_clinical_label_merge,
        "clinical_records",
        streams_sql.LABELS_WITH_RECORD_COUNTS,
    ),
    (streams.stream_gene_statistics, "panel_profiles", streams_sql.GENE_STATISTICS),
    (streams.stream_daily_profile, "panel_profiles", streams_sql.DAILY_PROFILE),
    (
        streams.stream_confusion_counts,
        "model_predictions",
        streams_sql.NONZERO_CONFUSION_CELLS,
    ),
]


def write_incremental_batches(source_dir, data_dir, table, n_batches):
    """Copy the static tables, then write ``table`` in shuffled batches, yielding after each."""
    data_dir.mkdir()
    for static_file in ("panel_genes.parquet", "model_runs.parquet"):
        shutil.copyfile(Path(source_dir) / static_file, data_dir / static_file)
    source_table = pq.read_table(Path(source_dir) / f"{table}.parquet")
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir()
    for batch_no, row_indices in enumerate(
        np.array_split(
            np.random.default_rng(0).permutation(len(source_table)), n_batches
        )
    ):
        pq.write_table(source_table.take(row_indices), data_dir / "arriving")
        (data_dir / "arriving").rename(table_dir / f"part-{batch_no}.parquet")
        yield batch_no


def run_interrupted_job(monkeypatch, job, *job_args, after_publishing):
    """Run a job with a failure injected just before or just after its next batch is published."""

    def apply_batch_and_fail(self, batch_df, batch_id):
        with self.batches.writing(batch_id) as version:
            self.store(batch_df, version)
            if not after_publishing:
                raise InterruptedError
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(base.StreamJob, "apply_batch", apply_batch_and_fail)
        job(*job_args)


@pytest.mark.parametrize(
    ("job", "table", "sql"), CASES, ids=[job.__name__ for job, *_ in CASES]
)
def test_stream_matches_reference_sql_after_each_batch_and_restart(
    spark, awkward_dir, tmp_path, monkeypatch, job, table, sql
):
    monkeypatch.setattr(base, "BATCHES_PER_SNAPSHOT", 2)
    job_args = (spark, str(tmp_path / "data"), str(tmp_path / "state"))
    for batch_no in write_incremental_batches(awkward_dir, tmp_path / "data", table, 4):
        if batch_no in (1, 2):
            run_interrupted_job(
                monkeypatch, job, *job_args, after_publishing=batch_no == 1
            )
        assert_same_rows(job(*job_args).toArrow(), run_sql(sql, tmp_path / "data"))


def test_stream_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(InputError, match="no input at"):
        streams.stream_clinical_label_merge(spark, str(tmp_path))


def test_running_stream_is_readable_between_batches(spark, awkward_dir, tmp_path):
    data_dir = tmp_path / "data"
    job = LabelStream(spark, str(tmp_path / "state"))
    batches = write_incremental_batches(awkward_dir, data_dir, "clinical_records", 3)
    next(batches)
    query = job.start(
        stream_table(spark, str(data_dir), "clinical_records"), "100 milliseconds"
    )
    try:
        for _ in batches:
            query.processAllAvailable()
            expected = run_sql(streams_sql.LABELS_WITH_RECORD_COUNTS, data_dir)
            assert_same_rows(job.result().toArrow(), expected)
    finally:
        query.stop()


def test_pending_lines_are_processed_once_after_header_arrives(spark, tmp_path):
    job = IngestStream(spark, str(tmp_path))
    batches = [[(1, 1, "G\t1"), (2, 1, "G\t2")], [(1, 0, "id\tA")], [(2, 0, "id\tB")]]
    for batch_id, (rows, n_pending) in enumerate(zip(batches, (2, 1, 0))):
        job.apply_batch(local_table(spark, rows, LINE_SCHEMA), batch_id)
        assert job._lines("waiting", job.batches.latest()).count() == n_pending
    assert sorted(job.readings().select("sample_col", "reading").collect()) == [
        ("A", 1),
        ("B", 2),
    ]


def test_confusion_stream_uses_rocksdb_state_store(spark, awkward_dir, tmp_path):
    streams.stream_confusion_counts(spark, awkward_dir, str(tmp_path))
    (first_offset_log,) = tmp_path.rglob("offsets/0")
    assert "RocksDBStateStoreProvider" in first_offset_log.read_text()
