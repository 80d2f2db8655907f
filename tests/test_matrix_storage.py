"""Test the matrix cache and incremental matrix store, including recovery from failed writes."""

import shutil
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortlab import cli
from cohortlab.errors import InputError
from cohortlab.plans.datasets import merge_delivery
from cohortlab.runtime.session import run_concurrently
from cohortlab.sources import matrix_cache, matrix_store
from cohortlab.sources.inputs import StudyInputs
from cohortlab.sources.matrix_cache import MatrixCache
from cohortlab.sources.matrix_store import MatrixStore
from tests.helpers import write_table


def collect_dataset(dataset):
    profiles_df = dataset.matrix.profiles.select(
        "sample_col", "cancer_type", "expr_values"
    )
    return (
        dataset.matrix.genes,
        sorted(dataset.cohort.samples.collect()),
        sorted(profiles_df.collect()),
    )


def inject_assembly_failure(assemble_fn):
    def assemble_and_fail(*args):
        matrix = assemble_fn(*args)
        return matrix.where(
            F.assert_true(F.col("column_no") < 20, "lost executor").isNull()
        )

    return assemble_and_fail


def test_cache_hit_requires_completed_build_and_unchanged_inputs(
    spark, awkward_dir, tmp_path, monkeypatch
):
    inputs = StudyInputs.in_folder(shutil.copytree(awkward_dir, str(tmp_path / "data")))
    cache = MatrixCache(spark, str(tmp_path / "cache"))
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="lost executor"
    ):
        patch.setattr(
            matrix_cache,
            "assemble_matrix",
            inject_assembly_failure(matrix_cache.assemble_matrix),
        )
        cache.load(inputs)
    fresh = cache.load(inputs)
    assert not fresh.from_cache

    with monkeypatch.context() as patch:
        patch.delattr(StudyInputs, "lines")
        cached = cache.load(inputs)
    assert cached.from_cache and collect_dataset(cached) == collect_dataset(fresh)
    sort_keys = [
        (row.cancer_type, row.sample_col) for row in cached.cohort.samples.collect()
    ]
    assert sort_keys == sorted(sort_keys)

    assert not cache.load(inputs, rebuild=True).from_cache
    write_table(tmp_path / "data", "clinical_records", [(1, "OMXA-00-0005", "NEW")])
    assert cache.load(inputs).cohort.cancer_types == ["NEW"]


def test_concurrent_builds_of_same_cache_entry_succeed(spark, awkward_dir, tmp_path):
    load = partial(
        MatrixCache(spark, str(tmp_path)).load, StudyInputs.in_folder(awkward_dir)
    )
    first, second = run_concurrently(spark, load, load)
    assert collect_dataset(first) == collect_dataset(second) and load().from_cache


def test_incremental_merges_match_full_rebuild(
    spark, awkward_dir, tmp_path, monkeypatch
):
    inputs = StudyInputs.in_folder(awkward_dir)
    store = MatrixStore(spark, str(tmp_path))
    lines_df = inputs.lines(spark)
    labels_df = inputs.labels(spark, "OMXA-")
    store.merge(lines_df.limit(0), labels_df)
    assert collect_dataset(store.read()) == ((), [], [])
    earlier_version = store.merge(lines_df.where("file_no = 4"), labels_df)
    snapshot = collect_dataset(store.read())

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="lost executor"
    ):
        patch.setattr(
            matrix_store,
            "assemble_unlabelled",
            inject_assembly_failure(matrix_store.assemble_unlabelled),
        )
        store.merge(lines_df, labels_df)
    assert collect_dataset(store.read()) == snapshot

    # Resend the ingested file with sentinel lines that would appear in the output if reparsed.
    modified_text = F.expr("if(file_no = 4 AND line_no > 0, 'INTRUDER\t1', line_text)")
    store.merge(lines_df.withColumn("line_text", modified_text), labels_df)
    assert collect_dataset(store.read()) == collect_dataset(
        MatrixCache.at(spark).load(inputs)
    )
    assert collect_dataset(store.read(earlier_version)) == snapshot


def test_merge_identifies_text_files_by_path(spark, tmp_path):
    # Barcodes are synthetic. The second delivery sorts first by path and replaces a sample column.
    files = {
        "west/values.tsv": "id\tOMXA-01-AAAA-01A\tOMXA-01-BBBB-01A\nG1\t1\t2\nG2\t3\t4\n",
        "east/values.tsv": "id\tOMXA-01-CCCC-01A\tOMXA-01-BBBB-01B\nG3\t5\t6\nG2\t7\t8\n",
        "labels/all.csv": "patient,type\n"
        + "".join(f"OMXA-01-{p * 4},x\n" for p in "ABC"),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(text)
    west, east, tsv_glob, labels, store = (
        str(tmp_path / name)
        for name in ("west", "east", "*/*.tsv", "labels/all.csv", "store")
    )
    assert (
        cli.main(
            ["merge", "--expression", west, "--clinical", labels, "--store", store]
        )
        == 0
    )
    changes_df = merge_delivery(spark, StudyInputs(east, labels), store)
    assert {row.sample_col[8:]: row.outcome for row in changes_df.collect()} == {
        "AAAA-01A": "kept",
        "BBBB-01A": "removed",
        "BBBB-01B": "added",
        "CCCC-01A": "added",
    }
    fresh = MatrixCache.at(spark).load(StudyInputs(tsv_glob, labels))
    assert collect_dataset(MatrixStore(spark, store).read()) == collect_dataset(fresh)

    (tmp_path / "west/values.tsv").write_text("id\tOMXA-01-DDDD-01A\nG1\t9\n")
    with pytest.raises(
        InputError, match="west/values.tsv is already stored with another header"
    ):
        merge_delivery(spark, StudyInputs(west, labels), store)
