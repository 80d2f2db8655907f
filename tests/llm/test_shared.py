"""Tests for utilities shared by corpus operators: top-k rows, sampling and scratch tables."""

from pyspark.sql import functions as F

from cohortlab.llm.heads import approx_top_rows, sample_rows
from cohortlab.llm.staging import scratch_tables, stage
from cohortlab.runtime.workspace import application_folder
from cohortlab.sources.files import list_names


def test_approx_top_rows_fills_limit_from_tied_rows(spark):
    df = spark.range(50_000).withColumn("n", F.expr("if(id < 5, 1000 - id, 1)"))
    top_ids = [row.id for row in approx_top_rows(df, F.col("n"), "id", 40).collect()]
    assert top_ids[:5] == [0, 1, 2, 3, 4] and len(set(top_ids)) == 40


def test_sample_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        sample_rows(spark.range(0, 900, 1, n), "id", 7, 1).collect() for n in (1, 5)
    )
    assert single_partition == multi_partition and len(single_partition) == 7
    assert sample_rows(spark.range(3), "id", 7, 1).count() == 3


def test_scratch_tables_are_deleted_and_staged_tables_persist(spark):
    with scratch_tables(spark) as write_scratch:
        staged_df = stage(write_scratch(spark.range(3), "passing"), "lasting")
    table_prefixes = {
        name.split("-")[0] for name in list_names(spark, application_folder(spark))
    }
    assert (
        staged_df.count() == 3
        and "lasting" in table_prefixes
        and "passing" not in table_prefixes
    )
