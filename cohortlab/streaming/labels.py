"""Streaming upserts of patient labels from clinical register rows that arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import clinical
from cohortlab.settings import PROJECT_PREFIX
from cohortlab.sources.versions import Version
from cohortlab.streaming.base import UpsertJob


class LabelStream(UpsertJob):
    """Keep each patient's register row with the lowest ``row_no``, regardless of arrival order.

    All state lives in the output table, so executors hold no per-patient state.
    """

    output_mode = "append"
    keys = ("patient_barcode",)
    schema = (
        "patient_barcode string, cancer_type string, row_no bigint, n_records bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, project_prefix: str = PROJECT_PREFIX
    ):
        super().__init__(spark, folder)
        self.project_prefix = project_prefix

    def transform(self, source: DataFrame) -> DataFrame:
        records = clinical.normalise_register(source, self.project_prefix)
        return records.selectExpr("*", "1L AS n_records")

    def store(self, rows: DataFrame, version: Version) -> None:
        super().store(self.merge(rows), version)

    def merge(self, rows: DataFrame) -> DataFrame:
        return clinical.select_earliest_rows(
            rows, self.keys, "row_no", F.expr("sum(n_records) n_records")
        )
