"""Batch and streaming readers for the Parquet tables in a data directory."""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

from cohortlab.errors import InputError
from cohortlab.sources import files

# Streaming sources do not infer schemas, so streamed tables need explicit ones.
STREAM_SCHEMAS = {
    "expression_lines": "file_no bigint, line_no bigint, centre string, line_text string",
    "clinical_records": "row_no bigint, bcr_patient_barcode string, cancer_type string",
    "panel_profiles": (
        "sample_col string, cancer_type string, assayed_at timestamp_ntz, expr_values array<float>"
    ),
    "model_predictions": (
        "run_id bigint, model_name string, sample_col string, y_true int, y_pred int,"
        " scored_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a streaming file source."""
    if f"{name}.parquet" not in files.list_names(spark, data_dir):
        raise InputError(f"There is no input at {table_path(data_dir, name)}.")
    # File streams require a directory or a glob; the glob "{name}" matches only that name.
    pattern = table_path(re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", data_dir), f"{{{name}}}")
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
