"""Readers for raw expression and clinical files in delimited text, plain or gzip-compressed.

Several rules depend on line order, so each line is assigned a file number and a line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.runtime.joins import attach
from cohortlab.runtime.session import task_slots
from cohortlab.runtime.workspace import checkpoint, checkpoint_and_clean_shuffle

SPLIT_KEYS = ["file_path", "file_block_start"]
MIN_PARTITIONS_OPTION = "spark.sql.files.minPartitionNum"
LONG_GZIP_BYTES = 8 << 20


def read_expression_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read gene-by-sample files as ``file_no, line_no, centre, line_text, file_path``.

    Files are numbered from 1 in path order, line 0 is the header, and the centre is the name of
    the parent directory. Lines are not split into fields because a file may have more columns than
    a query plan can handle. Only the headers are checkpointed, so querying them needs no rescan.
    """
    raw_df = spark.read.text(pattern, lineSep="\n", recursiveFileLookup=True)
    centre = F.url_decode(F.expr("replace(split_part(file_path, '/', -2), '+', '%2B')"))
    # The generator blocks predicate pushdown on line_no, so Spark can tell a filter excludes headers.
    lines_df = _number_rows(_repartition_large_gzip_files(raw_df)).select(
        *(
            "file_no",
            F.expr("stack(1, row_in_file) AS line_no"),
            centre.alias("centre"),
        ),
        *(F.rtrim("value", F.lit("\r")).alias("line_text"), "file_path"),
    )
    return checkpoint(lines_df.where("line_no = 0")).union(
        lines_df.where("line_no > 0")
    )


def read_clinical_files(spark: SparkSession, pattern: str, separator: str) -> DataFrame:
    """Read clinical tables with identical headers as string columns, adding a global ``row_no``.

    Quoted remarks may span lines, so each file is read by a single task. ``row_no`` is derived
    from the row order and replaces any existing ``row_no`` column in the input.
    """
    options = {"header": True, "escape": '"', "multiLine": True, "enforceSchema": False}
    raw_df = spark.read.csv(pattern, sep=separator, **options)
    aliases = {
        f"column_{position}": name for position, name in enumerate(raw_df.columns)
    }
    data_columns = (
        F.col(alias).alias(name)
        for alias, name in aliases.items()
        if name.lower() != "row_no"
    )
    numbered_df = _number_rows(_with_split_positions(raw_df.toDF(*aliases)))
    return numbered_df.select(*data_columns, F.col("row_in_all").alias("row_no"))


def _repartition_large_gzip_files(df: DataFrame) -> DataFrame:
    """Add split positions, then repartition and checkpoint the rows from large gzip files.

    Gzip is not splittable, so one task would otherwise decompress and parse the whole file on
    every pass.
    """
    file_name = F.col("_metadata.file_name")
    file_size = F.col("_metadata.file_size")
    is_large_gzip = file_name.endswith(".gz") & (file_size > LONG_GZIP_BYTES)
    if df.where(is_large_gzip).isEmpty():
        return _with_split_positions(df)
    repartitioned_df = _with_split_positions(df.where(is_large_gzip)).repartition(
        "scan_id"
    )
    return _with_split_positions(df.where(~is_large_gzip)).union(
        checkpoint_and_clean_shuffle(repartitioned_df)
    )


def _with_split_positions(df: DataFrame) -> DataFrame:
    """Add each row's input split keys and a ``scan_id`` that increments within the split."""
    split_columns = (f"_metadata.{name}" for name in SPLIT_KEYS)
    return df.select(
        "*", *split_columns, F.monotonically_increasing_id().alias("scan_id")
    )


def _number_rows(rows: DataFrame) -> DataFrame:
    """Number rows from in-split offsets and per-split row counts, without sorting or copying them.

    The windows process one row per split, a list Spark already holds to plan the scan. Later scans
    must use the same split boundaries. By default these depend on the core count, which changes
    when an executor is lost, so the session's minimum partition count is pinned to its current
    value. A scan with different splits raises an error.
    """
    spark = rows.sparkSession
    spark.conf.set(
        MIN_PARTITIONS_OPTION,
        spark.conf.get(MIN_PARTITIONS_OPTION, None) or task_slots(spark),
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    splits_df = (
        rows.groupBy(SPLIT_KEYS)
        .agg(F.min("scan_id").alias("first_id"), F.count("*").alias("n_rows"))
        .select(
            "*",
            F.dense_rank()
            .over(Window.orderBy("file_path"))
            .cast("bigint")
            .alias("file_no"),
            (F.sum("n_rows").over(file_window) - F.col("n_rows")).alias(
                "before_in_file"
            ),
            (F.sum("n_rows").over(Window.orderBy(*SPLIT_KEYS)) - F.col("n_rows")).alias(
                "before_in_all"
            ),
        )
    )
    row_offset = F.col("scan_id") - F.col("first_id")
    split_mismatch_error = F.raise_error(
        "The input files, or the settings that split them, have changed."
    )
    row_offset = F.when(
        row_offset.between(0, F.col("n_rows") - 1), row_offset
    ).otherwise(split_mismatch_error)
    return attach(
        rows, splits_df, SPLIT_KEYS, salt_by=["scan_id"], how="left"
    ).withColumns(
        {
            f"row_in_{scope}": row_offset + F.col(f"before_in_{scope}")
            for scope in ("file", "all")
        }
    )
