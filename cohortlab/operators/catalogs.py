"""Catalogs of the sample columns and genes in the expression files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.errors import InputError
from cohortlab.functions import identifiers
from cohortlab.functions.text import TAB, count_tabs, trim_white_space, unquote
from cohortlab.runtime.bounded import MAX_GENES, collect_bounded
from cohortlab.runtime.joins import attach
from cohortlab.runtime.workspace import checkpoint, checkpoint_with_metrics

COLUMN_KEY = ["file_no", "column_no"]
BYTES_PER_FILE = 32

# Genes are numbered within buckets of this many lines, to avoid numbering them all in one task.
LINES_PER_STRETCH = 1 << 20


def move_gene_column_first(lines: DataFrame, name: str) -> DataFrame:
    """Move the first column called ``name`` to the front of each file, where all jobs expect it."""
    names = F.transform(
        F.split("line_text", TAB), lambda field: trim_white_space(unquote(field))
    )
    position = F.array_position(names, name).cast("int")
    file_col = "file_path" if "file_path" in lines.columns else "file_no"
    positions, metrics = checkpoint_with_metrics(
        lines.where("line_no = 0").select(
            "file_no", position.alias("place"), F.expr(f"{file_col} file")
        ),
        n_files=F.count("*"),
        n_lacking=F.expr("count_if(place = 0)"),
        example=F.expr("min(if(place = 0, file, NULL))"),
    )
    if metrics["n_lacking"]:
        raise InputError(
            f"{metrics['n_lacking']} of {metrics['n_files']} expression files have no gene column"
            f" {name!r}, such as file {metrics['example']}."
        )
    reorder_expr = f"""concat_ws('{TAB}', ifnull(get(fields, place - 1), ''),
                          slice(fields, 1, place - 1), slice(fields, place + 1, size(fields)))"""
    positions = positions.drop("file")
    n_bytes = BYTES_PER_FILE * metrics["n_files"]
    return (
        attach(
            lines,
            positions,
            ["file_no"],
            salt_by=["line_no"],
            how="left",
            lookup_bytes=n_bytes,
        )
        .withColumn("fields", F.when(F.col("place") > 1, F.split("line_text", TAB)))
        .withColumn("line_text", F.expr(f"if(place > 1, {reorder_expr}, line_text)"))
        .select(lines.columns)
    )


def header_columns(lines: DataFrame) -> DataFrame:
    """Return one row per sample column in each header, with its barcode parsed."""
    return (
        lines.where("line_no = 0")
        .select(
            "file_no",
            F.posexplode(F.split("line_text", TAB)).alias("column_no", "field"),
        )
        .where("column_no > 0")
        .select("file_no", "column_no", unquote("field").alias("sample_col"))
        .withColumns(
            {
                "patient_barcode": identifiers.patient_barcode("sample_col"),
                "sample_barcode": identifiers.sample_barcode("sample_col"),
                "sample_type_code": identifiers.sample_type_code("sample_col"),
            }
        )
    )


def find_matrix_files(lines: DataFrame) -> DataFrame:
    """Return ``file_no, n_columns`` for files whose header has at least one sample column."""
    headers = lines.where("line_no = 0")
    return headers.select("file_no", count_tabs("line_text").alias("n_columns")).where(
        "n_columns > 0"
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-header lines, with the ``gene`` symbol extracted from the first field."""
    gene = identifiers.extract_gene_symbol(F.substring_index("line_text", TAB, 1))
    return lines.where("line_no > 0").withColumn("gene", gene)


def named_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that have a named gene."""
    return data_lines(lines).where(identifiers.is_named_gene(F.col("gene")))


def summarise_gene_occurrences(lines: DataFrame) -> DataFrame:
    """Return each gene's ``first`` file and line, ``n_lines`` and ``n_files`` in matrix files."""
    per_file = (
        data_lines(lines)
        .groupBy("file_no", "gene")
        .agg(F.min("line_no").alias("line_no"), F.count("*").alias("n_lines"))
    )
    return (
        per_file.join(find_matrix_files(lines), "file_no", "left_semi")
        .where(identifiers.is_named_gene(F.col("gene")))
        .groupBy("gene")
        .agg(
            F.min(F.struct("file_no", "line_no")).alias("first"),
            F.sum("n_lines").alias("n_lines"),
            F.count("*").alias("n_files"),
        )
    )


def build_gene_catalog(lines: DataFrame) -> DataFrame:
    """Return all genes with a 1-based ``gene_order``, assigned by first occurrence."""
    bucket_key = ["file_no", "stretch"]
    genes = checkpoint(
        summarise_gene_occurrences(lines).selectExpr(
            "*", "first.file_no", f"first.line_no div {LINES_PER_STRETCH} AS stretch"
        )
    )
    # This unpartitioned window is small: one row per bucket that introduces new genes, and few do.
    offset = F.sum("count").over(Window.orderBy(bucket_key)) - F.col("count")
    offsets = (
        genes.groupBy(bucket_key).count().select(*bucket_key, offset.alias("n_before"))
    )
    rank = F.row_number().over(Window.partitionBy(bucket_key).orderBy("first"))
    return genes.join(offsets, bucket_key).select(
        "gene",
        (F.col("n_before") + rank).cast("int").alias("gene_order"),
        "n_lines",
        "n_files",
    )


def find_first_gene_positions(lines: DataFrame) -> dict[str, tuple[int, int]]:
    """Map each gene to its first file and line, sorted by position to give the matrix gene axis."""
    first_occurrences = summarise_gene_occurrences(lines).select("first.*", "gene")
    rows = sorted(collect_bounded(first_occurrences, MAX_GENES, "genes"))
    return {gene: (file_no, line_no) for file_no, line_no, gene in rows}
