"""Validation of raw expression files and sample column requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.identifiers import is_named_gene
from cohortlab.functions.readings import count_malformed_fields
from cohortlab.functions.text import TAB, count_tabs
from cohortlab.operators.catalogs import data_lines, find_matrix_files
from cohortlab.runtime.joins import attach
from cohortlab.runtime.session import repartition_small_scan


def file_status(lines: DataFrame) -> DataFrame:
    """Return each file's ``status``: ``ok``, ``no_header`` or ``not_a_matrix``."""
    headers = lines.where("line_no = 0").select(
        "file_no", count_tabs("line_text").alias("width")
    )
    return (
        lines.select("file_no")
        .distinct()
        .join(headers, "file_no", "left")
        .selectExpr(
            "file_no",
            """CASE WHEN width IS NULL THEN 'no_header'
                    WHEN width = 0 THEN 'not_a_matrix' ELSE 'ok' END AS status""",
            "bigint(nullifzero(width)) AS n_columns",
        )
    )


def rejected_files(status: DataFrame) -> DataFrame:
    """Return ``file_no, reason`` for invalid files, which all jobs skip."""
    return status.where("status <> 'ok'").selectExpr("file_no", "status AS reason")


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Find data lines in valid files with an unnamed gene, wrong field count or malformed cells."""
    rows = data_lines(repartition_small_scan(lines, "file_no", "line_no"))
    rows = attach(rows, find_matrix_files(lines), ["file_no"], salt_by=["line_no"])
    truncated_line = F.call_function(
        "substring_index", F.col("line_text"), F.lit(TAB), F.col("n_columns") + 1
    )
    is_named = is_named_gene(F.col("gene"))
    checks = F.struct(
        is_named.alias("named"),
        (count_tabs("line_text") - F.col("n_columns")).alias("surplus_fields"),
        F.when(is_named, count_malformed_fields(truncated_line))
        .otherwise(0)
        .alias("n_bad_cells"),
    )
    # The inline generator blocks predicate pushdown, which would evaluate the checks repeatedly.
    return (
        rows.select("file_no", "line_no", F.inline(F.array(checks)))
        .selectExpr(
            "file_no",
            "line_no",
            """CASE WHEN NOT named THEN 'unnamed_gene'
                    WHEN surplus_fields < 0 THEN 'short_line'
                    WHEN surplus_fields > 0 THEN 'long_line'
                    WHEN n_bad_cells > 0 THEN 'bad_cells' END AS reason""",
            "n_bad_cells",
        )
        .where("reason IS NOT NULL")
    )


def file_summary(lines: DataFrame, errors: DataFrame) -> DataFrame:
    """Return one row per file with its status and, for valid files, its error counts."""
    file_stats = lines.groupBy("file_no").agg(
        F.min_by("centre", "line_no").alias("centre"),
        F.expr("count_if(line_no > 0) AS n_lines"),
    )
    aggs = {
        "n_unnamed": "count_if(reason = 'unnamed_gene')",
        "n_short": "count_if(reason = 'short_line')",
        "n_long": "count_if(reason = 'long_line')",
        "n_bad_cells": "sum(n_bad_cells)",
    }
    counts = errors.groupBy("file_no").agg(
        *(F.expr(sql).alias(n) for n, sql in aggs.items())
    )
    return (
        file_stats.join(file_status(lines), "file_no")
        .join(counts, "file_no", "left")
        .selectExpr(
            *("file_no", "centre", "status", "n_lines", "n_columns"),
            *(
                f"CASE WHEN status = 'ok' THEN zeroifnull({name}) END AS {name}"
                for name in aggs
            ),
        )
    )


def resolve_requests(requests: DataFrame, columns: DataFrame) -> DataFrame:
    """Join each distinct requested name to its first header column, with nulls if unmatched."""
    first_columns = (
        columns.groupBy("sample_col")
        .agg(F.min(F.struct("file_no", "column_no")).alias("first"))
        .select("sample_col", "first.*")
    )
    names = requests.select("request_id", "sample_col").distinct()
    return attach(
        names, first_columns, ["sample_col"], salt_by=["request_id"], how="left"
    )


def check_requests(resolved: DataFrame) -> DataFrame:
    """Count each request's total and unmatched names, accepting it only if all names match."""
    unmatched_name = F.when(F.col("file_no").isNull(), F.col("sample_col"))
    return resolved.groupBy("request_id").agg(
        F.count("sample_col").alias("n_requested"),
        F.count(unmatched_name).alias("n_absent"),
        F.min(unmatched_name).alias("first_absent"),
        (F.count(unmatched_name) == 0).alias("accepted"),
    )
