"""Streaming ingestion of cleaned readings from expression file lines that arrive in any order."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.numbers import finite_or_null
from cohortlab.functions.readings import parse_line_values
from cohortlab.functions.text import TAB, unquote
from cohortlab.operators import catalogs
from cohortlab.operators.catalogs import COLUMN_KEY
from cohortlab.runtime.joins import attach
from cohortlab.runtime.session import repartition_small_scan
from cohortlab.runtime.workspace import write_and_count
from cohortlab.sources.versions import Version
from cohortlab.streaming.base import StreamJob

LINE_SCHEMA = "file_no bigint, line_no bigint, line_text string"
READING_SCHEMA = "file_no bigint, line_no bigint, column_no int, sample_col string, gene string, reading float"


class IngestStream(StreamJob):
    """Parse expression lines, writing ``headers``, ``readings`` and ``waiting`` tables per batch.

    Lines are buffered in ``waiting`` until their file's header arrives. Each header arrives exactly
    once, and its batch flushes that file's buffered lines, so every line is parsed exactly once.
    That batch also rewrites the remaining buffer, so flushed lines are never read again. Each
    manifest lists the tables still in use, so a batch only needs the previous manifest.
    """

    def transform(self, source: DataFrame) -> DataFrame:
        return source.select("file_no", "line_no", "line_text")

    def store(self, rows: DataFrame, version: Version) -> None:
        latest = self.batches.latest()
        version.facts.update(latest.facts if latest else {"headers": [], "waiting": []})
        new_headers = rows.where("line_no = 0")
        data_lines = rows.where("line_no > 0")
        lines = repartition_small_scan(rows, "file_no", "line_no")
        if _append(version, "headers", new_headers) and version.facts["waiting"]:
            buffered_lines = self._lines("waiting", version)
            lines = lines.unionByName(
                _join_header_files(buffered_lines, new_headers, "left_semi")
            )
            data_lines, version.facts["waiting"] = (
                data_lines.unionByName(buffered_lines),
                [],
            )
        headers = self._lines("headers", version)
        _append(
            version, "waiting", _join_header_files(data_lines, headers, "left_anti")
        )
        batch_headers = headers.join(
            rows.select("file_no").distinct(), "file_no", "left_semi"
        )
        _parse(lines, batch_headers).write.parquet(version.path("readings"))

    def readings(self) -> DataFrame:
        """Return the readings from all committed batches."""
        return self.stored("readings", READING_SCHEMA)

    def result(self) -> DataFrame:
        """Return the reading count, gene count and sum of finite readings per header column."""
        batches = self.batches.all()
        readings = self.stored("readings", READING_SCHEMA, batches)
        totals = readings.groupBy(COLUMN_KEY).agg(
            F.count("*").alias("n_readings"),
            F.sum(finite_or_null(F.col("reading"))).alias("finite_sum"),
        )
        return (
            catalogs.header_columns(
                self._lines("headers", batches[-1] if batches else None)
            )
            .join(totals, COLUMN_KEY, "left")
            .join(_count_distinct_genes(readings), COLUMN_KEY, "left")
            .select(*COLUMN_KEY, "sample_col", "n_readings", "n_genes", "finite_sum")
            .fillna(0)
        )

    def _lines(self, table: str, as_of: Version | None) -> DataFrame:
        folders = as_of.facts[table] if as_of else []
        paths = [posixpath.join(self.batches.root, folder, table) for folder in folders]
        return self.spark.read.schema(LINE_SCHEMA).parquet(*paths)


def _append(version: Version, table: str, rows: DataFrame) -> int:
    """Write a batch table, add it to the manifest if non-empty, and return its row count."""
    if n_rows := write_and_count(
        lambda df: df.write.parquet(version.path(table)), rows
    ):
        version.facts[table] = [
            *version.facts[table],
            posixpath.basename(version.folder),
        ]
    return n_rows


def _join_header_files(lines: DataFrame, headers: DataFrame, how: str) -> DataFrame:
    return attach(
        lines, headers.select("file_no"), ["file_no"], salt_by=["line_no"], how=how
    )


def _parse(lines: DataFrame, headers: DataFrame) -> DataFrame:
    names = F.transform(F.split("line_text", TAB), lambda field: unquote(field)).alias(
        "names"
    )
    names_by_file = headers.select("file_no", names)
    reading = F.posexplode(parse_line_values("line_text")).alias("column_no", "reading")
    return (
        attach(
            catalogs.named_lines(lines), names_by_file, ["file_no"], salt_by=["line_no"]
        )
        .select("file_no", "line_no", "gene", "names", reading)
        .where("column_no > 0 AND column_no < size(names) AND reading IS NOT NULL")
        .selectExpr("* EXCEPT (names)", "names[column_no] AS sample_col")
    )


def _count_distinct_genes(readings: DataFrame) -> DataFrame:
    """Count the distinct genes in each column.

    A plain distinct count would shuffle every reading. Instead, the columns in which a gene occurs
    are encoded as 64-bit bitmasks, and only the bitmasks are shuffled.
    """
    return (
        readings.groupBy(
            "file_no", "gene", F.expr("column_no - column_no % 64 AS first_column")
        )
        .agg(F.expr("bit_or(shiftleft(1L, column_no % 64)) AS word"))
        .selectExpr(
            "file_no", "first_column", "word", "explode(sequence(0, 63)) AS bit"
        )
        .where("getbit(word, bit) = 1")
        .groupBy("file_no", F.expr("first_column + bit AS column_no"))
        .agg(F.count("*").alias("n_genes"))
    )
