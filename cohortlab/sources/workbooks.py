"""Read clinical Office Open XML workbooks: unzip them on executors and parse the XML in Spark."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.runtime.joins import attach
from cohortlab.runtime.session import task_slots
from cohortlab.runtime.workspace import checkpoint

ROWS_PER_BATCH = 10_000
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "sheet_no": pa.int64(),
        "tag": pa.string(),
        "record_no": pa.int64(),
        "xml": pa.string(),
    }
)
_RECORD_SCHEMA = "sheet_no bigint, tag string, record_no bigint, xml string"
_STRING_SCHEMA = "struct<t: string, r: array<struct<t: string>>>"
_ROW_SCHEMA = (
    f"c array<struct<_r: string, _t: string, v: string, is: {_STRING_SCHEMA}>>"
)
_XML_OPTIONS = {"ignoreSurroundingSpaces": "false"}


def read_workbooks(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the first sheet of each ``.xlsx`` file as ``sheet_no, sheet_row, cells``.

    Sheets are numbered from 1 in path order, and row 0 is the first non-empty row.
    """
    workbooks = spark.read.format("binaryFile").load(pattern)
    sheet_numbers = workbooks.select(
        "path", F.row_number().over(Window.orderBy("path")).alias("number")
    )
    numbered = attach(workbooks, sheet_numbers, ["path"], salt_by=["path"]).select(
        "number", "content"
    )
    unzipped = numbered.mapInArrow(_extract_xml_records, _RECORD_SCHEMA)
    records = checkpoint(
        unzipped.repartition(task_slots(spark), "sheet_no", "record_no")
    )
    return _assemble_sheet_rows(_parse_cells(records))


def _parse_cells(records: DataFrame) -> DataFrame:
    """Parse row XML into the ``cell_no``, ``address`` and ``value`` of each stored cell."""
    shared_strings = records.where("tag = 'si'").select(
        "sheet_no",
        F.col("record_no").alias("string_no"),
        _extract_text(F.from_xml("xml", _STRING_SCHEMA, _XML_OPTIONS)).alias("shared"),
    )
    cell = F.posexplode(F.from_xml("xml", _ROW_SCHEMA, _XML_OPTIONS)["c"]).alias(
        "cell_no", "cell"
    )
    string_index = F.when(
        F.expr("cell._t = 's' AND cell.v != ''"), F.col("cell.v").cast("bigint")
    )
    cells = records.where("tag = 'row'").select("sheet_no", "record_no", cell)
    cells = cells.withColumn("string_no", string_index)
    shared_value = F.coalesce(
        "shared", F.raise_error("A workbook cell names a missing shared string.")
    )
    inline_value = F.when(F.col("cell.is").isNull(), F.col("cell.v")).otherwise(
        _extract_text(F.col("cell.is"))
    )
    value = F.nullif(
        F.when(F.col("string_no").isNull(), inline_value).otherwise(shared_value),
        F.lit(""),
    )
    joined = attach(
        cells,
        shared_strings,
        ["sheet_no", "string_no"],
        salt_by=["record_no"],
        how="left",
    )
    return joined.select(
        "sheet_no",
        "record_no",
        "cell_no",
        F.col("cell._r").alias("address"),
        value.alias("value"),
    )


def _assemble_sheet_rows(cells: DataFrame) -> DataFrame:
    """Group cells into numbered, non-empty rows, padding skipped columns with nulls."""
    row_window = Window.partitionBy("sheet_no", "record_no").orderBy("cell_no")
    skipped = _column_index(F.col("address")) - F.col("cell_no")
    skipped_before = F.max(skipped).over(
        row_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    padding = F.array_repeat(
        F.lit(None).cast("string"), skipped - F.greatest(skipped_before, F.lit(0))
    )
    sorted_cells = F.sort_array(F.collect_list(F.struct("cell_no", "padded")))
    row_index = (
        F.row_number().over(Window.partitionBy("sheet_no").orderBy("record_no")) - 1
    )
    return (
        cells.withColumn("padded", F.concat(padding, F.array("value")))
        .groupBy("sheet_no", "record_no")
        .agg(
            F.flatten(sorted_cells["padded"]).alias("cells"),
            F.count("value").alias("n_values"),
        )
        .where("n_values > 0")
        .select("sheet_no", row_index.cast("bigint").alias("sheet_row"), "cells")
    )


def _extract_xml_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the XML of each workbook's shared strings and first-sheet rows, numbered per tag."""
    for workbook in (row for batch in batches for row in batch.to_pylist()):
        with zipfile.ZipFile(io.BytesIO(workbook["content"])) as archive:
            for tag, part in {
                "si": "xl/sharedStrings.xml",
                "row": _find_first_sheet_path(archive),
            }.items():
                records = (
                    {
                        "sheet_no": workbook["number"],
                        "tag": tag,
                        "record_no": record_no,
                        "xml": xml,
                    }
                    for record_no, xml in enumerate(
                        map(_strip_namespaces, _iter_elements(archive, part, tag))
                    )
                )
                for chunk in batched(records, ROWS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(chunk, _RECORD_ARROW_SCHEMA)


def _find_first_sheet_path(archive: zipfile.ZipFile) -> str:
    sheet = next(_iter_elements(archive, "xl/workbook.xml", "sheet"))
    rel_id = next(value for name, value in sheet.attrib.items() if name.endswith("}id"))
    relationships = _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    )
    target = next(rel.get("Target") for rel in relationships if rel.get("Id") == rel_id)
    return posixpath.join("/xl", target).lstrip("/")


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream elements with the given tag to avoid loading a large sheet fully into memory."""
    if part not in archive.namelist():
        return
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _strip_namespaces(record: ElementTree.Element) -> str:
    """Serialize the element without namespaces, since prefixes vary between XLSX writers."""
    for element in record.iter():
        element.tag = element.tag.rpartition("}")[2]
        element.attrib = {
            name: value for name, value in element.items() if "}" not in name
        }
    return (
        ElementTree.tostring(record, encoding="unicode").strip().replace("\r", "&#13;")
    )


def _extract_text(string_item: Column) -> Column:
    return F.concat_ws("", string_item["t"], string_item["r"]["t"])


def _column_index(address: Column) -> Column:
    letters = F.regexp_extract_all(F.coalesce(address, F.lit("")), F.lit("[A-Z]"), 0)
    return (
        F.aggregate(
            letters, F.lit(0), lambda acc, c: acc * 26 + F.ascii(c) - ord("A") + 1
        )
        - 1
    )
