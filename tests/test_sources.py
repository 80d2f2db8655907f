"""Test input formats, reports and the demo dataset. All barcodes and records are synthetic."""

import gzip
import zipfile

import numpy as np
import pytest
from pyspark.errors import PySparkException

from cohortlab.errors import InputError, SettingsError
from cohortlab.runtime.bounded import local_table
from cohortlab.sources.delimited import read_expression_files
from cohortlab.sources.demo import demo_dataset
from cohortlab.sources.inputs import StudyInputs
from cohortlab.sources.matrix_cache import MatrixCache
from cohortlab.sources.reports import Reports
from cohortlab.sources.versions import VersionedFolder
from cohortlab.sources.workbooks import read_workbooks


def read_labels(spark, path):
    labels_df = StudyInputs("unused", str(path)).labels(spark, "OMXA-")
    return dict(labels_df.select("patient_barcode", "cancer_type").collect())


def write_workbook(path, rows_xml):
    """Write only the XLSX parts that the reader uses. The first sheet is not ``sheet1``."""
    parts = {
        "xl/workbook.xml": '<workbook xmlns="main" xmlns:r="rel"><sheet r:id="b"/></workbook>',
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="package"><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="b" Target="worksheets/sheet2.xml"/></Relationships>'
        ),
        "xl/sharedStrings.xml": (
            '<sst xmlns="main"><si><t>patient</t></si>'
            "<si><r><t>ty</t></r><r><t>pe</t></r></si></sst>"
        ),
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="main">{rows_xml}</worksheet>',
    }
    with zipfile.ZipFile(path, "w") as archive:
        for name, content in parts.items():
            archive.writestr(name, content)


def test_line_numbers_are_preserved_across_input_splits_and_gzip(
    spark, tmp_path, capsys
):
    plain_lines = ["gene\tA", "", *(f"G{n}\t{n}" for n in range(400))]
    gzip_lines = ["gene\tB", "G1\t5"]
    input_dir = tmp_path / "north lab"
    input_dir.mkdir()
    (input_dir / "a.tsv").write_text("\r\n".join(plain_lines))
    (input_dir / "b.tsv.gz").write_bytes(gzip.compress("\n".join(gzip_lines).encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    # Otherwise, with many cores, splits are below both maxPartitionBytes values and never change.
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    expected = [
        (file_no, line_no, "north lab", text)
        for file_no, lines in ((1, plain_lines), (2, gzip_lines))
        for line_no, text in enumerate(lines)
    ]
    lines = read_expression_files(session, str(input_dir)).drop("file_path")
    assert sorted(lines.collect()) == expected
    lines.where("line_no = 0").explain()
    assert "FileScan" not in capsys.readouterr().out

    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    with pytest.raises(PySparkException, match="have changed"):
        lines.select("line_no").collect()


def test_gene_column_is_resolved_by_name_in_each_file(spark, tmp_path):
    (tmp_path / "a.tsv").write_text('A\t"symbol"\tB\n1\tG1\t2\n3\n')
    (tmp_path / "b.tsv").write_text("symbol\tC\nG2\t4\n")
    lines = StudyInputs(str(tmp_path), "unused", gene_column="symbol").lines(spark)
    texts = [row.line_text for row in sorted(lines.collect())]
    assert texts == ['"symbol"\tA\tB', "G1\t1\t2", "\t3", "symbol\tC", "G2\t4"]
    with pytest.raises(
        InputError, match="1 of 2 .* no gene column 'C', such as file .*a.tsv"
    ):
        StudyInputs(str(tmp_path), "unused", gene_column="C").lines(spark)


def test_builds_matrix_from_text_files(spark, tmp_path):
    lines = [
        "id\tOMXA-01-AAAA-01\tOMXA-01-BBBB-01",
        "B|2\t1\tinf",
        "A\tNA\t4",
        "B.1\t2\t-inf",
    ]
    (tmp_path / "values.tsv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    (tmp_path / "labels.csv").write_text(
        "patient,type\nOMXA-01-AAAA,x\nOMXA-01-BBBB,y\n"
    )
    inputs = StudyInputs(str(tmp_path / "*.gz"), str(tmp_path / "labels.csv"))
    matrix = MatrixCache.at(spark, str(tmp_path / "cache")).load(inputs).matrix
    assert matrix.genes == ("B", "A")
    values = dict(matrix.profiles.select("cancer_type", "expr_values").collect())
    assert values == {"X": [1.5, None], "Y": [None, 4.0]}


def test_clinical_records_are_deduplicated_by_file_order_not_row_no_column(
    spark, tmp_path
):
    rows = [
        "row_no,remark,patient,type",
        '9,"two\nlines",OMXA-01-AAAA,x',
        "1,,OMXA-01-AAAA,y",
    ]
    (tmp_path / "labels.csv.gz").write_bytes(gzip.compress("\r\n".join(rows).encode()))
    assert read_labels(spark, tmp_path / "labels.csv.gz") == {"OMXA-01-AAAA": "X"}


def test_reads_clinical_file_with_nonstandard_column_names(spark, tmp_path):
    rows = [
        "os.time\tcase no.\t cohort ",
        "1\tOMXA-01-AAAA\tomxa-x",
        "2\tomxa_01_aaaa\ty",
        "3\t\tz",
    ]
    (tmp_path / "labels.tsv").write_text("\n".join(rows))
    assert read_labels(spark, tmp_path / "labels.tsv") == {"OMXA-01-AAAA": "X"}


@pytest.mark.parametrize(
    ("header", "lacks"), [("name,type", "patient"), ("patient,kind", "cancer type")]
)
def test_rejects_clinical_file_missing_required_column(spark, tmp_path, header, lacks):
    (tmp_path / "labels.csv").write_text(f"{header}\nsomeone,OMXA-VELM\n")
    with pytest.raises(InputError, match=f"no {lacks} column"):
        read_labels(spark, tmp_path / "labels.csv")


def test_parses_workbooks(spark, tmp_path):
    write_workbook(
        tmp_path / "site.xlsx",
        '<row/><row><c r="A2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c></row>'
        '<row><c t="inlineStr"><is><t>omxa-01-aaaa</t></is></c><c><v>61</v></c>'
        '<c t="str"><v>velm</v></c></row>',
    )
    assert sorted(read_workbooks(spark, str(tmp_path)).collect()) == [
        (1, 0, ["patient", None, "type"]),
        (1, 1, ["omxa-01-aaaa", "61", "velm"]),
    ]
    assert read_labels(spark, tmp_path / "site.xlsx") == {"OMXA-01-AAAA": "VELM"}
    write_workbook(tmp_path / "untyped.xlsx", '<row><c t="s"><v>0</v></c></row>')
    with pytest.raises(InputError, match="sheet 2 has no type column"):
        read_labels(spark, tmp_path / "*.xlsx")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_parses_all_cell_types_with_from_xml(
    spark, tmp_path, capsys, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("cohortlab.runtime.joins.BROADCAST_BYTES", broadcast_bytes)
    write_workbook(
        tmp_path / "site.xlsx",
        '<row><c r="A1"/><c t="s"><v/></c></row>'
        '<row>\n <c r="B2" t="s">\n <v>1</v>\n </c>\n <c><f t="shared">A1</f><v>007</v></c>'
        '<c r="AB2"><v>1E3</v></c><c r="AC2"/></row>'
        '<row><c><is><r><rPr><b/></rPr><t xml:space="preserve"> a &amp;</t></r><r><t> </t></r>'
        "<r><t>b&#13;\né </t></r><rPh><t>hint</t></rPh></is></c><c><v>null</v></c></row>",
    )
    df = read_workbooks(spark, str(tmp_path))
    assert sorted(df.collect()) == [
        (1, 0, [None, "type", "007", *[None] * 24, "1E3", None]),
        (1, 1, [" a & b\r\né ", "null"]),
    ]
    df.explain()
    assert "from_xml" in capsys.readouterr().out


def test_report_round_trips_and_overwrites_only_its_own_files(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "back\\slash",
        "A \N{RIGHTWARDS ARROW} B",
    ]
    rows = [
        (n, text, None if n == 1 else 0.1 + 0.2 * n) for n, text in enumerate(texts)
    ]
    report_df = local_table(spark, rows, "n int, text string, x double")
    writer = Reports(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("kept")
    for _ in range(2):
        assert writer.write_counted("example", report_df) == len(rows)
    assert sorted(writer.read("example", report_df.schema).collect()) == rows
    assert (tmp_path / "notes.txt").exists()
    (tmp_path / "example" / "thesis.txt").write_text("kept")
    with pytest.raises(SettingsError, match="thesis.txt"):
        writer.write("example", report_df)


@pytest.mark.parametrize("name", ["", "..", "../other", "/absolute", "a/b"])
def test_rejects_path_traversal_in_report_name(spark, name):
    with pytest.raises(SettingsError):
        Reports(spark, "output").path(name)


def test_version_is_visible_only_after_publishing(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(KeyboardInterrupt), folder.writing():
        raise KeyboardInterrupt
    assert folder.latest() is None
    with folder.writing() as version:
        version.facts["note"] = "first"
    with pytest.raises(FileExistsError), folder.writing(version.number):
        pass
    assert folder.all() == [version]


def test_demo_upregulates_one_gene_block_per_class(spark):
    dataset = demo_dataset(spark, 3, 200, 100, class_names=["VELM"])
    assert dataset.cohort.cancer_types == ["CANCER_02", "CANCER_03", "VELM"]
    pdf = dataset.matrix.profiles.toPandas()
    assert pdf.sample_col.nunique() == dataset.cohort.n_samples == 600
    for cancer_type, gene_indices in {
        "VELM": range(50),
        "CANCER_02": range(30, 80),
        "CANCER_03": range(60, 100),
    }.items():
        values = np.stack(pdf.expr_values[pdf.cancer_type == cancer_type])
        assert np.flatnonzero(values.mean(axis=0) > 1).tolist() == list(gene_indices)
        assert values.std(axis=0).mean() == pytest.approx(1, abs=0.03)
