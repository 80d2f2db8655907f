"""Test that large gzip files are parsed in parallel even though gzip is not splittable."""

import gzip

from pyspark.sql import functions as F

from cohortlab.sources import delimited


def test_large_gzip_file_is_repartitioned_and_preserves_line_numbers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delimited, "LONG_GZIP_BYTES", 200)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    line_counts = {"a.tsv.gz": 3, "b.tsv.gz": 400, "c.tsv": 400, "d.tsv.gz": 300}
    expected = []
    for file_no, (name, n_lines) in enumerate(line_counts.items(), start=1):
        lines = [f"G{line_no}\t{file_no * line_no}" for line_no in range(n_lines)]
        content = "\n".join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )
        expected += [(file_no, *line) for line in enumerate(lines)]

    lines_df = delimited.read_expression_files(session, str(tmp_path))
    assert (
        sorted(lines_df.select("file_no", "line_no", "line_text").collect()) == expected
    )
    partition_sizes_df = (
        lines_df.where("file_no = 2").groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 100
