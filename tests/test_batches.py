"""Test that wide rows are sent to Python workers in small batches regardless of partition size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.functions.arrays import map_vectors
from cohortlab.operators.assembly import assemble_unlabelled
from cohortlab.operators.gene_statistics import describe_genes
from cohortlab.operators.preparation import ModelData
from cohortlab.runtime.session import BATCH_BYTES_OPTION, use_small_batches
from tests.helpers import make_gaussian_blobs, make_expression_matrix


@pytest.fixture
def session(spark):
    return spark.newSession()


def largest_batch_bytes(session):
    df = session.range(0, 1000, 1, 1).selectExpr(
        "array_repeat(double(id), 1000) AS features"
    )
    sizes = map_vectors(
        "features", lambda batch: np.full((len(batch), 1), float(batch.nbytes))
    )
    return df.select(sizes[0].alias("size")).agg(F.max("size")).first()[0]


def test_feature_preparation_uses_small_batches(session):
    data = ModelData.prepare(
        make_expression_matrix(session, *make_gaussian_blobs([10, 10], 3, separation=1))
    )
    assert data.rows.count() == 20 and largest_batch_bytes(session) < 2e6


def test_user_configured_batch_size_is_preserved(session):
    session.conf.set(BATCH_BYTES_OPTION, "32m")
    use_small_batches(session)
    assert largest_batch_bytes(session) == 8e6


def test_medians_are_exact_with_small_batches(session):
    values, labels = make_gaussian_blobs([3000], 200, separation=1)
    matrix = make_expression_matrix(session, values, labels)
    gene_stats = describe_genes(
        matrix.with_profiles(matrix.profiles.coalesce(1)), 3000
    ).toPandas()
    expected = np.median(values.astype(np.float32).astype(float), axis=0)
    np.testing.assert_array_equal(
        gene_stats.sort_values("gene_pos")["median"], expected
    )
    assert largest_batch_bytes(session) < 2e6


def test_single_column_of_wide_file_is_parsed_in_small_batches(session):
    lines_df = session.range(1, 41).selectExpr(
        "1L AS file_no",
        "id AS line_no",
        "'A|1' || repeat('\\t' || id, 50000) AS line_text",
    )
    column_df = session.sql(
        "SELECT 1L AS file_no, 49999 AS column_no, 'S' AS sample_col"
    )
    assert assemble_unlabelled(
        lines_df, column_df, ["A"]
    ).profiles.first().expr_values == [20.5]
    assert largest_batch_bytes(session) < 2e6
