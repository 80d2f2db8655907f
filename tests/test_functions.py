"""Test the column functions. All barcodes and gene IDs are synthetic."""

from math import inf, nan

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cohortlab.functions import identifiers, numbers, readings
from cohortlab.functions.arrays import to_lists, to_matrix
from cohortlab.runtime.bounded import local_table

NBSP = "\N{NO-BREAK SPACE}"

# Each case is (raw field, expected value, is malformed).
FIELDS = [
    *[("12.5", 12.5, False), ("-3", -3, False), ("+.5", 0.5, False), ("5.", 5, False)],
    *[
        ("1E+2", 100, False),
        (f" 7{NBSP}", 7, False),
        ("1e60", inf, False),
        ("-INF", -inf, False),
    ],
    *[
        ("", None, False),
        (" ", None, False),
        (" nA", None, False),
        ("NaN", None, False),
    ],
    *[("+inf", inf, False), ("Infinity", inf, False), ("-INFINITY", -inf, False)],
    *[
        (field, None, True)
        for field in ("infin", "+-inf", "1,5", "1f", "0x1p3", '"3"', ".", "1 2")
    ],
]


def evaluate_expressions(spark, values, data_type, *expressions):
    df = local_table(spark, [(value,) for value in values], f"x {data_type}").select(
        *expressions
    )
    return [tuple(row) if len(row) > 1 else row[0] for row in df.collect()]


def test_parses_barcodes(spark):
    expected = {
        "OMXA-04-W11K-01A-21R": ("OMXA-04-W11K", "OMXA-04-W11K-01", "01"),
        f"\t{NBSP}omxa_04_w11k_ab ": ("OMXA-04-W11K", "OMXA-04-W11K-AB", "ab"),
        "OMXA.04.W11K.11A": ("OMXA.04.W11K", "OMXA.04.W11K.11", "11"),
        "OMXA-04-W11K-0": ("OMXA-04-W11K", "OMXA-04-W11K-0", None),
        "A-B-C-06": ("A-B-C-06", "A-B-C-06", "06"),
        "": ("", "", None),
        None: (None, None, None),
    }
    parsers = (
        identifiers.patient_barcode,
        identifiers.sample_barcode,
        identifiers.sample_type_code,
    )
    actual = evaluate_expressions(
        spark, expected, "string", *(parser("x") for parser in parsers)
    )
    assert actual == [*expected.values()]


def test_extract_gene_symbol_strips_quotes_numeric_id_and_last_version_suffix(spark):
    expected = {
        '" AB1.3|52 "': "AB1",
        "AB1.2.3": "AB1.2",
        "AB.1X|7": "AB.1X",
        "ab |1": "ab ",
        '"': '"',
    }
    assert evaluate_expressions(
        spark, expected, "string", identifiers.extract_gene_symbol("x")
    ) == [*expected.values()]


def test_normalise_cancer_type_strips_project_prefix_and_preserves_whitespace(spark):
    labels = ["site-velm", "velm ", "SITE-", "", None]
    codes = evaluate_expressions(
        spark, labels, "string", identifiers.normalise_cancer_type("x", "Site-")
    )
    assert codes == ["VELM", "VELM ", None, None, None]


def test_numeric_parsing_and_validation_are_consistent(spark):
    fields, values, malformed_flags = map(list, zip(*FIELDS))
    assert (
        evaluate_expressions(
            spark, fields, "string", readings.parse_line_values("x")[0]
        )
        == values
    )
    np.testing.assert_array_equal(
        readings.parse_numeric_fields(pa.array(fields)), np.array(values, float)
    )
    lines = [f"gene\t{field}\t1\t{field}" for field in fields]
    counts = evaluate_expressions(
        spark, lines, "string", readings.count_malformed_fields(F.col("x"))
    )
    assert counts == [2 * flag for flag in malformed_flags]


def test_percent_rounds_half_to_even(spark):
    assert evaluate_expressions(
        spark, [1, 3, 2, 800], "bigint", numbers.percent(F.col("x"), 800)
    ) == [
        0.12,
        0.38,
        0.25,
        100.0,
    ]
    assert evaluate_expressions(
        spark, [1, 2], "bigint", numbers.percent(F.col("x"), 3)
    ) == [33.33, 66.67]


def test_all_finite_requires_non_empty_array_of_finite_values(spark):
    arrays = [[1.0, -2.0], [], None, [1.0, None], [nan, 1.0], [1.0, inf], [-inf]]
    results = evaluate_expressions(
        spark, arrays, "array<double>", numbers.all_finite("x")
    )
    assert [bool(result) for result in results] == [True] + [False] * 6


def test_arrow_lists_round_trip_through_numpy_with_zero_padding():
    lists = pa.array([[9.0], [1.0, None], [], [3.0]]).slice(1)
    assert to_lists(to_matrix(lists)).to_pylist() == [
        [1.0, None],
        [0.0, 0.0],
        [3.0, 0.0],
    ]
