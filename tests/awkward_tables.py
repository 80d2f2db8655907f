"""Generate a full set of small test tables made up of edge cases.

All barcodes, names and values are synthetic, and many are deliberately malformed.
"""

import random
from datetime import datetime, timedelta
from math import inf, nan

from tests.helpers import write_table

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
EDGE_CASE_FIELDS = [
    "",
    " ",
    "NA",
    "nan",
    " Na ",
    "inf",
    "-INF",
    "+inf",
    "Infinity",
    "1,5",
    "1d",
    "0x10",
]
EDGE_CASE_FIELDS += [
    '"3"',
    "1e",
    ".",
    "-",
    ".5",
    "5.",
    "+2",
    "-0",
    "1E+2",
    f"{NBSP}7{EM_SPACE}",
    "8\r",
]
EDGE_CASE_SAMPLE_NAMES = [
    "",
    '"',
    '""',
    "control",
    "OMXA-00-0001",
    "OMXA-00-0002.01A",
    "OMXA-00-0003-0",
]
EDGE_CASE_SAMPLE_NAMES += [
    "OMXA-00-0004-11A",
    "OMXA-00-0005-01A",
    "OMXA-99-9999-01A",
    "OMXA.00.0006.01A",
]
EDGE_CASE_GENE_IDS = [
    "",
    "?",
    "?|12",
    "|7",
    '"',
    '""',
    ".5",
    "g1|3",
    f"{NBSP}G2.1.2|4 ",
    '"G3.7"',
    "G4 |5",
]
EDGE_CASE_GENE_IDS += [
    "G5|1|alt.2",
    "?.1",
    "G1",
    "G1|1",
    "\N{GREEK SMALL LETTER BETA}-actin",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2025, 3, 1),
    datetime(2025, 3, 1, 23, 59, 59),
    datetime(2025, 3, 2),
]


def write_edge_case_tables(folder, seed=1):
    rng = random.Random(seed)
    tables = {
        "expression_lines": _expression_lines(rng),
        "clinical_records": _clinical_records(rng),
        "clinical_sheets": _clinical_sheets(rng),
        "cancer_types": [
            ("T0", 'Type "zero", common', ["20", "all", "20"]),
            ("t1", "Type one", ["20", None]),
            ("T1", "", ["all"]),
            ("GONE", "Type without samples", ["empty", "20"]),
            ("T2", "Type two", []),
        ],
        "sample_requests": [
            *[
                (1, "OMXA-00-0005-01A"),
                (1, "OMXA-00-0005-01A"),
                (1, None),
                (1, ""),
                (2, None),
            ],
            *[(3, "control"), (3, "Control"), (3, " control"), (4, "OMXA-00-0005-01A")],
        ],
        "panel_genes": [
            (pos, f"P{pos}") for pos in (-1, 0, 1, 2, 3, 5, 6, 7, 8, 40, 2**40)
        ],
        "panel_profiles": _panel_profiles(rng),
        "model_runs": [
            (1, ["A", "B", "C"], ["g0", "g1", None, "g3", "g1"]),
            (2, ["B", "A"], [f"g{i}" for i in range(140)]),
            (3, ["A"], ["g0"]),
            (4, [" A, quoted\n", None, "B", "B"], ["g3", "g2"]),
            (5, [], []),
        ],
        "model_predictions": _model_predictions(rng),
        "model_weights": _model_weights(rng),
        "space_points": _space_points(rng),
    }
    for name, rows in tables.items():
        rows = list(rows)
        rng.shuffle(rows)
        write_table(folder, name, rows)


def _random_barcode_variant(rng, barcode):
    variants = [
        barcode.lower(),
        barcode.replace("-", "_"),
        f" {barcode}{NBSP}",
        f"{EM_SPACE}{barcode}",
    ]
    return rng.choice([barcode] * 4 + variants)


def _expression_lines(rng):
    for file_no, n_samples in ((1, 60), (2, 150), (4, 30), (7, 1)):
        barcodes = [
            f"OMXA-00-{rng.randrange(130):04d}-01A-{i}" for i in range(n_samples)
        ]
        names = [_random_barcode_variant(rng, barcode) for barcode in barcodes] + (
            EDGE_CASE_SAMPLE_NAMES if n_samples > 1 else []
        )
        header = [f'"{name}"' for name in names] if file_no == 4 else names
        lines = ["\t".join(["gene", *header]), ""]
        gene_ids = (
            [f"G{i}|{i}" for i in range(12)]
            + EDGE_CASE_GENE_IDS
            + ["HOT"] * 9
            + [f"ONLY{file_no}"]
        )
        rng.shuffle(gene_ids)
        for gene_id in gene_ids:
            n_fields = len(names) + rng.choice([0] * 6 + [-1, -len(names), 2])
            edge_case_rate = 0.5 if gene_id == "HOT" else 0.08
            fields = [
                (
                    rng.choice(EDGE_CASE_FIELDS)
                    if rng.random() < edge_case_rate
                    else f"{rng.gauss(9, 20):.1f}"
                )
                for _ in range(n_fields)
            ]
            lines.append("\t".join([gene_id, *fields]))
        duplicate_values = [str(rng.randrange(50)) for _ in names]
        lines += ["\t".join([gene, *duplicate_values]) for gene in ("TWIN_B", "TWIN_A")]
        lines += [
            "\t".join([gene, *["0.1"] * len(names)]) for gene in ("FLAT_B", "FLAT_A")
        ]
        for line_no, text in enumerate(lines):
            yield file_no, 3 * line_no, rng.choice([None, "north", "south"]), text
    yield from [(0, 0, "east", "gene,OMXA-00-0007-01A"), (0, 1, "east", "COMMA,1")]
    yield from [(5, 2, None, "LOST\t1"), (5, 3, "west", "LOST\t2")]
    yield 6, 0, "west", "\tOMXA-00-0131-01A"


def _clinical_records(rng):
    patients = [f"OMXA-00-{i:04d}" for i in [*range(125), 131]]
    barcodes = [
        _random_barcode_variant(rng, b) for b in patients + rng.choices(patients, k=40)
    ]
    barcodes += [None, "", f" {NBSP}", "OMXA-00-0008-01A-EXTRA", "CONTROL", "OMXA"]
    rng.shuffle(barcodes)
    for row_no, barcode in enumerate(barcodes):
        code = f"T{rng.choice([0, 0, 1, 2, rng.randrange(40), rng.randrange(40)])}"
        edge_cases = [code.lower(), f"omxa-{code}", f"{code} ", None, "", "OMXA-"]
        yield row_no, barcode, rng.choice([code] * 20 + edge_cases)


def _clinical_sheets(rng):
    headers = {
        1: ["study", f" patient{NBSP}", "type", "type"],
        2: [None, "Patient", "cohort"],
        3: ["case_submitter_id", "bcr_patient_barcode", "Type"],
        4: None,
        5: ["x", "y", "type"],
        6: [],
        7: ["type"],
    }
    for sheet_no, header in headers.items():
        if header is not None:
            yield sheet_no, 0, header
        for sheet_row in range(1, 40):
            barcode = _random_barcode_variant(rng, f"OMXA-01-{rng.randrange(20):04d}")
            barcode_or_note = barcode if sheet_row > 20 else "note"
            cells = [
                barcode_or_note,
                barcode_or_note if sheet_no == 5 else barcode,
                rng.choice(["t1", "omxa-T2", None]),
                "z",
            ]
            yield sheet_no, sheet_row, cells[: rng.choice([4, 4, 4, 2])]


def _panel_profiles(rng):
    labels = ["A"] * 21 + ["a"] * 21 + ["A "] * 9 + [""] * 2 + ["ALONE"] + [None] * 6
    for i, label in enumerate(labels):
        duplicate_value = rng.randrange(9)
        values = [
            rng.gauss(0, 5),
            0.1,
            duplicate_value,
            duplicate_value,
            99,
            rng.choice([None, 1.5]),
            i % 2,
        ]
        values += [
            1e30 * i,
            rng.choice([rng.random()] * 40 + [None, nan, inf, -inf]),
            5,
        ]
        expr_values = {3: None, 4: [], 5: values[:3], 6: [nan, inf, -inf, -inf]}.get(
            i, values
        )
        timestamp = rng.choice(EDGE_CASE_TIMESTAMPS)
        yield f"PNL-{i}", label, timestamp and timestamp + timedelta(
            days=i % 2
        ), expr_values


def _model_predictions(rng):
    for run_id, k in ((1, 3), (2, 2), (3, 1), (4, 4), (5, 0), (9, 2)):
        for model in (
            "MLP",
            "Twin",
            "constant",
            "perfect",
            "one_nan",
            "one_short",
            "single",
        ):
            model_rng = random.Random(run_id) if model in ("MLP", "Twin") else rng
            for i in range(1 if model == "single" else 30):
                y_true, y_pred = model_rng.choices(
                    [*range(min(k, 3))] * 6 + [None, -1, k], k=2
                )
                y_pred = {"constant": 0, "perfect": y_true}.get(model, y_pred)
                scores = model_rng.choices([0.0, -0.0, 0.25, 0.5, 7.0], k=k)
                if y_true is None or y_true == k:
                    scores = rng.choice([None, [*scores, 0.5]])
                if i == 7:
                    scores = {"one_nan": [nan] * k, "one_short": [0.5] * (k - 1)}.get(
                        model, scores
                    )
                row = (
                    run_id,
                    model,
                    f"S{i}",
                    y_true,
                    y_pred,
                    scores,
                    rng.choice(EDGE_CASE_TIMESTAMPS),
                )
                yield from [row] * rng.choice([1, 1, 3])


def _model_weights(rng):
    values = [0.0, -0.0, 1e-8, -2e-8, 0.5, -0.5, 0.5, 2.0, None, nan, inf]
    for run_id, n_weights in ((1, 7), (2, 140), (3, 1), (4, 2), (5, 2), (9, 3)):
        for model in ("LogReg_L2", "LogReg_L1", "RandomForest"):
            for row_idx in (-1, 0, 1, 2, 3, 2**33):
                yield run_id, model, row_idx, rng.choices(
                    values, k=0 if row_idx == 3 else n_weights
                )


def _space_points(rng):
    for i in range(60):
        coords = [rng.randrange(3) for _ in range(rng.choice([3, 3, 2]))]
        edge_cases = {1: None, 2: [], 3: [nan, 0], 4: [inf], 5: [None, 1]}
        yield 1, "grid", f"S{i}", rng.choice(["A", "B", "b", None]), edge_cases.get(
            i, coords
        )
    for i in range(40):
        yield 1, "one_place", f"S{i}", "AB"[i % 2], [1234.5, -0.1]
        yield 2, "far_out", f"S{i}", f"T{i % 3}", [
            1e6 * (i % 2) + rng.random(),
            rng.random(),
        ]
    yield from ((3, "singletons", f"S{i}", f"T{i}", [i]) for i in range(3))
    yield from ((3, "one_type", f"S{i}", "A", [i]) for i in range(3))
    yield from [(4, "one_point", "S0", "A", [1]), (4, "unlabelled", "S0", None, [1])]
