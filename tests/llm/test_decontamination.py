"""Tests for benchmark decontamination. All questions and the people in them are fictional."""

import re

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import decontamination, jobs
from tests.llm.corpora import documents, make_edge_case_rows, generate_random_text, read

WORD_PROBLEM_TEMPLATE = (
    "{} walks {} {} every morning and then gives {} apples to {}. How many apples does {} still"
    " have if she started with {} and {} gives none back?"
)
ORIGINAL_PROBLEM = WORD_PROBLEM_TEMPLATE.format(
    "Mia", 3, "km", 5, "Tom", "Mia", 12, "Tom"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_PROBLEM),
    (1, ORIGINAL_PROBLEM),
    (2, "which gas makes bread rise?"),
    (3, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (4, "yes or no"),
    (5, None),
    (6, ""),
    (None, generate_random_text(5, 30)),
]
ITEM_SCHEMA = "item_id long, text string"
CONTAMINATION_CASES = {
    "verbatim": (
        f"{generate_random_text(1, 30_000)} {ORIGINAL_PROBLEM} {generate_random_text(2, 20)}",
        1,
        False,
    ),
    "lower case": (ORIGINAL_PROBLEM.lower().replace(" ", "\n"), 1, False),
    "upper case": (ORIGINAL_PROBLEM.upper(), 1, False),
    "first half": (ORIGINAL_PROBLEM[:85], 1, False),
    "new values": (
        WORD_PROBLEM_TEMPLATE.format(
            "Zoë", 2.5, "miles", "six", "Ben", "Zoë", "1,200", "Ben"
        ),
        1,
        True,
    ),
    "a name split": (
        WORD_PROBLEM_TEMPLATE.format("Ann", 4, "miles", 6, "Ben", "Eve", 20, "Ben"),
        None,
        None,
    ),
    "names merged": (
        WORD_PROBLEM_TEMPLATE.format("Ann", 4, "miles", 6, "Ann", "Ann", 20, "Ann"),
        None,
        None,
    ),
    "short item": ("so which gas makes bread rise, then", 2, False),
    "the numbers": ("1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14", 3, False),
    "other numbers": (" ".join(map(str, range(50, 90))), None, None),
    "too short an item": ("yes or no", None, None),
    "a common phrase": ("every morning and then gives 7 apples to", None, None),
    "item without id": (generate_random_text(5, 30), None, None),
}


def numbers(start, count):
    return " ".join(map(str, range(start, start + count)))


def test_numbers_names_and_units_become_typed_placeholders(spark):
    text_col = F.lit("Mia walks 3.5 KM in Two hours of one day to USA km")
    (actual,) = spark.range(1).select(decontamination.template(text_col)).first()
    assert (
        actual
        == "<name> walks <number> <unit> in <number> <unit> of <number> <unit> to usa km"
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_items_match_only_with_consistent_slot_values(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("cohortlab.runtime.joins.BROADCAST_BYTES", broadcast_bytes)
    rows = [
        *enumerate(text for text, *_ in CONTAMINATION_CASES.values()),
        *make_edge_case_rows(),
    ]
    input_dfs = documents(spark, rows), documents(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    flags = (
        decontamination.flag_contaminated(*input_dfs)
        .orderBy(F.asc_nulls_last("doc_id"))
        .collect()
    )
    actual = {
        name: (row.item_id, row.reparameterised)
        for name, row in zip(CONTAMINATION_CASES, flags)
    }
    assert actual == {name: case[1:] for name, case in CONTAMINATION_CASES.items()}
    assert len(flags) == len(rows) and not any(
        row.contaminated for row in flags[len(CONTAMINATION_CASES) :]
    )
    assert (flags[0].contaminated, flags[0].n_items, flags[0].coverage) == (True, 1, 1)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_detects_reparameterised_items_with_many_slots(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("cohortlab.runtime.joins.BROADCAST_BYTES", broadcast_bytes)
    format_race = "{} runs {} km in {} minutes. {} runs {} km in {} minutes. Who is faster?".format
    format_debt = "{} owes {} {} dollars, {} {} euros and {} {} cents".format
    format_median = "find the median of {} please".format
    format_shelves = (
        "if {} has {} red books and {} blue ones, which shelf fits: {}".format
    )
    items = [
        format_race("Tom", 5, 20, "Anna", 8, 30),
        format_debt("Tom", "Anna", 5, "Mia", 6, "Anna", 7),
        format_median(numbers(100, 60)),
        format_shelves("Tom", 3, 4, "20 21 22 23 24 25 9 9"),
    ]
    variant = format_race("Ben", 6, 25, "Eva", 9, 40)
    cases = [
        (variant, (0, 17)),
        (
            f"{generate_random_text(1, 50)} {variant} {generate_random_text(2, 50)}",
            (0, 17),
        ),
        (variant.removesuffix(" Who is faster?"), (0, 14)),
        (variant.removeprefix("Ben runs 6 km "), (0, 13)),
        (format_race("Ben", 6, 25, "Ben", 9, 40), None),
        (variant.replace("runs", "swims"), None),
        (variant.replace("Eva", f"{generate_random_text(3, 20)} Eva"), None),
        (format_debt("Ben", "Eva", 1, "Zoë", 2, "Eva", 3), (1, 12)),
        (format_debt("Ben", "Eva", 1, "Zoë", 2, "Kim", 3), None),
        (format_median(numbers(500, 60)), (2, 65)),
        (numbers(500, 60), None),
        (format_shelves("Ben", 5, 6, numbers(70, 8)), (3, 17)),
    ]
    docs = documents(
        spark, [*enumerate(text for text, _ in cases), (0, variant), (0, variant[:40])]
    )
    benchmark = documents(spark, list(enumerate(items)), ITEM_SCHEMA)
    rows = decontamination.find_contamination(docs, benchmark).collect()
    actual = {row.doc_id: (row.item_id, row.n_matched) for row in rows}
    assert actual == {doc_id: match for doc_id, (_, match) in enumerate(cases) if match}
    assert all(row.reparameterised for row in rows)


def test_numeric_table_matches_only_items_with_same_wording(spark):
    topics = ["x" * length for length in range(1, 51)]
    texts = [f"sum up all {topic} {numbers(100, 20)}" for topic in topics]
    items = documents(spark, list(enumerate(texts)), ITEM_SCHEMA)
    docs = documents(spark, [(1, f"sum up all {topics[7]} {numbers(10**6, 20_000)}")])
    match_counts = (
        decontamination.find_matching_windows(docs, items)
        .groupBy("doc_id", "item_id")
        .count()
    )
    assert match_counts.collect() == [(1, 7, 17)]


def test_numeric_tables_do_not_cause_join_explosion(spark):
    items = documents(
        spark, [(k, numbers(100 * k, 20)) for k in range(300)], ITEM_SCHEMA
    )
    docs = documents(spark, [(1, numbers(10**6, 20_000)), (2, numbers(690, 40))])
    match_counts = (
        decontamination.find_matching_windows(docs, items)
        .groupBy("doc_id", "item_id")
        .count()
    )
    assert match_counts.collect() == [(2, 7, 13)]


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs = documents(
        spark,
        [(1, ORIGINAL_PROBLEM), (2, None), (3, "fine"), (3, "fine"), (None, "fine")],
    )
    clean_df = decontamination.drop_contaminated(
        docs, documents(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    )
    assert sorted(clean_df.collect(), key=str) == sorted(docs.collect()[1:], key=str)


def test_handles_empty_corpus_or_benchmark(spark):
    docs = documents(spark, [(1, ORIGINAL_PROBLEM)])
    items = documents(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    assert decontamination.flag_contaminated(docs.limit(0), items).collect() == []
    assert (
        decontamination.drop_contaminated(docs, items.limit(0)).collect()
        == docs.collect()
    )


def test_job_flags_exactly_the_contaminated_documents_without_python_udfs(
    spark, medium_dir, capsys
):
    def normalise_text(text):
        return " ".join(re.findall(r"[^\W\d_]+", text.lower()))

    items = read(medium_dir, "benchmark").text.map(normalise_text)
    docs = read(medium_dir, "documents")
    contains_item = docs.text.map(normalise_text).map(
        lambda text: any(item in text for item in items)
    )
    flags = jobs.benchmark_contamination(spark, medium_dir)
    assert {row.doc_id for row in flags.collect() if row.contaminated} == set(
        docs.doc_id[contains_item]
    )
    flags.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
