"""Tests for SimHash grouping and connected components against brute-force references."""

import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cohortlab.llm import components, jobs, simhash
from cohortlab.runtime.bounded import local_table
from tests.llm.corpora import documents, make_edge_case_rows, generate_random_text, read

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_reference_components(nodes, edges):
    members = {node: {node} for node in nodes}
    for a, b in edges:
        if members[a] is not members[b]:
            members[a] |= members[b]
            members.update(dict.fromkeys(members[b], members[a]))
    return {node: min(group) for node, group in members.items()}


def compute_reference_duplicate_groups(fingerprints, radius=2):
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return compute_reference_components(fingerprints, edges)


def test_job_matches_brute_force(spark, medium_dir):
    texts = read(medium_dir, "documents").set_index("doc_id").text
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in texts.items()
    }
    expected = [
        (i, f"{fingerprints[i]:016x}", group)
        for i, group in compute_reference_duplicate_groups(fingerprints).items()
    ]
    assert sorted(jobs.simhash_groups(spark, medium_dir).collect()) == sorted(expected)


def test_edge_case_rows_match_reference_groups(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "SAID  Twice"),
        (2, generate_random_text(99, 40_000) + " more"),
    ]
    fingerprints = {
        doc_id: compute_reference_fingerprint(text)
        for doc_id, text in rows
        if doc_id is not None
    }
    groups = compute_reference_duplicate_groups(fingerprints)
    actual = simhash.group_near_duplicates(documents(spark, rows)).collect()
    assert sorted(
        (i, signed_fingerprint % 2**64, group)
        for i, signed_fingerprint, group in actual
    ) == sorted((i, fingerprints[i], groups[i]) for i, _ in rows if i is not None)
    assert (groups[1002], groups[1006], groups[1007]) == (1000, 2, 1)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = documents(
        spark, [(3, "a b c"), (2, "A b  c"), (2, "A b  c"), (5, None), (7, "d")]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [2, 5, 7]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("radius", "cell_rows"), [(2, 256), (3, 0.01)])
def test_tiling_and_bit_field_partitioning_preserve_connectivity(
    spark, monkeypatch, radius, cell_rows
):
    monkeypatch.setattr(simhash, "MIN_CELL_ROWS", cell_rows)
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    rng = np.random.default_rng(0)
    values = [0, 1, 2**63, 2**64 - 1, 2**64 - 2]
    while len(values) < 600:
        flipped_bits = rng.choice(64, rng.choice([1, 2, 3, 4, 30]), replace=False)
        values.append(
            values[rng.integers(len(values))]
            ^ sum(1 << int(bit) for bit in flipped_bits)
        )
    fingerprints = dict(enumerate(set(values)))
    signed_rows = zip(
        fingerprints, np.uint64(list(fingerprints.values())).view(np.int64).tolist()
    )
    df = local_table(spark, signed_rows, "node long, fingerprint long")
    edges = simhash.find_near_duplicate_edges(df, len(fingerprints), radius).collect()
    assert compute_reference_components(
        fingerprints, edges
    ) == compute_reference_duplicate_groups(fingerprints, radius)


def test_bit_field_count_grows_with_corpus_size():
    field_counts = [
        len(simhash._choose_field_widths(10**power, 2)) for power in (3, 6, 9, 12)
    ]
    assert field_counts[0] == 1 and field_counts == sorted(set(field_counts))


def test_connected_components_merges_chains_and_stars_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 150)
    chain = np.random.default_rng(0).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 500)),
        (-5, 600),
    ]
    components_df = components.connected_components(
        local_table(session, edges, "a long, b long")
    )
    assert sorted(components_df.collect()) == sorted(
        compute_reference_components(set(sum(edges, ())), edges).items()
    )
