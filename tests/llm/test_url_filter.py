"""Test URL classification against hand-computed, brute-force and SQL results. URLs are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlab.errors import SizeLimitError
from cohortlab.llm import jobs, jobs_sql, url_filter
from cohortlab.llm.__main__ import main
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, run_sql

hosts = st.lists(st.sampled_from(["a", "b", "ab"]), max_size=3).map(".".join)
paths = st.just("") | st.text("ab/", max_size=4).map("/{}".format)

CASES = [
    (
        "http://M.EXAMPLE.net/en/A?x=/de/",
        "m.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("ftp://example.com/de/#x", "example.com", "/de/", "example.com/de/", "block"),
    ("http://example.com/DE/", "example.com", "/DE/", None, "allow"),
    ("http://É.org/fr/http://b.net/", "É.org", "/fr/http://b.net/", "org/fr/", "allow"),
    ("x://net" + "/a" * 50_000, "net", "/a" * 50_000, "net/", "block"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("cases", [CASES, []])
def test_classify_urls_returns_expected_verdicts(spark, cases):
    pages_df = documents(
        spark, [(c[0], 1, 2) for c in cases], "url string, host int, RULE int"
    )
    classified_df = url_filter.classify_urls(
        pages_df, jobs.ALLOWED_URLS, jobs.BLOCKED_URLS
    )
    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == cases
    )


@given(
    st.lists(st.tuples(hosts, paths, st.sampled_from(["allow", "block"]))), hosts, paths
)
def test_trie_returns_longest_match_and_blocks_on_tie(rules, host, path):
    matches = [
        (len(h), len(p), verdict, h + p)
        for h, p, verdict in rules
        if (not h or f".{host}".endswith(f".{h}")) and path.startswith(p)
    ]
    url_lists = (
        [h + p for h, p, verdict in rules if verdict == v] for v in ("allow", "block")
    )
    actual = url_filter.longest_match(url_filter.build_trie(*url_lists), host, path)
    assert actual == (max(matches)[:1:-1] if matches else None)


def test_build_trie_rejects_rules_over_broadcast_limit(monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_RULE_BYTES", 10)
    with pytest.raises(SizeLimitError):
        url_filter.build_trie(["a.example"], ["b.example"])


def test_cli_job_output_matches_reference_sql(spark, medium_dir, tmp_path):
    main(["url_verdicts", "--data", medium_dir, "--output", str(tmp_path / "verdicts")])
    actual = spark.read.parquet(str(tmp_path / "verdicts")).toArrow()
    assert_same_rows(actual, run_sql(jobs_sql.URL_VERDICTS_SQL, medium_dir))
