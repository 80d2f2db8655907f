"""Test quota allocation, train/test splits and sampling."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.errors import SettingsError
from cohortlab.operators import profiling, sampling
from cohortlab.operators.splitting import Split, allocate_holdout_counts
from tests.helpers import make_expression_matrix

class_sizes = st.dictionaries(
    st.sampled_from("ABCDEFGHab"), st.integers(1, 60), min_size=1
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows in one class, plus hundreds of tiny classes."""
    label = "if(id % 3 = 0, 'HOT', concat('T', id % 700))"
    return spark.range(3000).selectExpr(
        "concat('S', id) AS sample_col", f"{label} AS cancer_type"
    )


def test_holdout_counts_match_reference_cohort():
    # Class sizes for a cohort of 8,459 samples, and the expected test set count for each class.
    sizes = [408, 1000, 304, 449, 184, 520, 533, 290, 515, 371]
    sizes += [515, 501, 304, 178, 179, 497, 259, 415, 505, 532]
    expected = [82, 200, 61, 90, 37, 104, 107, 58, 103, 74]
    expected += [103, 100, 61, 35, 36, 99, 52, 83, 101, 106]
    sizes_by_class = {f"T{index:02d}": size for index, size in enumerate(sizes)}
    assert list(allocate_holdout_counts(sizes_by_class, 0.2).values()) == expected


@given(class_sizes, st.integers(0, 100))
@settings(database=None)
def test_holdout_counts_sum_to_total_and_are_within_one_of_proportional_share(
    sizes, percent
):
    counts = allocate_holdout_counts(sizes, percent / 100)
    population = sum(sizes.values())
    total = -(-percent * population // 100)
    assert sum(counts.values()) == total
    assert all(
        abs(counts[name] - size * total / population) < 1
        for name, size in sizes.items()
    )


@given(class_sizes, st.integers(1, 200))
@settings(database=None)
def test_proportional_quotas_sum_to_total_and_cover_every_class(sizes, total):
    quotas = sampling.proportional_quotas(sizes, total)
    assert sum(quotas.values()) == min(sum(sizes.values()), max(total, len(sizes)))
    assert all(1 <= quotas[name] <= size for name, size in sizes.items())


def test_quota_adjustments_follow_tie_breaking_rules():
    assert sampling.proportional_quotas({"B": 5, "A": 5, "C": 4}, 6) == {
        "A": 3,
        "B": 2,
        "C": 1,
    }
    imbalanced = {"B": 50, "A": 50, "C": 1, "D": 1, "E": 1}
    assert sampling.proportional_quotas(imbalanced, 10) == {
        "A": 3,
        "B": 4,
        "C": 1,
        "D": 1,
        "E": 1,
    }


def test_bucketed_ranks_match_full_sort(skewed, monkeypatch):
    monkeypatch.setattr(sampling, "BUCKET_ROWS", 10)
    class_counts, expected = Counter(), set()
    for sample_id, label in sorted(
        skewed.collect(), key=lambda r: hashlib.md5(f"7:{r[0]}".encode()).digest()
    ):
        class_counts[label] += 1
        if class_counts[label] <= 300:
            expected.add((sample_id, class_counts[label]))
    sampled_df = sampling.cap_per_class(skewed, "sample_col", 300, seed=7)
    assert set(sampled_df.select("sample_col", "draw_rank").collect()) == expected


@pytest.mark.parametrize(
    "draw", [sampling.draw_equal_quotas, sampling.draw_proportional]
)
def test_samples_one_row_per_class_when_classes_exceed_sample_size(skewed, draw):
    counts = Counter(
        row.cancer_type for row in draw(skewed, "sample_col", 100).collect()
    )
    assert len(counts) == 701 and set(counts.values()) == {1}


@pytest.mark.parametrize(
    "draw",
    [sampling.draw_equal_quotas, sampling.draw_proportional, sampling.cap_per_class],
)
def test_rejects_sample_size_below_one(skewed, draw):
    with pytest.raises(SettingsError):
        draw(skewed, "sample_col", 0)


def test_classes_too_small_to_split_are_reported(spark, caplog):
    split = Split.of(
        make_expression_matrix(
            spark, np.zeros((4, 1)), ["A", "A", "RARE", None]
        ).profiles
    )
    assert (split.class_names, split.too_small) == (["A"], ("RARE",))
    assert "RARE" in caplog.text and split.left_out().collect() == [("RARE",)]


def test_value_sample_has_exact_size_and_is_deterministic_and_uniform(spark):
    values = np.arange(60_000, dtype=float).reshape(-1, 6)
    values[:, 0], values[::2, 1] = np.nan, np.inf
    matrix = make_expression_matrix(spark, values, ["A"] * len(values))
    sampled = np.sort(profiling.sample_values(matrix, 20_000).toPandas().expr_value)
    repartitioned = matrix.with_profiles(matrix.profiles.repartition(3))
    np.testing.assert_array_equal(
        np.sort(profiling.sample_values(repartitioned, 20_000).toPandas().expr_value),
        sampled,
    )
    finite = values[np.isfinite(values)]
    assert len(set(sampled)) == 20_000 and np.isin(sampled, finite).all()
    quantile_ranks = np.searchsorted(finite, sampled) / len(finite)
    assert np.abs(quantile_ranks - np.linspace(0, 1, 20_000)).max() < 0.01
    assert profiling.sample_values(matrix, 50_000).count() == len(finite)
