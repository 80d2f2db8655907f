"""Tests for cross-polytope hashing, and for nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from cohortlab.llm import jobs, nearest
from cohortlab.llm.cross_polytope import CrossPolytope, rotate
from cohortlab.llm.nearest import SearchSettings, find_nearest_neighbours
from tests.llm.corpora import documents, read

SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(neighbours_df, vectors, query_ids):
    """Assert that the distances and ranking are exact, and return recall@10."""
    neighbours_by_query = dict(
        iter(neighbours_df.toPandas().sort_values("rank").groupby("query_id"))
    )
    n_hits = 0
    assert sorted(neighbours_by_query) == list(query_ids)
    for query_id, rows in neighbours_by_query.items():
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        np.testing.assert_allclose(rows.score, distances[rows.vec_id], rtol=1e-12)
        assert list(rows["rank"]) == [*range(1, 11)]
        assert [*zip(rows.score, rows.vec_id)] == sorted(
            {*zip(rows.score, rows.vec_id)}
        )
        n_hits += rows.vec_id.isin(np.argsort(distances, kind="stable")[:10]).sum()
    return n_hits / 10 / len(neighbours_by_query)


def test_pseudo_rotation_is_orthogonal():
    rotated = rotate(np.eye(16), np.random.default_rng(0).choice([-1.0, 1.0], (3, 16)))
    np.testing.assert_allclose(rotated @ rotated.T, np.eye(16), atol=1e-12)


def test_probe_sequence_starts_at_query_bucket_and_covers_all_buckets():
    index = CrossPolytope.draw(np.zeros(3), n_tables=2, n_buckets=40, seed=0)
    vectors = np.random.default_rng(0).normal(size=(20, 3))
    probes = index.buckets(vectors, 1000)
    assert (
        index.axes == (4, 2)
        and (np.sort(probes).reshape(20, -1) == np.arange(64)).all()
    )
    assert (probes[:, :, :1] == index.buckets(5 * vectors)).all()
    assert (probes[:, :, :7] == index.buckets(vectors, 7)).all()


def test_job_meets_recall_target(spark, medium_dir):
    vectors = np.stack(
        read(medium_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    neighbours_df = jobs.embedding_neighbours(spark, medium_dir)
    assert (
        validate_and_compute_recall(neighbours_df, vectors, range(0, len(vectors), 100))
        >= 0.9
    )


def test_recall_holds_with_varying_norms_and_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_ROWS", 40)
    rng = np.random.default_rng(0)
    vectors = 5 + rng.normal(size=(3000, 12)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors[::3] = vectors[0]
    vectors[1::7] = vectors[1] + rng.normal(0, 1e-7, vectors[1::7].shape)
    df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    settings = SearchSettings(n_tables=4, bucket_rows=60, sample_size=100)
    neighbours_df = find_nearest_neighbours(df, df.where("vec_id % 10 = 0"), settings)
    assert (
        validate_and_compute_recall(neighbours_df, vectors, range(0, 3000, 10)) >= 0.9
    )


@pytest.mark.parametrize(
    "settings", [SearchSettings(recall=0.01), SearchSettings(max_probes=1)]
)
def test_ignores_invalid_vectors_and_fills_incomplete_neighbour_lists(spark, settings):
    valid_rows = [
        (0, [1, 0]),
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [-2]),
        (3, [1, 3]),
        (4, [1, -3]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    df = documents(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 1])], SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        df, df.where("vec_id = 0 OR vec_id >= 10"), settings
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1, 0),
        (0, 2, 2, 3),
        (0, 3, 3, 3),
        (0, 4, 4, 3),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = documents(spark, rows, SCHEMA)
    assert find_nearest_neighbours(df, df).collect() == []
