"""Approximate nearest neighbour search using multiprobe cross-polytope LSH and exact reranking.

Each vector is hashed to one bucket per table, and each query probes a few buckets per table.
Vectors and queries are cogrouped by bucket into tiles of bounded size, where candidates are ranked
by exact distance. The probe count is tuned on the data: a brute-force search gives the ground truth
for a sample of queries, and the smallest count that meets the target recall is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cohortlab.errors import SettingsError
from cohortlab.functions.arrays import to_lists, to_matrix
from cohortlab.llm.cross_polytope import CrossPolytope
from cohortlab.llm.heads import sample_rows
from cohortlab.runtime.joins import attach
from cohortlab.runtime.workspace import checkpoint, checkpoint_with_metrics

TILE_ROWS = 4096
DISTANCE_CELLS = 1 << 21
HIT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. The index is fitted on bounded samples but contains every vector.

    ``sample_size`` vectors are used to estimate the centre for hashing, and as many queries to tune
    the probe count for the target ``recall``. If ``max_probes`` per table is not enough, LSH is
    ineffective for this data and all queries fall back to exact search.
    """

    n_neighbours: int = 10
    recall: float = 0.97
    n_tables: int = 8
    bucket_rows: int = 512
    sample_size: int = 256
    max_probes: int = 4096
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.n_neighbours, self.n_tables, self.sample_size) < 1
            or not 0 < self.recall <= 1
        ):
            raise SettingsError(
                "A search needs positive counts and a recall above 0, at most 1."
            )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each query's nearest neighbours as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id, embedding``. ``score`` is the Euclidean distance in double precision,
    and ties go to the smaller id. A query never matches its own id. Queries with too few candidates
    fall back to exact search, so results are incomplete only if there are too few vectors overall.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    first vector in sort order. Other columns are ignored. If either input is empty, so is the result.
    """
    k = settings.n_neighbours
    size_metrics = {"n_rows": F.count("*"), "width": F.max(F.size("embedding"))}
    vectors, vector_stats = checkpoint_with_metrics(
        _limit_duplicate_vectors(_clean_vectors(vectors), k), **size_metrics
    )
    queries, query_stats = checkpoint_with_metrics(
        _clean_vectors(queries), **size_metrics
    )
    width = max(vector_stats["width"] or 1, query_stats["width"] or 1)
    neighbours = _select_top_k(vectors.sparkSession.createDataFrame([], HIT_SCHEMA), k)
    if not vector_stats["n_rows"] or not query_stats["n_rows"]:
        return neighbours

    centre = np.median(
        to_matrix(_collect_sample(vectors, settings)["embedding"], width), axis=0
    )
    n_buckets = vector_stats["n_rows"] / settings.bucket_rows
    index = CrossPolytope.draw(centre, settings.n_tables, n_buckets, settings.seed)
    if n_probes := _tune_probe_count(
        index, vectors, _collect_sample(queries, settings), settings
    ):
        entries = _assign_buckets(vectors, index, 1)
        probes = _assign_buckets(queries, index, n_probes)
        neighbours = checkpoint(
            _select_top_k(_search_buckets(entries, probes, width, k), k)
        )

    completed_ids = neighbours.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id")
    )
    fallback_queries, fallback_stats = checkpoint_with_metrics(
        queries.join(completed_ids, "vec_id", "anti"), **size_metrics
    )
    if not fallback_stats["n_rows"]:
        return neighbours
    n_blocks = math.ceil(vector_stats["n_rows"] / TILE_ROWS)
    blocks = vectors.withColumn(
        "bucket", F.pmod(F.xxhash64("embedding"), F.lit(n_blocks))
    )
    probes = fallback_queries.withColumn(
        "bucket", F.expr(f"explode(sequence(0L, {n_blocks - 1}L))")
    )
    return _select_top_k(
        neighbours.drop("rank").unionByName(_search_buckets(blocks, probes, width, k)),
        k,
    )


def _clean_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_rows = rows.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per distinct vector, since no others can appear in a result.

    Spark also applies this window limit before the shuffle, so duplicates do not skew one task.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    return (
        vectors.withColumn("copy_no", duplicate_rank)
        .where(F.col("copy_no") <= k + 1)
        .drop("copy_no")
    )


def _collect_sample(rows: DataFrame, settings: SearchSettings) -> pa.Table:
    return sample_rows(rows, "vec_id", settings.sample_size, settings.seed).toArrow()


def _tune_probe_count(
    index: CrossPolytope, vectors: DataFrame, sample: pa.Table, settings: SearchSettings
) -> int | None:
    """Return the fewest probes per table that meet the target recall on the sample, or None."""
    width = len(index.centre)
    k = settings.n_neighbours

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(sample, pa.table(batch), width, k).to_batches()

    ground_truth = _select_top_k(vectors.mapInArrow(brute_force, HIT_SCHEMA), k)
    ground_truth = vectors.join(F.broadcast(ground_truth), "vec_id").toArrow()
    if not ground_truth.num_rows:
        return 1
    neighbour_buckets = index.buckets(to_matrix(ground_truth["embedding"], width))
    query_ids = ground_truth["query_id"].to_numpy()
    probe_counts = []
    for query_id, query in zip(
        sample["vec_id"].to_numpy(), to_matrix(sample["embedding"], width)
    ):
        probes = index.buckets(query[None], settings.max_probes)
        is_hit = (probes == neighbour_buckets[query_ids == query_id]).any(axis=1)
        probe_counts.append(
            np.where(is_hit.any(axis=1), is_hit.argmax(axis=1) + 1, math.inf)
        )
    n_probes = np.quantile(
        np.concatenate(probe_counts), settings.recall, method="higher"
    )
    return int(n_probes) if math.isfinite(n_probes) else None


def _assign_buckets(rows: DataFrame, index: CrossPolytope, n_probes: int) -> DataFrame:
    """Explode each row into one row per bucket. The checkpoint is taken before the explode."""
    batch_size = max(1, DISTANCE_CELLS // (n_probes * 2 * index.axes[0]))

    @F.arrow_udf("array<long>")
    def hash_to_buckets(embeddings: pa.Array) -> pa.Array:
        matrix = to_matrix(embeddings, len(index.centre))
        batch_buckets = [
            index.buckets(matrix[i : i + batch_size], n_probes)
            for i in range(0, len(matrix), batch_size)
        ]
        return to_lists(np.concatenate(batch_buckets).reshape(len(matrix), -1))

    hashed = checkpoint(rows.withColumn("buckets", hash_to_buckets("embedding")))
    return hashed.select("vec_id", "embedding", F.explode("buckets").alias("bucket"))


def _search_buckets(
    entries: DataFrame, probes: DataFrame, width: int, k: int
) -> DataFrame:
    """Return the top k hits per probe and tile. Oversized buckets are split into a grid of tiles."""
    bucket_members = entries.selectExpr("bucket", "true stored").union(
        probes.selectExpr("bucket", "false")
    )
    grids = bucket_members.groupBy("bucket").agg(
        F.ceil(F.count_if("stored") / TILE_ROWS).alias("n_rows"),
        F.ceil(F.count_if(~F.col("stored")) / TILE_ROWS).alias("n_columns"),
    )
    grids, grid_stats = checkpoint_with_metrics(
        grids.where("n_rows * n_columns > 0"), n=F.count("*")
    )

    def group_by_tile(
        rows: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        with_grid = attach(
            rows,
            grids,
            ["bucket"],
            salt_by=["vec_id"],
            lookup_bytes=32 * grid_stats["n"],
        )
        return with_grid.select(
            "bucket",
            F.pmod(F.xxhash64("vec_id"), F.col(f"n_{hash_axis}s")).alias(hash_axis),
            F.expr(f"explode(sequence(0L, n_{replicate_axis}s - 1))").alias(
                replicate_axis
            ),
            "vec_id",
            "embedding",
        ).groupBy("bucket", "row", "column")

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _rerank(queries, candidates, width, k)

    tiles = group_by_tile(probes, "column", "row").cogroup(
        group_by_tile(entries, "row", "column")
    )
    return tiles.applyInArrow(search_tile, HIT_SCHEMA)


def _rerank(queries: pa.Table, candidates: pa.Table, width: int, k: int) -> pa.Table:
    """Return the exact k nearest candidates for each query.

    A matrix product shortlists the candidates within rounding error of the top k. Their distances
    are then recomputed from vector differences to avoid catastrophic cancellation.
    """
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_matrix, candidate_matrix = (
        to_matrix(table["embedding"], width) for table in (queries, candidates)
    )
    squared_norms = np.vecdot(candidate_matrix, candidate_matrix)
    kth = min(k, len(candidate_ids) - 1)
    block_size = max(1, DISTANCE_CELLS // len(candidate_ids))
    hits = []
    for start in range(0, len(query_matrix), block_size):
        block, block_ids = (
            query_matrix[start : start + block_size],
            query_ids[start : start + block_size],
        )
        approx_scores = squared_norms - 2 * block @ candidate_matrix.T
        tolerance = (
            4
            * width
            * np.finfo(float).eps
            * (squared_norms + np.vecdot(block, block)[:, None])
        )
        cutoff = np.partition(approx_scores + tolerance, kth, axis=1)[:, kth, None]
        i, j = np.nonzero(
            (approx_scores - tolerance <= cutoff)
            & (block_ids[:, None] != candidate_ids)
        )
        pair_chunks = np.array_split(
            np.arange(len(i)), 1 + len(i) * width // DISTANCE_CELLS
        )
        distances = np.concatenate(
            [
                np.linalg.norm(block[i[p]] - candidate_matrix[j[p]], axis=1)
                for p in pair_chunks
            ]
        )
        order = np.lexsort((candidate_ids[j], distances, i))
        top_k = order[np.arange(len(i)) - np.searchsorted(i, i) < k]
        columns = [block_ids[i[top_k]], candidate_ids[j[top_k]], distances[top_k]]
        hits.append(pa.table(columns, ["query_id", "vec_id", "score"]))
    return pa.concat_tables(hits)


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return the top k distinct hits per query. Tasks prune lower-ranked hits before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k).distinct()
