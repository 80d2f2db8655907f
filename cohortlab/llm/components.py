"""Distributed connected components using randomised graph contraction.

In each iteration, every task contracts its edges into star graphs. When tasks assign a node to
different centres, edges between those centres form the smaller graph for the next iteration.
Centres are chosen at random, so even a long chain shrinks by a constant factor per iteration.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.arrays import mix64
from cohortlab.runtime.joins import attach
from cohortlab.runtime.workspace import checkpoint, checkpoint_with_metrics

LINKS_IN_MEMORY = 1 << 20

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, component_id`` for edges ``a, b``; the ID is the smallest reachable node."""
    # Checkpoint the input: a retried task may connect the same nodes with different edges.
    edges_df = checkpoint(edges_df)
    levels: list[DataFrame] = []
    while True:
        star_edges_df = checkpoint(_to_star_edges(edges_df, seed=len(levels)))
        levels.append(
            star_edges_df.groupBy("node").agg(F.min("centre").alias("parent"))
        )
        conflicts_df = star_edges_df.join(levels[-1], "node").where("centre != parent")
        edges_df, metrics = checkpoint_with_metrics(
            conflicts_df.selectExpr("centre AS a", "parent AS b").distinct(),
            n_links=F.count("*"),
        )
        if not metrics["n_links"]:
            break

    roots_df = levels.pop()
    for level_df in reversed(levels):
        parent_roots_df = roots_df.selectExpr("node AS parent", "parent AS root")
        joined_df = attach(
            level_df, parent_roots_df, ["parent"], salt_by=["node"], how="left"
        )
        roots_df = joined_df.select(
            "node", F.coalesce("root", "parent").alias("parent")
        )
    roots_df = checkpoint(roots_df)
    labels_df = roots_df.groupBy("parent").agg(F.min("node").alias("component_id"))
    return attach(roots_df, labels_df, ["parent"], salt_by=["node"]).select(
        "node", "component_id"
    )


def merge_edges(edge_batches: Iterable[Edges], seed: int = 0) -> Iterator[Edges]:
    """Contract a stream of edges into star graphs ``(nodes, centres)``, preserving connectivity."""
    buffer: list[Edges] = []
    n_buffered = 0
    for batch in edge_batches:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= LINKS_IN_MEMORY:
            yield _contract_edges(buffer, seed)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _contract_edges(buffer, seed)


def _to_star_edges(edges_df: DataFrame, seed: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            (batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches
        )
        for nodes, centres in merge_edges(edge_batches, seed):
            yield pa.record_batch({"node": nodes, "centre": centres})

    symmetric_df = edges_df.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    partitioned_df = symmetric_df.hint("rebalance", "a").sortWithinPartitions("a")
    return partitioned_df.mapInArrow(contract_partition, "node long, centre long")


def _contract_edges(edge_batches: list[Edges], seed: int) -> Edges:
    nodes, endpoints = np.unique(
        np.concatenate(edge_batches, axis=1), return_inverse=True
    )
    order = np.argsort(mix64(mix64(nodes.view(np.uint64)) + np.uint64(seed)))
    nodes = nodes[order]
    endpoints = np.argsort(order)[endpoints].reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]
