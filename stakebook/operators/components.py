"""Connected components by recursive graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.operators.joins import skew_join
from stakebook.session import checkpoint

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _node_priority(nodes: np.ndarray, level: int) -> np.ndarray:
    """Return a unique pseudo-random priority per node, consistent across tasks but different at each level."""
    hashes = nodes.astype(np.uint64) + np.uint64(level)
    for _ in range(3):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * _HASH_MULTIPLIER
    return hashes


def min_component_labels(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its component. ``edges`` has shape (2, n)."""
    parent = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent


def _contract_partition(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    """Find the connected components within one partition and map each node to its local ``root``."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edges:
        return
    endpoints = np.concatenate(edges, axis=1).ravel()
    _, first_indices, node_indices = np.unique(
        _node_priority(endpoints, level), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    yield pa.record_batch(
        {
            "node": nodes,
            "root": nodes[
                min_component_labels(node_indices.reshape(2, -1), len(nodes))
            ],
        }
    )


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Label each ``node`` of an undirected graph with a ``component``, identified by one of its member nodes.

    ``edges`` has the bigint columns ``source`` and ``target``. Each task contracts its own partition, which adaptive
    query execution keeps at the advisory size even for high-degree nodes. Local components that share a node form a
    smaller graph, which is solved recursively. Roots are chosen by pseudo-random priority, so the graph shrinks by a
    constant factor per level regardless of its diameter.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    local_components = checkpoint(
        symmetric_edges.hint("rebalance", "source").mapInArrow(
            partial(_contract_partition, level=level), "node bigint, root bigint"
        )
    )
    min_roots = local_components.groupBy("node").agg(F.min("root").alias("home"))
    contracted_edges = (
        skew_join(local_components, min_roots, "node")
        .where("root != home")
        .selectExpr("root AS source", "home AS target")
    )
    contracted_edges = checkpoint(contracted_edges.distinct())
    if contracted_edges.isEmpty():
        return min_roots.withColumnRenamed("home", "component")
    root_components = connected_components(
        contracted_edges, level + 1
    ).withColumnRenamed("node", "home")
    labelled = skew_join(min_roots, root_components, "home", "left")
    return checkpoint(
        labelled.selectExpr("node", "coalesce(component, home) AS component")
    )
