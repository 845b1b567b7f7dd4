"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateboard.operators.lookups import KEY_ROWS, join_lookup
from lateboard.workspace import materialize

# Maximum number of edges that a task processes in memory at once.
EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges: DataFrame, batch_size: int = EDGES_PER_BATCH
) -> DataFrame:
    """Map each node to its ``root``, the minimum node in its component, given edges between ``a`` and ``b``.

    Root nodes get no row of their own. The number of iterations is logarithmic in the size of the
    graph, regardless of its diameter.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            edge_buffer = np.hstack(
                [edge_buffer, [batch["node"].to_numpy(), batch["root"].to_numpy()]]
            )
            while edge_buffer.shape[1] > batch_size:
                yield _contract_to_stars(edge_buffer[:, :batch_size])
                edge_buffer = edge_buffer[:, batch_size:]
        yield _contract_to_stars(edge_buffer)

    oriented_edges = edges.selectExpr(
        "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS root"
    )
    current_edges = materialize(oriented_edges.where("node != root").distinct())
    n_tasks = current_edges.count() // batch_size + 1
    current_edges = materialize(
        current_edges.coalesce(n_tasks).mapInArrow(
            contract_partition, "node long, root long"
        )
    )
    while n_tasks > 1 and not _is_star_forest(current_edges):
        current_edges = _small_star(_large_star(current_edges))
    return current_edges


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract a batch of edges into stars with the same connectivity, to reduce later iterations."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (unmerged := parent[endpoints[0]] != parent[endpoints[1]]).any():
        roots = parent[endpoints[:, unmerged]]
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    is_leaf = nodes != nodes[parent]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent][is_leaf]})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, root)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min("root").alias("lowest"), F.count("*").alias(KEY_ROWS)
    )
    return join_lookup(edges, materialize(min_neighbours), ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        "root > node"
    )
    return materialize(
        larger_neighbours.selectExpr(
            "root AS node", "least(node, lowest) AS root"
        ).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_edges = _with_min_neighbour(edges).selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return materialize(new_edges.distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("root").alias("lowest"), F.count("*").alias("degree"))
    )
    return degrees.where("lowest < node AND degree > 1").isEmpty()
