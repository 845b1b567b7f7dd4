"""The in-memory part of a vector index, loaded by every task: centroids and their search graph."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Distance matrices are computed in chunks of this many cells.
MAX_MATRIX_CELLS = 1 << 21

_EDGES_PER_CENTROID = 16
_BISECTION_STEPS = 8


def squared_distances(
    rows: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the squared distance matrix as (row offset, chunk) pairs. Values are subject to rounding error."""
    chunk_size = max(MAX_MATRIX_CELLS // len(columns), 1)
    column_norms = (columns**2).sum(axis=1)
    for offset in range(0, len(rows), chunk_size):
        chunk = rows[offset : offset + chunk_size]
        yield offset, np.maximum(
            (chunk**2).sum(axis=1)[:, None] + column_norms - 2 * chunk @ columns.T, 0
        )


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the centroids of ``n_clusters`` equal-sized clusters, using bisecting k-means with fixed split sizes."""
    if n_clusters == 1:
        yield points.mean(axis=0)
        return
    split_index = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(_BISECTION_STEPS):
        lower, upper = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    yield from fit_balanced_centroids(lower, n_clusters // 2, rng)
    yield from fit_balanced_centroids(upper, n_clusters - n_clusters // 2, rng)


class CentroidGraph(NamedTuple):
    """A navigable small world graph (Malkov et al., 2014). A centroid's index is its posting list id."""

    centroids: np.ndarray
    links: list[np.ndarray]

    @classmethod
    def of(cls, centroids: np.ndarray, rng: np.random.Generator) -> CentroidGraph:
        """Build the graph by inserting centroids in random order and linking each to its nearest predecessors.

        Early insertions create the long-range edges, and the graph is always connected.
        """
        centroids = rng.permutation(np.unique(centroids, axis=0))
        links: list[list[int]] = [[] for _ in centroids]
        for offset, distances in squared_distances(centroids, centroids):
            for node, row in enumerate(distances, start=offset):
                for predecessor in np.argsort(row[:node])[
                    :_EDGES_PER_CENTROID
                ].tolist():
                    links[node].append(predecessor)
                    links[predecessor].append(node)
        return cls(centroids, [np.array(neighbours, np.int32) for neighbours in links])

    def search(
        self, query: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find up to ``beam_width`` approximate nearest centroids with a best-first search.

        Returns their indices and distances, nearest first.
        """
        visited = np.zeros(len(self.centroids), bool)
        frontier: list[tuple[float, int]] = []
        best: list[tuple[float, int]] = []
        to_visit = np.zeros(1, np.int32)
        while True:
            visited[to_visit] = True
            for distance, node in zip(
                ((self.centroids[to_visit] - query) ** 2).sum(axis=1).tolist(),
                to_visit.tolist(),
            ):
                if len(best) < beam_width or distance < -best[0][0]:
                    heapq.heappush(frontier, (distance, node))
                    (heapq.heappush if len(best) < beam_width else heapq.heapreplace)(
                        best, (-distance, node)
                    )
            if not frontier or frontier[0][0] > -best[0][0]:
                break
            neighbours = self.links[heapq.heappop(frontier)[1]]
            to_visit = neighbours[~visited[neighbours]]
        negated_distances, nodes = zip(*sorted(best, reverse=True))
        return np.array(nodes, np.int32), np.sqrt(np.abs(negated_distances))

    def assign(
        self, vectors: np.ndarray, replicas: int, boundary_ratio: float
    ) -> Iterator[np.ndarray]:
        """Yield up to ``replicas`` posting list ids for each vector, nearest centroid first.

        A centroid is included only if its distance is at most ``boundary_ratio`` times that of the nearest.
        """
        k = min(replicas, len(self.centroids))
        for _, distances in squared_distances(vectors, self.centroids):
            nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
            nearest = np.take_along_axis(
                nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
            )
            top_distances = np.take_along_axis(distances, nearest, 1)
            for list_ids, is_close in zip(
                nearest.astype(np.int32),
                top_distances <= boundary_ratio**2 * top_distances[:, :1],
            ):
                yield list_ids[is_close]
