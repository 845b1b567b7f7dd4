"""Approximate nearest neighbour search over balanced posting lists (Chen et al., 2021).

Each vector is assigned to its nearest centroid and replicated to those that are nearly as close. A query traverses
the centroid graph, keeps the centroids within a ratio of the nearest one's distance, and probes their posting lists.

Vector and query DataFrames have ``vec_id`` and ``embedding``; other columns are ignored. A vector is excluded
if it is null or zero, has a null or non-finite component, or differs in dimension from most indexed vectors.
Null and duplicate ids are handled by :func:`~lateboard.llm.corpus.deduplicate_by_id`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateboard.llm.centroids import (
    MAX_MATRIX_CELLS,
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from lateboard.llm.corpus import deduplicate_by_id
from lateboard.operators.columns import union_all
from lateboard.operators.lookups import KEY_ROWS, join_lookup
from lateboard.workspace import (
    materialize,
    create_small_dataframe,
    materialize_as_parquet,
)

# A posting list with more vectors or queries than this is split into tiles that can run in separate tasks.
TILE_ROWS = 4096

# Duplicate vectors are identified by a 128-bit digest, to avoid shuffling the embeddings.
_DIGEST_COLUMNS = ["digest_0", "digest_1"]
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score double"


class ProbeLimits(NamedTuple):
    """A query probes at most ``beam`` lists, whose centroids are within ``ratio`` times the nearest one's distance."""

    beam: int
    ratio: float


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index. ``entries`` has one row per valid vector with its ``lists``; ``graph`` is None if empty."""

    entries: DataFrame
    graph: Broadcast | None
    dimensions: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        list_size: int = 64,
        replicas: int = 6,
        boundary_ratio: float = 1.1,
        max_lists: int = 8192,
        sample_rows: int = 131_072,
        seed: int = 0,
    ) -> VectorIndex:
        """Fit centroids on at most ``sample_rows`` vectors, then index all valid vectors.

        There is one centroid per ``list_size`` vectors, up to ``max_lists``.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        dimension_counts = valid_vectors.groupBy(
            F.size("embedding").alias("length")
        ).count()
        dimensions, n_vectors = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        valid_vectors = valid_vectors.where(F.size("embedding") == dimensions)
        if not n_vectors:
            return cls(valid_vectors, None, dimensions)

        sample = _table_to_matrix(
            _sample_vectors(valid_vectors, sample_rows, n_vectors, seed)
        )
        rng = np.random.default_rng(seed)
        centroids = fit_balanced_centroids(
            sample, min(-(-n_vectors // list_size), max_lists, len(sample)), rng
        )
        graph = vectors.sparkSession.sparkContext.broadcast(
            tuple(CentroidGraph.of(np.array([*centroids]), rng))
        )

        @F.arrow_udf("array<int>")
        def assign_lists(embeddings: pa.Array) -> pa.Array:
            assignments = CentroidGraph(*graph.value).assign(
                _embeddings_to_matrix(embeddings), replicas, boundary_ratio
            )
            return pa.array(assignments, pa.list_(pa.int32()))

        digest = {
            name: F.xxhash64(F.lit(salt), "embedding")
            for salt, name in enumerate(_DIGEST_COLUMNS)
        }
        return cls(
            materialize_as_parquet(
                valid_vectors.withColumns(
                    {"lists": assign_lists("embedding"), **digest}
                )
            ),
            graph,
            dimensions,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        reach: ProbeLimits | None = None,
        tile_rows: int = TILE_ROWS,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query.

        Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the distance as ``score``. Distances are
        Euclidean, in double precision, and ties go to the lower id. The vector with the query's own id is
        excluded. A query gets ``k`` rows if there are enough candidates. ``reach`` defaults to the result of
        :meth:`tune`.
        """
        if self.graph is None:
            return create_small_dataframe(queries.sparkSession, [], _RANKED_SCHEMA)
        # At most k + 1 copies of a vector are needed: k neighbours plus the query itself.
        entries = _limit_duplicates(self.entries, k + 1)
        probes = materialize_as_parquet(
            self._with_lists(
                self._as_queries(queries), entries, k, reach or self.tune(k)
            )
        )

        list_probes, postings = (
            df.withColumn("list", F.explode("lists")) for df in (probes, entries)
        )
        n_tiles = F.ceil(F.count("*") / tile_rows)
        tile_counts = list_probes.groupBy("list").agg(n_tiles.alias("n_rows"))
        tile_counts = materialize(
            tile_counts.join(
                postings.groupBy("list").agg(n_tiles.alias("n_columns")), "list"
            )
        )

        def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
            tile_exprs = (
                f"pmod(xxhash64(vec_id), n_{hash_axis}s) AS {hash_axis}",
                f"explode(sequence(0, n_{replica_axis}s - 1)) AS {replica_axis}",
            )
            return df.join(F.broadcast(tile_counts), "list").selectExpr(
                "vec_id", "embedding", "list", *tile_exprs
            )

        def search_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return pa.table(_find_k_nearest(tile_queries, candidates, k))

        tile_key = ("list", "row", "column")
        cogrouped = (
            assign_tiles(list_probes, "row", "column")
            .groupBy(*tile_key)
            .cogroup(assign_tiles(postings, "column", "row").groupBy(*tile_key))
        )
        return _rank_candidates(
            cogrouped.applyInArrow(search_tile, _CANDIDATE_SCHEMA), k
        )

    def exact_search(
        self, queries: DataFrame, k: int = 10, block_queries: int = 10_000
    ) -> DataFrame:
        """Run an exact, brute-force :meth:`search`, scanning all vectors once per roughly ``block_queries`` queries."""
        valid_queries = materialize_as_parquet(self._as_queries(queries))
        n_blocks = valid_queries.count() // block_queries + 1
        blocks = (
            valid_queries.where(F.pmod(F.xxhash64("vec_id"), n_blocks) == block_id)
            for block_id in range(n_blocks)
        )
        return union_all(
            [
                materialize_as_parquet(self._brute_force(block.toArrow(), k))
                for block in blocks
            ]
        )

    def recall(
        self, queries: DataFrame, k: int = 10, reach: ProbeLimits | None = None
    ) -> float:
        """Return the fraction of true neighbours that :meth:`search` finds, or 1 if there are none."""
        retrieved = self.search(queries, k, reach).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        joined = self.exact_search(queries, k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return joined.selectExpr("nvl(avg(nvl(found, 0)), 1)").first()[0]

    def tune(
        self, k: int = 10, recall: float = 0.98, trial_queries: int = 100, seed: int = 1
    ) -> ProbeLimits:
        """Return the smallest probe limits that achieve the target ``recall`` on a sample of the indexed vectors."""
        if self.graph is None:
            return ProbeLimits(1, 1.0)
        sample_queries = _sample_vectors(
            self.entries, trial_queries, self.entries.count(), seed
        )
        true_neighbours = self.entries.join(
            F.broadcast(self._brute_force(sample_queries, k)), "vec_id"
        )
        ground_truth = true_neighbours.select("query_id", "lists").collect()

        graph, beam = CentroidGraph(*self.graph.value), 8
        while True:
            ratios = {}
            for query_id, query in zip(
                sample_queries["vec_id"].to_pylist(), _table_to_matrix(sample_queries)
            ):
                list_ids, distances = graph.search(query, beam)
                ratios[query_id] = dict(
                    zip(list_ids.tolist(), _distance_ratios(distances))
                )
            required_ratios = [
                min(ratios[query_id].get(list_id, np.inf) for list_id in list_ids)
                for query_id, list_ids in ground_truth
            ]
            ratio = float(
                np.quantile(required_ratios or [1.0], recall, method="higher")
            )
            if ratio < np.inf or beam >= len(graph.centroids):
                return ProbeLimits(beam, ratio)
            beam += beam // 2

    def _as_queries(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).where(
            F.size("embedding") == self.dimensions
        )

    def _with_lists(
        self, queries: DataFrame, entries: DataFrame, k: int, reach: ProbeLimits
    ) -> DataFrame:
        """Add the ``lists`` to probe: those within ``reach``, plus any more needed to cover ``k`` other vectors."""
        broadcast_graph = self.graph
        primary_counts = dict(entries.groupBy(F.col("lists")[0]).count().collect())
        sizes = np.array(
            [
                primary_counts.get(list_id, 0)
                for list_id in range(len(broadcast_graph.value[0]))
            ]
        )

        def select_lists(query: np.ndarray, beam: int) -> np.ndarray:
            list_ids, distances = CentroidGraph(*broadcast_graph.value).search(
                query, beam
            )
            if sizes[list_ids].sum() <= k and beam < len(sizes):
                return select_lists(query, 2 * beam)
            return list_ids[
                (_distance_ratios(distances) <= reach.ratio)
                | (np.cumsum(sizes[list_ids]) - sizes[list_ids] <= k)
            ]

        @F.arrow_udf("array<int>")
        def select_lists_udf(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                (
                    select_lists(query, reach.beam)
                    for query in _embeddings_to_matrix(embeddings)
                ),
                pa.list_(pa.int32()),
            )

        return queries.withColumn("lists", select_lists_udf("embedding"))

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        broadcast_queries = self.entries.sparkSession.sparkContext.broadcast(queries)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _find_k_nearest(broadcast_queries.value, batch, k) for batch in batches
            )

        return _rank_candidates(
            self.entries.select("vec_id", "embedding").mapInArrow(
                search_batches, _CANDIDATE_SCHEMA
            ),
            k,
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = (
        dict(vectors.select("embedding").dtypes).get("embedding") == "array<float>"
    )
    embedding = (
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("embedding")
    )
    deduplicated = deduplicate_by_id(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), embedding),
        "vec_id",
    )
    # Spark orders NaN above infinity, and a null component makes the condition null, so both are filtered out.
    return deduplicated.where(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )


def _limit_duplicates(entries: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` lowest ids per group of identical vectors. No task shuffles more ids per group."""
    hot_keys = (
        entries.groupBy(*_DIGEST_COLUMNS)
        .agg(F.count("*").alias(KEY_ROWS))
        .where(F.col(KEY_ROWS) > max_copies)
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy(*_DIGEST_COLUMNS).orderBy("vec_id"))
        .alias("place")
    )
    cutoffs = entries.select(
        *_DIGEST_COLUMNS, F.col("vec_id").alias("last_id"), rank
    ).where(F.col("place") == max_copies)
    entries_with_cutoffs = join_lookup(
        entries,
        materialize_as_parquet(hot_keys.join(cutoffs.drop("place"), _DIGEST_COLUMNS)),
        _DIGEST_COLUMNS,
        ids=["vec_id"],
    )
    return entries_with_cutoffs.where("last_id IS NULL OR vec_id <= last_id").drop(
        "last_id"
    )


def _sample_vectors(
    vectors: DataFrame, sample_size: int, n_vectors: int, seed: int
) -> pa.Table:
    """Sample at most ``sample_size`` rows, prefiltering by hash so that each task contributes few to the sort."""
    sample_key = F.xxhash64(F.lit(seed), "vec_id") / 2.0**64 + 0.5
    prefiltered = vectors.select("vec_id", "embedding").where(
        sample_key <= (1.1 * sample_size + 50) / n_vectors
    )
    return prefiltered.orderBy(sample_key, "vec_id").limit(sample_size).toArrow()


def _embeddings_to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def _table_to_matrix(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _embeddings_to_matrix(vectors["embedding"])


def _distance_ratios(distances: np.ndarray) -> np.ndarray:
    """Divide distances by the smallest nonzero one, since the query may coincide with a centroid."""
    return distances / distances[distances > 0].min(initial=np.inf)


def _find_k_nearest(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Find each query's ``k`` nearest candidates, pruning with a matrix product before computing exact distances."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    results = [(query_ids[:0], vec_ids[:0], np.empty(0))]
    if len(query_ids) and len(vec_ids):
        query_matrix = _table_to_matrix(queries)
        candidate_matrix = _table_to_matrix(candidates)
        tolerance = 1e-12 * (
            (query_matrix**2).sum(axis=1).max()
            + (candidate_matrix**2).sum(axis=1).max()
        )
        # Keep k + 1 candidates, since the query itself may be among them.
        kth = min(k, len(vec_ids) - 1)
        for offset, approx_distances in squared_distances(
            query_matrix, candidate_matrix
        ):
            rows, columns = np.nonzero(
                approx_distances
                <= np.partition(approx_distances, kth, axis=1)[:, [kth]] + tolerance
            )
            is_not_self = query_ids[rows + offset] != vec_ids[columns]
            rows, columns = rows[is_not_self] + offset, columns[is_not_self]
            chunks = np.array_split(
                np.arange(len(rows)),
                len(rows) * query_matrix.shape[1] // MAX_MATRIX_CELLS + 1,
            )
            scores = np.concatenate(
                [
                    np.linalg.norm(
                        query_matrix[rows[chunk]] - candidate_matrix[columns[chunk]],
                        axis=1,
                    )
                    for chunk in chunks
                ]
            )
            top_k = np.lexsort((vec_ids[columns], scores, rows))[
                np.arange(len(rows)) - np.searchsorted(rows, rows) < k
            ]
            results.append(
                (query_ids[rows[top_k]], vec_ids[columns[top_k]], scores[top_k])
            )
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct candidates for each query.

    A vector found in several lists gets a single dense rank, so each task can apply the limit before the shuffle.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
        .distinct()
    )
