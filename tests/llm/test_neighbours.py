import re

import numpy as np
import pandas as pd
import pytest

from lateboard.llm import queries
from lateboard.llm.centroids import CentroidGraph, fit_balanced_centroids
from lateboard.llm.neighbours import ProbeLimits, VectorIndex
from lateboard.workspace import create_small_dataframe

RNG = np.random.default_rng(2)
CLUSTERED_VECTORS = (
    RNG.normal(size=(30, 12))[RNG.integers(30, size=3000)]
    + RNG.normal(0, 0.4, (3000, 12))
).astype("f4")


def make_embeddings(spark, vectors):
    return create_small_dataframe(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )


def brute_force_knn(vectors, query_ids, k=10):
    vectors = np.array(vectors, "f4").astype(float)
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(neighbour_ids[:k], start=1)
        )


def recall(actual, expected):
    pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    return np.mean([(query_id, vec_id) in pairs for query_id, _, vec_id, _ in expected])


def test_posting_lists_are_balanced_and_graph_search_finds_nearest_centroid():
    points = (
        CLUSTERED_VECTORS.astype(float)
        * np.where(np.arange(3000) % 3, 1, 0.01)[:, None]
    )
    graph = CentroidGraph.of(np.array([*fit_balanced_centroids(points, 100, RNG)]), RNG)
    assignments = [*graph.assign(points, replicas=4, boundary_ratio=1.2)]
    assert np.bincount([list_ids[0] for list_ids in assignments]).max() < 3 * 30
    assert {len(list_ids) for list_ids in assignments} == {1, 2, 3, 4}
    assert (
        np.mean(
            [
                graph.search(point, 8)[0][0] == list_ids[0]
                for point, list_ids in zip(points[:300], assignments)
            ]
        )
        > 0.98
    )


def test_tuned_search_probes_few_lists_and_reaches_90_percent_recall(spark):
    vectors = make_embeddings(spark, CLUSTERED_VECTORS.tolist())
    index = VectorIndex.build(vectors, list_size=30, sample_rows=1500)
    query_df = vectors.where("vec_id % 20 = 0")
    probe_limits = index.tune()
    assert probe_limits.beam <= 12 and index.entries.count() == 3000
    measured_recall = recall(
        index.search(query_df, reach=probe_limits).collect(),
        brute_force_knn(CLUSTERED_VECTORS, range(0, 3000, 20)),
    )
    assert (
        0.9
        <= measured_recall
        == pytest.approx(index.recall(query_df, reach=probe_limits))
    )


def test_exhaustive_search_matches_brute_force_with_tiling_duplicates_and_ties(
    spark, as_if_large
):
    points = [
        [5.0, 5.0] if i % 3 == 0 else point
        for i, point in enumerate(RNG.integers(1, 9, (240, 2)).tolist())
    ]
    vectors = make_embeddings(spark, points)
    index = VectorIndex.build(vectors, list_size=40)
    expected = list(brute_force_knn(points, range(240)))
    assert (
        sorted(
            index.search(vectors, reach=ProbeLimits(99, np.inf), tile_rows=25).collect()
        )
        == expected
    )
    assert sorted(index.exact_search(vectors, block_queries=100).collect()) == expected


def test_search_applies_partial_top_k_before_final_shuffle(spark, capsys):
    vectors = make_embeddings(spark, CLUSTERED_VECTORS[:40].tolist())
    VectorIndex.build(vectors).search(vectors, k=3, reach=ProbeLimits(1, 1.0)).explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"Exchange hashpartitioning\(query_id.*\n.*WindowGroupLimit.* 3, Partial", plan
    )


def test_search_skips_invalid_vectors_and_returns_full_results_with_low_probe_limits(
    spark,
):
    points = [[1.0, 0.0], [2.0, 0.0], [50.0, 1.0], [-0.0, 3e38]]
    invalid_points = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors = make_embeddings(spark, points + invalid_points)
    actual = VectorIndex.build(vectors, list_size=1).search(
        vectors, reach=ProbeLimits(1, 1.0)
    )
    assert sorted(actual.collect()) == list(brute_force_knn(points, range(4)))


def test_job_reaches_90_percent_recall_with_exact_distances(spark, medium_dir):
    embeddings = pd.read_parquet(f"{medium_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    vectors = np.stack(embeddings.embedding).astype(float)
    actual = queries.nearest_neighbours(spark, medium_dir).collect()
    expected = list(brute_force_knn(vectors, range(0, len(vectors), 100)))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    for row in actual:
        assert row.score == pytest.approx(
            np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id]), rel=1e-14
        )
