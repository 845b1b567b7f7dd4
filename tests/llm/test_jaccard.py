import random
from itertools import combinations

import pytest

from lateboard.llm import jaccard, queries
from lateboard.llm.jaccard import JaccardJoin
from tests.comparison import assert_same_rows, run_sql
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_text,
    split_words,
)


def shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard(texts, width, threshold_percent):
    """Return the shingle sets, the intersection size of each linked pair, and each text's connected component."""
    shingle_sets = [shingles(text, width) for text in texts]
    links = {
        (a, b): len(x & y)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    }
    components = list(range(len(texts)))
    for a, b in links:
        min_id, max_id = sorted((components[a], components[b]))
        components = [
            min_id if component == max_id else component for component in components
        ]
    return shingle_sets, links, components


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["x", "y", "", f"new{rng.random()}"])
    return " ".join(words)


def make_edge_case_corpus() -> list[str | None]:
    """Generate near-threshold clusters, a transitive chain, duplicates, boilerplate and tiny-vocabulary texts."""
    rng = random.Random(4)
    tokens = [f"w{i}" for i in range(200)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            apply_random_edits(make_text(length, length), rng.randrange(1, 5), rng)
            for length in (60, 110, 200)
            for _ in range(45)
        ),
        *(" ".join(tokens[start : start + 49]) for start in range(0, 150, 5)),
        *[make_text(30, 1), make_text(30, 1).upper()] * 20,
        *(
            f"{make_text(80, 2)} {make_text(length, length + 500)}"
            for length in range(5, 25)
        ),
        *(" ".join(rng.choices("ab", k=rng.randrange(3, 70))) for _ in range(70)),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "width, percent, hot_documents", [(5, 80, 1000), (5, 80, 8), (3, 60, 30)]
)
def test_links_and_components_match_brute_force(
    spark, as_if_large, monkeypatch, width, percent, hot_documents
):
    monkeypatch.setattr(jaccard, "_TILE_DOCUMENTS", 7)
    texts = make_edge_case_corpus()
    shingle_sets, links, components = brute_force_jaccard(texts, width, percent)
    join = JaccardJoin.of(make_documents(spark, texts), width, percent, hot_documents)

    representatives = [
        shingle_sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingle_sets)
    ]
    assert collect_sorted_by_id(join.components()) == list(
        zip(range(len(texts)), map(len, shingle_sets), components, representatives)
    )
    representative_links = {
        pair: n_common
        for pair, n_common in links.items()
        if {*pair} <= {*representatives}
    }
    assert {
        (link.a, link.b): link.n_common for link in join.links().collect()
    } == representative_links


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    rng = random.Random(5)
    texts = [apply_random_edits(make_text(300, 0), 2, rng) for _ in range(1500)]
    assert {
        row.component_id
        for row in JaccardJoin.of(make_documents(spark, texts)).components().collect()
    } == {0}
    assert sum(pair_counts) < 3 * len(texts)


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries.read_sql("jaccard_components"), medium_dir)
    assert_same_rows(queries.jaccard_components(spark, medium_dir), expected)
    assert expected["component_id"] != expected["representative"]
