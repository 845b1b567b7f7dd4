import math
from fractions import Fraction

import numpy as np
import pytest

from lateboard.llm import queries
from lateboard.llm.mixing import TargetWeights, mix_sources, select_mixed_documents
from tests.llm.builders import make_documents


def earliest_deadline_first(weights, n_blocks):
    """Build a reference EDF schedule slot by slot, stopping when the selected source has no blocks left."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    n_scheduled = dict.fromkeys(weights, 0)
    schedule = []
    while True:
        released = [
            source
            for source in weights
            if math.floor(n_scheduled[source] / shares[source]) <= len(schedule)
        ]
        next_source = min(
            released,
            key=lambda source: math.ceil((n_scheduled[source] + 1) / shares[source]),
        )
        if n_scheduled[next_source] == n_blocks[next_source]:
            return schedule
        n_scheduled[next_source] += 1
        schedule.append(next_source)


def assert_fair(blocks):
    """Assert that each block has a unique slot between its release time and deadline.

    This keeps every source within one block of its target share throughout the schedule.
    """
    assert blocks.slot.between(blocks.release, blocks.deadline - 1).all()
    assert (np.abs(blocks.block - blocks.slot * blocks.target_weight) < 1).all()
    assert (
        np.abs(blocks.block + 1 - (blocks.slot + 1) * blocks.target_weight) < 1
    ).all()
    assert blocks.drop_duplicates(["source", "block"]).slot.is_unique


def test_schedule_matches_sequential_scheduler(spark, as_if_large):
    weights = {"web": 17, "books": 2, None: 2, "code": 1, "news": 1}
    n_blocks = {"web": 150, "books": 15, None: 30, "code": 9, "news": 40}
    sources = [source for source, count in n_blocks.items() for _ in range(count)]
    docs = make_documents(spark, ["four"] * len(sources), sources=sources)
    mixture = mix_sources(docs, TargetWeights({**weights, "absent": 9}), block_chars=4)

    assert_fair(mixture.toPandas())
    schedule = [row.source for row in select_mixed_documents(docs, mixture).collect()]
    assert schedule == earliest_deadline_first(weights, n_blocks)


def test_default_weights_downsample_dominant_source_without_stopping_at_tiny_source(
    spark,
):
    sources = ["hot"] * 3000 + ["a", "b", "c"] * 300 + ["tiny"]
    mixture = mix_sources(
        make_documents(spark, ["text"] * len(sources), sources=sources), block_chars=8
    ).toPandas()
    selected_counts = mixture.groupby("source").selected.sum()
    assert selected_counts["hot"] == pytest.approx(
        math.sqrt(3000 * len(sources) / 5), rel=0.02
    )
    assert selected_counts[["a", "b", "c"]].min() >= 296


def test_downsamples_dominant_source_among_thousands_of_small_sources(spark):
    sources = ["hot"] * 1500 + [f"site {i}" for i in range(3000)]
    mixture = mix_sources(
        make_documents(spark, ["text" * 26] * len(sources), sources=sources)
    ).toPandas()
    selected_docs = mixture[mixture.selected].sort_values(["slot", "lane_offset"])
    target_count = math.sqrt(1500 * len(sources) / 3001)
    # The last of a small source's eight blocks is partial, but counts as full when scheduling the dominant source.
    assert target_count <= (selected_docs.source == "hot").sum() <= target_count * 9 / 8
    assert (selected_docs.source != "hot").sum() == 3000
    assert mixture.groupby("source").target_weight.first().sum() == pytest.approx(1)
    assert_fair(mixture)


def test_unlisted_sources_are_scheduled_separately_and_end_mixture_when_exhausted(
    spark,
):
    n_blocks = {"hot": 400, "a": 30, "b": 15, "c": 4, "d": 1}
    sources = [source for source, count in n_blocks.items() for _ in range(count)]
    docs = make_documents(spark, ["four"] * len(sources), sources=sources)
    mixture = mix_sources(
        docs, TargetWeights({"hot": 0.5}, others=0.5), block_chars=4
    ).toPandas()
    schedule = mixture[mixture.selected].sort_values("slot").source.tolist()
    assert schedule == earliest_deadline_first({**n_blocks, "hot": 50}, n_blocks)


def test_schedule_spanning_multiple_tasks_matches_sequential_scheduler(spark):
    n_blocks = {f"site {rank}": 30_011 // rank**4 + 1 for rank in range(1, 14)}
    sources = [source for source, count in n_blocks.items() for _ in range(count)]
    docs = make_documents(spark, ["four"] * len(sources), sources=sources)
    mixture = mix_sources(docs, TargetWeights(n_blocks), block_chars=4).toPandas()
    assert_fair(mixture)
    assert mixture[mixture.selected].sort_values(
        "slot"
    ).source.tolist() == earliest_deadline_first(n_blocks, n_blocks)


@pytest.mark.parametrize("named, n_selected", [({"a": 0.5}, 2), ({"a": 0}, 0)])
def test_zero_weight_sources_are_not_scheduled(spark, named, n_selected):
    rows = mix_sources(
        make_documents(spark, [None, "", "x"], sources="aab"), TargetWeights(named)
    ).collect()
    assert (
        sum(row.selected for row in rows)
        == sum(row.slot is not None for row in rows)
        == n_selected
    )
    assert [row.size for row in rows] == [1, 1, 1]


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        TargetWeights({"a": -1})


def test_job_schedules_every_document_fairly(spark, medium_dir):
    mixture = queries.source_mixing(spark, medium_dir).toPandas()
    assert (
        mixture.doc_id.nunique()
        == len(mixture)
        == queries.read_documents(spark, medium_dir).count()
    )
    assert_fair(mixture)
    selected_by_source = mixture[mixture.selected].groupby("source")
    sizes = selected_by_source["size"].sum()
    np.testing.assert_allclose(
        sizes / sizes.sum(), selected_by_source.target_weight.first(), atol=0.01
    )
