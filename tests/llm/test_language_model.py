import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from lateboard.llm import language_model, queries
from lateboard.llm.bloom_filter import (
    DEQUANTISED_COUNTS,
    LevelCache,
    build_shard,
    probe_levels,
    quantise,
)
from lateboard.llm.language_model import LanguageModel
from lateboard.llm.text import RaggedArray
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    read_document_texts,
    split_words,
)

START, END = " start", " end"


def make_counting_text(seed: int) -> str:
    """Generate mostly consecutive numbers, so that each token is predictable from its context."""
    rng, number = random.Random(seed), seed
    return " ".join(
        str(number := (number + rng.choice([1, 1, 1, 1, 7])) % 50) for _ in range(100)
    )


TRAINING_TEXTS = [*EDGE_CASE_TEXTS, *map(make_counting_text, range(200))]
EVAL_TEXTS = [
    make_counting_text(999),
    " ".join(reversed(make_counting_text(999).split())),
    "unseen words only",
    *EDGE_CASE_TEXTS,
]


def ngrams(text, n):
    tokens = [*[START] * (n - 1), *split_words(text), END]
    return list(zip(*(tokens[offset:] for offset in range(n))))


def compute_exact_scores(training_texts, texts, order):
    """Compute reference scores by applying the model's formula to exact n-gram counts."""
    counts = Counter(
        ngram
        for text in training_texts
        for n in range(1, order + 1)
        for ngram in ngrams(text, n)
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )
    counts.update({(START,) * n: len(training_texts) for n in range(1, order)})

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / smoothed_total
        context_count = counts[ngram[:-1]]
        weight = 0.5 * context_count / (context_count + 100)
        return weight * counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * compute_probability(ngram[1:])

    return [
        sum(math.log10(compute_probability(ngram)) for ngram in ngrams(text, order))
        for text in texts
    ]


def count_known_tokens(training_texts, texts):
    vocabulary = {token for text in training_texts for token in ngrams(text, 1)}
    return [sum(token in vocabulary for token in ngrams(text, 1)) for text in texts]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_documents(spark, TRAINING_TEXTS), order=3)


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    (keys, absent_keys), counts = rng.integers(
        2**64, size=(2, 50_000), dtype=np.uint64
    ), rng.zipf(1.8, 50_000)
    shard = build_shard(keys, counts)
    shards = RaggedArray(shard, np.array([0, len(shard)]))
    level_errors = probe_levels(shards, keys) - quantise(counts)
    assert level_errors.min() == 0
    assert (
        max((level_errors > 0).mean(), (probe_levels(shards, absent_keys) > 0).mean())
        < 0.015
    )
    np.testing.assert_allclose(DEQUANTISED_COUNTS[quantise(counts)], counts, rtol=0.23)


@pytest.mark.parametrize("n_slots", [1, 50, 1 << 16])
def test_cached_levels_match_bloom_filter_despite_slot_collisions(n_slots):
    rng = np.random.default_rng(0)
    keys = np.append(np.uint64(0), rng.integers(2**64, size=2_000, dtype=np.uint64))
    shard = build_shard(keys[:1_500], rng.zipf(1.5, 1_500))
    shards = RaggedArray(shard, np.array([0, len(shard)]))
    cache = LevelCache(shards, n_slots)
    for lookup_keys in (keys[:1], *rng.choice(keys, (5, 3_000)), keys[:0], keys):
        np.testing.assert_array_equal(
            cache.levels_of(lookup_keys), probe_levels(shards, lookup_keys)
        )


def test_scores_approximate_exact_scores_and_depend_on_word_order(spark, model):
    rows = collect_sorted_by_id(model.score(make_documents(spark, EVAL_TEXTS)))
    for row, exact_score in zip(
        rows, compute_exact_scores(TRAINING_TEXTS, EVAL_TEXTS, order=3), strict=True
    ):
        assert row.score == pytest.approx(exact_score, abs=0.1 * row.n_tokens)
    assert 3 * rows[0].perplexity < rows[1].perplexity < rows[2].perplexity


def test_scores_are_unchanged_when_filter_is_too_large_to_broadcast(
    spark, as_if_large, model
):
    docs = make_documents(spark, EVAL_TEXTS)
    assert_same_rows(
        model.score(docs, broadcast_bytes=0), model.score(docs), tolerance=0
    )


def test_scores_are_unchanged_with_many_blocks_and_replicated_shards(
    spark, model, monkeypatch
):
    monkeypatch.setattr(language_model, "COUNTING_BYTES", 500)
    monkeypatch.setattr(language_model, "VALUES_PER_SHARD", 40)
    docs = make_documents(spark, EVAL_TEXTS * 6)
    assert_same_rows(
        model.score(docs, broadcast_bytes=0), model.score(docs), tolerance=0
    )


def test_sharded_scoring_handles_empty_input(spark, model):
    assert model.score(make_documents(spark, []), broadcast_bytes=0).collect() == []


@pytest.mark.parametrize("common_tokens", [1, 60, 1 << 22])
def test_baseline_is_exact_regardless_of_broadcast_size(spark, model, common_tokens):
    rows = collect_sorted_by_id(
        model.baseline(make_documents(spark, EVAL_TEXTS), common_tokens)
    )
    assert [row.n_known for row in rows] == count_known_tokens(
        TRAINING_TEXTS, EVAL_TEXTS
    )
    assert [row.base_score for row in rows] == pytest.approx(
        compute_exact_scores(TRAINING_TEXTS, EVAL_TEXTS, order=1), rel=1e-12
    )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = LanguageModel.fit(make_documents(spark, []))
    docs = make_documents(spark, ["some words"])
    assert model.score(docs).join(model.baseline(docs), "doc_id").collect() == [
        (0, 3, 0.0, 1.0, 0, 0.0)
    ]


def test_job_excludes_held_out_documents_from_training(spark, medium_dir):
    texts, scores = (
        read_document_texts(medium_dir),
        queries.language_model_scores(spark, medium_dir).toPandas(),
    )
    scores = scores.sort_values("doc_id")
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores.doc_id]
    training_texts = [
        text
        for text, is_held_out in zip(texts, held_out, strict=True)
        if not is_held_out
    ]
    assert scores.held_out.tolist() == held_out
    assert scores.n_tokens.tolist() == [len(split_words(text)) + 1 for text in texts]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert scores.n_known.tolist() == count_known_tokens(training_texts, texts)
    np.testing.assert_allclose(
        scores.base_score,
        compute_exact_scores(training_texts, texts, order=1),
        rtol=1e-12,
    )
    # Quantisation changes the ratio of two counts by at most one level, a factor of 1.5.
    errors = (
        scores.score - compute_exact_scores(training_texts, texts, order=2)
    ).abs() / scores.n_tokens
    assert errors.median() < 0.03 and errors[scores.n_tokens > 20].max() < math.log10(
        1.5
    )
