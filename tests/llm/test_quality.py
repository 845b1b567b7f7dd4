import codecs
import math
import random
import string
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from lateboard.llm import queries
from lateboard.llm.quality import (
    N_COMMON_WORDS,
    fit_references,
    jensen_shannon,
    evaluate_quality,
)
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents,
    evaluate_on_texts,
    make_text,
    read_document_texts,
    split_words,
)


def brute_force_quality_metrics(text):
    words = split_words(text, fold_case=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    """Fit references on a corpus with 20% low-quality documents, which the fit must exclude."""
    texts = [
        make_text(300, seed) if seed % 5 else " | ".join(make_text(300, seed).split())
        for seed in range(30)
    ]
    return fit_references(
        make_documents(spark, [*texts, "too few"], langs=[*["en"] * 30, "xx"])
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon(np.array([[2, 0], [0, 5], [1, 1]]), np.array([7, 0]))
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_metrics_match_brute_force_and_only_base_rules_apply_without_references(
    spark, small_dir
):
    half_repeated = [
        f"{'a b c ' * 10}{' '.join(map(str, range(count)))}" for count in (29, 30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c A b c <#>",
        *half_repeated,
        make_text(49, 1),
        make_text(50, 1),
        *read_document_texts(small_dir),
    ]
    results = evaluate_on_texts(
        spark, [*texts, make_text(250_000, 1)], evaluate_quality("text", [])
    )
    assert [result[:6] for result in results] == [
        *map(brute_force_quality_metrics, texts),
        brute_force_quality_metrics(make_text(250_000, 1)),
    ]
    assert all(
        result.kept != result.base_failed and result.word_distance is None
        for result in results
    )


def test_low_quality_text_is_rejected_with_expected_reason(spark, references):
    text = make_text(400, 99)
    # The corruptions are synthetic.
    reasons = {
        text: None,
        make_text(50, 98): None,
        text.upper(): "characters",
        " | ".join(text.split()): "characters",
        " ".join(map(str, range(400))): "characters",
        "\n".join(
            " ".join(word for word in line.split() if len(word) > 4)
            for line in text.splitlines()
        ): "words",
        text[:200]: "length",
        f"{text}\n{text}": "repetition",
    }
    assert [reference.lang for reference in references] == ["en"]
    assert [
        row.reason
        for row in evaluate_on_texts(
            spark, reasons, evaluate_quality("text", references)
        )
    ] == [*reasons.values()]


def caesar_shift(text, shift):
    """Apply a Caesar cipher to lowercase letters to simulate another language."""
    letters = string.ascii_lowercase
    return text.translate(str.maketrans(letters, letters[shift:] + letters[:shift]))


def test_gibberish_is_rejected_despite_unlabelled_mixed_language_rows(spark):
    mixed_language_texts = [
        caesar_shift(make_text(300, seed), 1 + seed % 4) for seed in range(16)
    ]
    docs = make_documents(
        spark,
        [*mixed_language_texts, *(make_text(300, seed) for seed in range(16, 46))],
        langs=[None] * 16,
    )
    references = fit_references(docs)
    # The gibberish is synthetic.
    gibberish = [codecs.encode(make_text(400, seed), "rot13") for seed in range(50, 60)]
    results = evaluate_on_texts(
        spark, [make_text(400, 99), *gibberish], evaluate_quality("text", references)
    )
    assert [result.reason for result in results] == [None, *["words"] * 10]
    assert [len(reference.words) for reference in references] == [N_COMMON_WORDS] * 2


def test_reference_without_frequent_words_applies_only_to_a_distinct_script(spark):
    # The gibberish and the ideograph sequences are synthetic.
    rng = random.Random(0)

    def make_gibberish(seed, letters):
        words = [word for word in make_text(600, seed).split() if len(word) > 4]
        return "".join(
            rng.choice(letters) if char.islower() else char for char in " ".join(words)
        )

    latin = string.ascii_lowercase
    ideographs = [chr(0x4E00 + offset) for offset in range(500)]
    texts = [
        make_gibberish(seed, letters)
        for letters in (latin, ideographs)
        for seed in range(6)
    ]
    docs = make_documents(
        spark,
        [*texts, *(make_text(300, seed) for seed in range(30))],
        langs=[*[None] * 6, *["zh"] * 6],
    )
    quality_col = evaluate_quality("text", fit_references(docs))
    results = evaluate_on_texts(
        spark, [make_gibberish(9, latin), make_gibberish(9, ideographs)], quality_col
    )
    assert [(row.closest_lang, row.reason) for row in results] == [
        ("en", "words"),
        ("zh", None),
    ]


def test_job_matches_quality_labels(spark, medium_dir):
    results = (
        queries.quality_rules(spark, medium_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{medium_dir}/labels.parquet"))
    )
    assert not results.kept[results.base_failed].any()
    pass_rates = results[~results.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
