"""Text quality filters: minimum length, limited repetition, and similarity to typical prose in some language.

Similarity is measured by the Jensen-Shannon distance (0 to 1) between a text's histograms and a language's
reference histograms: one of character classes, and one of the most common words plus an "other" bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateboard.llm.corpus import MAX_LANGUAGES, aggregate_by_language, text_or_empty
from lateboard.llm.shards import count_hashes, shard_count
from lateboard.llm.text import (
    RaggedArray,
    find_sorted,
    hash_words,
    iter_blocks,
    measure_texts,
    text_bytes,
)
from lateboard.llm.text_measures import (
    CharacterClass,
    class_histograms,
    count_duplicate_lines,
    count_repeated_words,
)
from lateboard.workspace import materialize_as_parquet

N_COMMON_WORDS = 24
_BYTES_PER_DISTINCT_WORD = 10

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reason string, closest_lang string, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Filter thresholds. Short texts are noisier, so each squared distance limit grows by ``allowance / n_words``."""

    min_words: int = 50
    max_repeat_percent: int = 50
    class_distance: float = 0.17
    class_allowance: float = 1.25
    word_distance: float = 0.2
    word_allowance: float = 6.0

    def classes_too_far(self, distances: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return (
            distances**2
            > self.class_distance**2 + self.class_allowance / np.maximum(n_words, 1)
        )

    def words_too_far(self, distances: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return distances**2 > self.word_distance**2 + self.word_allowance / np.maximum(
            n_words, 1
        )


@dataclass(frozen=True)
class LanguageReference:
    """A language's typical character class proportions, and counts of its sorted ``words`` plus an "other" bucket."""

    lang: str
    class_shares: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray


def fit_references(
    docs: DataFrame,
    min_words: int = 50,
    min_documents: int = 5,
    thresholds: QualityThresholds = QualityThresholds(),
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` on all of its documents, treating a null language as ``und``.

    For robustness to noisy data, common words are ranked by document frequency and class shares are medians.
    Word counts use only texts whose character distribution is within ``thresholds`` of those medians, or all
    texts if none qualify. Languages with fewer than ``min_documents`` texts of at least ``min_words`` are skipped.
    """
    texts = docs.select(
        F.expr("coalesce(string(lang), 'und') AS lang"), text_or_empty().alias("text")
    )
    totals = aggregate_by_language(
        texts, F.sum(F.octet_length("text")).alias("n_bytes")
    )
    if not totals:
        return []
    indexed_texts = texts.withColumn(
        "lang", F.array_position(F.lit([row.lang for row in totals]), F.col("lang")) - 1
    )
    n_shards = shard_count(
        sum(row.n_bytes for row in totals) // _BYTES_PER_DISTINCT_WORD
    )
    words = _find_common_words(indexed_texts, len(totals), n_shards)

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            for lang in block["lang"].unique().to_pylist():
                group = block.filter(block["lang"].to_numpy() == lang)
                classes = _normalize_counts(
                    class_histograms(text_bytes(group["text"]))
                ).round(4)
                counts = _word_histograms(_word_keys(group["text"]), words[lang])
                profiles = pa.record_batch(
                    {
                        "lang": group["lang"],
                        "classes": list(classes),
                        "words": list(counts),
                    }
                )
                yield profiles.filter(counts.sum(axis=1) >= min_words)

    profiles = materialize_as_parquet(
        indexed_texts.mapInArrow(
            profile_batches, "lang long, classes array<double>, words array<long>"
        )
    )
    # Rounding keeps the shares low-cardinality, which bounds the aggregation state of the exact medians.
    medians = profiles.groupBy("lang").agg(
        F.count("*"),
        F.array(*(F.median(F.col("classes")[i]) for i in range(len(CharacterClass)))),
    )
    shares = {
        lang: np.array(median)
        for lang, count, median in medians.collect()
        if count >= min_documents
    }
    counts = _inlier_word_counts(profiles, shares, thresholds)
    return [
        LanguageReference(totals[lang].lang, shares[lang], words[lang], counts[lang])
        for lang in sorted(shares)
    ]


def evaluate_quality(
    text: Column | str,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> Column:
    """Return a struct of quality metrics for each text, computed without a shuffle:

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their characters, and symbols like ``#`` and ``|``;
    - ``n_dup_lines``, ``n_repeat_words``: counts of duplicates of earlier lines and of words in repeated trigrams;
    - ``base_failed``: whether the text is too short or too repetitive for its histograms to be meaningful;
    - ``kept``, ``reason``: whether it passed, and the first failed rule (length, repetition, characters or words);
    - ``closest_lang``, ``class_distance``, ``word_distance``: the nearest reference and the distances to it.

    Rows are evaluated independently, so null or duplicate ids, other columns and wrong language labels have no
    effect. Null text is treated as empty. Ties go to the first reference. With no references, the distances are
    null and only the length and repetition rules apply. A weak reference, whose words are too few or too rare to
    distinguish prose from gibberish, is only chosen if the text's character distribution fits no stronger one.
    """

    def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        encoded = text_bytes(texts)
        words = hash_words(texts, fold_case=False)
        classes = class_histograms(encoded)
        n_repeat_words = count_repeated_words(words)
        closest, distances, is_outlier = _compare_to_references(
            classes, _word_keys(texts), references, thresholds
        )
        failures = {
            "length": words.sizes < thresholds.min_words,
            "repetition": 100 * n_repeat_words
            > thresholds.max_repeat_percent * words.sizes,
            "characters": is_outlier[0],
            "words": is_outlier[1],
        }
        reasons = np.select(list(failures.values()), list(failures), "")
        return {
            "n_words": words.sizes,
            "word_chars": classes.sum(axis=1) - classes[:, CharacterClass.SPACE],
            "n_symbols": classes[:, CharacterClass.SYMBOL],
            "n_dup_lines": count_duplicate_lines(encoded),
            "n_repeat_words": n_repeat_words,
            "base_failed": failures["length"] | failures["repetition"],
            "kept": reasons == "",
            "reason": pa.array(reasons, mask=reasons == ""),
            "closest_lang": pa.array(closest, pa.string()),
            "class_distance": pa.array(distances[0], from_pandas=True),
            "word_distance": pa.array(distances[1], from_pandas=True),
        }

    return measure_texts(text, compute_metrics, _QUALITY_SCHEMA)


def jensen_shannon(histograms: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row's distribution and the reference."""
    p = _normalize_counts(histograms)
    q = _normalize_counts(reference)
    divergence = _entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2
    return np.sqrt(divergence.clip(0, 1))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)


def _entropy(probabilities: np.ndarray) -> np.ndarray:
    return -(
        probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
    ).sum(axis=-1)


def _word_histograms(words: RaggedArray, vocabulary: np.ndarray) -> np.ndarray:
    return RaggedArray(find_sorted(vocabulary, words.values), words.bounds).histograms(
        len(vocabulary) + 1
    )


def _compare_to_references(
    classes: np.ndarray,
    words: RaggedArray,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds,
) -> tuple[list[str | None], np.ndarray, np.ndarray]:
    """Return each text's closest language, its class and word distances, and whether each exceeds its threshold."""
    n_texts = len(classes)
    if not references:
        return (
            [None] * n_texts,
            np.full((2, n_texts), np.nan),
            np.zeros((2, n_texts), bool),
        )

    vocabulary = np.unique(
        np.concatenate([reference.words for reference in references])
    )
    known_words = words.where(find_sorted(vocabulary, words.values) < len(vocabulary))
    distances = np.empty((2, len(references), n_texts))
    for i, reference in enumerate(references):
        counts = _word_histograms(known_words, reference.words)
        counts[:, -1] += words.sizes - known_words.sizes
        distances[0, i] = jensen_shannon(classes, reference.class_shares)
        distances[1, i] = jensen_shannon(counts, reference.word_counts)

    is_outlier = np.array(
        [
            thresholds.classes_too_far(distances[0], words.sizes),
            thresholds.words_too_far(distances[1], words.sizes),
        ]
    )
    is_weak = np.array(
        [_is_weak_reference(reference, thresholds) for reference in references]
    )
    is_excluded = np.outer(is_weak, ~is_outlier[0, ~is_weak].all(axis=0))
    closest = np.where(is_excluded, np.inf, (distances**2).sum(axis=0)).argmin(axis=0)
    rows = np.arange(n_texts)
    return (
        [references[i].lang for i in closest],
        distances[:, closest, rows],
        is_outlier[:, closest, rows],
    )


def _is_weak_reference(
    reference: LanguageReference, thresholds: QualityThresholds
) -> bool:
    """Return whether the reference has too few common words, or a text of any length could pass with none of them."""
    oov_histogram = np.eye(len(reference.word_counts))[-1]
    distance = jensen_shannon(oov_histogram, reference.word_counts)
    return len(reference.words) < N_COMMON_WORDS or distance <= thresholds.word_distance


def _inlier_word_counts(
    profiles: DataFrame,
    class_shares: dict[int, np.ndarray],
    thresholds: QualityThresholds,
) -> dict[int, np.ndarray]:
    """Sum word counts per language, excluding character class outliers, where a symbol may outnumber all words."""

    def flag_outliers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in class_shares.keys() & batch["lang"].unique().to_pylist():
                group = batch.filter(batch["lang"].to_numpy() == lang)
                classes, words = (
                    group[name].flatten().to_numpy().reshape(len(group), -1)
                    for name in ("classes", "words")
                )
                is_outlier = thresholds.classes_too_far(
                    jensen_shannon(classes, class_shares[lang]), words.sum(axis=1)
                )
                yield pa.record_batch(
                    {
                        "lang": group["lang"],
                        "is_odd": is_outlier,
                        "words": group["words"],
                    }
                )

    flagged = profiles.mapInArrow(
        flag_outliers, "lang long, is_odd boolean, words array<long>"
    )
    counts = F.array_compact(
        F.array(*(F.sum(F.get("words", i)) for i in range(N_COMMON_WORDS + 1)))
    )
    totals = flagged.groupBy("lang", "is_odd").agg(counts.alias("counts"))
    return {
        lang: np.array(sums)
        for lang, sums in totals.groupBy("lang")
        .agg(F.min_by("counts", "is_odd"))
        .collect()
    }


def _word_keys(texts: pa.Array) -> RaggedArray:
    """Hash words to multiples of ``MAX_LANGUAGES``, so that a language index can be added to form a composite key."""
    words = hash_words(texts)
    return RaggedArray(words.values * np.uint64(MAX_LANGUAGES), words.bounds)


def _find_common_words(
    indexed_texts: DataFrame, n_langs: int, n_shards: int
) -> list[np.ndarray]:
    """Return the sorted keys of each language's top words by exact document frequency."""

    def distinct_word_keys(block: pa.RecordBatch) -> np.ndarray:
        words = _word_keys(block["text"]).distinct()
        return words.values + np.repeat(
            block["lang"].to_numpy().view(np.uint64), words.sizes
        )

    def select_top_words(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        langs = (keys % MAX_LANGUAGES).view(np.int64)
        doc_freqs = pa.record_batch(
            {"lang": langs, "word": keys.view(np.int64) - langs, "n_documents": counts}
        )
        # Each word is counted in a single shard, so the per-shard top words include the global top words.
        order = np.lexsort((keys.view(np.int64), -counts, langs))
        ranks = np.arange(len(order)) - np.searchsorted(langs[order], langs[order])
        return doc_freqs.take(order[ranks < N_COMMON_WORDS])

    doc_freqs = count_hashes(
        indexed_texts,
        distinct_word_keys,
        n_shards,
        select_top_words,
        "lang long, word long, n_documents long",
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n_documents"), "word")
    )
    top_words = (
        doc_freqs.withColumn("place", rank)
        .where(F.col("place") <= N_COMMON_WORDS)
        .toArrow()
    )
    langs = top_words["lang"].to_numpy()
    keys = top_words["word"].to_numpy().view(np.uint64)
    return [np.sort(keys[langs == lang]) for lang in range(n_langs)]
