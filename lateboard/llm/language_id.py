"""Language identification from averaged embeddings of hashed subwords (Joulin et al., 2017)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateboard.llm.corpus import aggregate_by_language, text_or_empty
from lateboard.llm.text import RaggedArray, measure_texts, text_bytes

UNDETERMINED = "und"
PASSAGE_CHARS = 200

_BUCKET_BITS = 16
_DIMENSIONS = 16
# Odd hash multiplier for each subword length in bytes.
_SUBWORD_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_BATCH_PASSAGES = 16
_CALIBRATION_SHARE = 0.2


@dataclass(frozen=True)
class LanguageClassifier:
    """A linear softmax classifier over the mean embedding of a text's subwords.

    Logits are scaled by ``sharpness * n / (n + half_evidence)`` for ``n`` subwords, so that scores are
    calibrated across text lengths. Predictions that score below ``threshold`` are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0
    threshold: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_passages: int = 20_000,
        steps: int = 1500,
        learning_rate: float = 2.0,
        precision: float = 0.99,
        seed: int = 0,
    ) -> LanguageClassifier:
        """Train on ``text`` and non-null ``lang``; ``doc_id`` only seeds the sampling.

        Samples up to ``max_passages`` passages of ``PASSAGE_CHARS`` characters from anywhere in the texts,
        balanced across languages. The model is trained on 80% of them by stochastic gradient descent. The holdout
        set is truncated to random lengths and used to calibrate the scores and pick the lowest threshold that
        achieves ``precision``. If no labelled text contains a letter, every prediction is undetermined.
        """
        sample = _sample_passages(docs, max_passages, seed)
        languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
        output_weights = rng.normal(size=(_DIMENSIONS, len(languages))).astype(
            np.float32
        )
        model = cls(tuple(languages.tolist()), embeddings, output_weights)

        passages = sample["passage"].to_pylist()
        n_holdout = int(len(labels) * _CALIBRATION_SHARE)
        if passages:
            model._descend(
                pa.array(passages[n_holdout:]),
                labels[n_holdout:],
                steps,
                learning_rate,
                rng,
            )
        if not n_holdout:
            return model
        truncated = [
            passage[: int(PASSAGE_CHARS ** rng.uniform(0.25, 1))]
            for passage in passages[:n_holdout]
        ]
        return model._calibrated(pa.array(truncated), labels[:n_holdout], precision)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language ``lang_pred``, its probability ``score``, and ``accepted``.

        The prediction uses every subword of the text and nothing else, so null or duplicate ids and other columns
        have no effect. A text that is null or has no letters is labelled ``und`` with score 0. Ties between
        languages are broken alphabetically.
        """
        model = self._compacted()
        class_names = pa.array([*self.languages, UNDETERMINED])

        def classify(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
            is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
                False
            ) & bool(model.languages)
            class_ids = np.full(len(texts), len(model.languages))
            scores = np.zeros(len(texts))
            if is_scorable.any():
                probabilities = model._probabilities(
                    *model._logits(texts.filter(is_scorable))
                )
                class_ids[is_scorable], scores[is_scorable] = probabilities.argmax(
                    axis=1
                ), probabilities.max(axis=1)
            return {
                "lang_pred": class_names.take(class_ids),
                "score": scores,
                "accepted": is_scorable & (scores >= model.threshold),
            }

        return measure_texts(
            text, classify, "lang_pred string, score double, accepted boolean"
        )

    def _logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the raw logits and subword count for each text."""
        by_dimension = np.ascontiguousarray(self.embeddings.T)
        sums = np.zeros((len(by_dimension), len(texts)))
        counts = np.zeros(len(texts))
        for buckets in _hash_subwords(texts):
            sums += [
                buckets.sums(dimension.take(buckets.values))
                for dimension in by_dimension
            ]
            counts += buckets.sizes
        counts = np.maximum(counts, 1)
        return (sums / counts).T @ self.output, counts

    def _probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * counts / (counts + self.half_evidence))[:, None]
        )

    def _compacted(self) -> LanguageClassifier:
        """Return an equivalent model with at most as many embedding dimensions as languages."""
        basis, output_weights = np.linalg.qr(self.output)
        return replace(self, embeddings=self.embeddings @ basis, output=output_weights)

    def _descend(
        self,
        passages: pa.Array,
        labels: np.ndarray,
        steps: int,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Minimise cross-entropy in place with SGD, using class-balanced batches and linear learning rate decay."""
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels),
            (steps, _BATCH_PASSAGES),
            p=sample_weights / sample_weights.sum(),
        )
        for batch, rate in zip(
            batches,
            np.linspace(learning_rate, 0, steps, endpoint=False, dtype=np.float32),
        ):
            subwords = list(_hash_subwords(passages.take(batch)))
            buckets, columns = np.unique(
                np.concatenate([part.values for part in subwords]), return_inverse=True
            )
            features = np.zeros((len(batch), len(buckets)), np.float32)
            np.add.at(
                features.ravel(),
                np.concatenate([part.rows for part in subwords]) * len(buckets)
                + columns,
                1,
            )
            features /= features.sum(axis=1, keepdims=True)

            hidden = features @ self.embeddings[buckets]
            errors = _softmax(hidden @ self.output)
            errors[np.arange(len(batch)), labels[batch]] -= 1
            self.embeddings[buckets] -= rate * features.T @ (errors @ self.output.T)
            self.output[:] -= rate / len(batch) * hidden.T @ errors

    def _calibrated(
        self, passages: pa.Array, labels: np.ndarray, precision: float
    ) -> LanguageClassifier:
        logits_and_counts = self._logits(passages)

        def log_loss(model: LanguageClassifier) -> float:
            return -np.log(
                model._probabilities(*logits_and_counts)[np.arange(len(labels)), labels]
                + 1e-12
            ).mean()

        grid = product(2 ** np.linspace(-3, 3, 25), 2 ** np.linspace(0, 9, 19))
        model = min(
            (
                replace(self, sharpness=sharpness, half_evidence=midpoint)
                for sharpness, midpoint in grid
            ),
            key=log_loss,
        )

        probabilities = model._probabilities(*logits_and_counts)
        scores = probabilities.max(axis=1)
        score_order = np.argsort(-scores, kind="stable")
        precisions = np.cumsum(
            (probabilities.argmax(axis=1) == labels)[score_order]
        ) / np.arange(1, len(labels) + 1)
        return replace(
            model,
            threshold=scores[score_order][precisions >= precision].min(initial=np.inf),
        )


def _sample_passages(docs: DataFrame, max_passages: int, seed: int) -> pa.Table:
    columns = ("doc_id", F.col("lang").cast("string"), text_or_empty().alias("text"))
    labelled_docs = docs.where(F.isnotnull("lang")).select(*columns)
    n_passages = F.greatest(F.ceil(F.length("text") / PASSAGE_CHARS), F.lit(1))
    totals = aggregate_by_language(labelled_docs, F.sum(n_passages))
    map_entries = (
        F.lit(value)
        for lang, total in totals
        for value in (lang, max_passages / len(totals) / total)
    )
    sampling_rates = F.create_map(*map_entries).cast("map<string, double>")

    def hash_to_uniform(*keys: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), *keys) / 2.0**64 + 0.5

    # Without the explode, the rate lookup would be re-evaluated for every passage.
    docs_with_rate = labelled_docs.select(
        "*", F.explode(F.array(sampling_rates[F.col("lang")])).alias("rate")
    )
    sampled_indices = F.filter(
        F.sequence(F.lit(0), n_passages - 1),
        lambda i: hash_to_uniform("doc_id", i) < F.col("rate"),
    )
    passage = F.substring(
        "text", (F.col("number") * PASSAGE_CHARS + 1).cast("int"), PASSAGE_CHARS
    )
    passages = docs_with_rate.withColumn("number", F.explode(sampled_indices)).select(
        "lang", passage.alias("passage")
    )
    valid_passages = passages.where(F.col("passage").rlike(r"\p{L}"))
    return (
        valid_passages.orderBy(hash_to_uniform("passage"), "lang", "passage")
        .limit(max_passages)
        .toArrow()
    )


def _hash_subwords(texts: pa.Array) -> Iterator[RaggedArray]:
    """For each subword length, yield the hash buckets of the byte n-grams of every lowercased, space-padded word."""
    encoded = text_bytes(pc.utf8_lower(texts))
    n_bytes = len(encoded.values)
    in_word = np.pad(
        (encoded.values >= 0x80)
        | ((encoded.values >= ord("a")) & (encoded.values <= ord("z"))),
        (1, 3),
    )
    padded_bytes = np.where(in_word, np.pad(encoded.values, (1, 3)), ord(" "))
    byte_windows = np.ndarray(n_bytes, "<u4", padded_bytes, strides=(1,)).copy()

    is_subword = in_word[:n_bytes] | in_word[1 : n_bytes + 1]
    for length, multiplier in _SUBWORD_MULTIPLIERS.items():
        subwords = RaggedArray(byte_windows, encoded.bounds).where(is_subword)
        hashes = (subwords.values & np.uint32(256**length - 1)) * np.uint32(multiplier)
        yield RaggedArray(
            (hashes >> 32 - _BUCKET_BITS).astype(np.intp), subwords.bounds
        )
        is_subword &= in_word[length - 1 : n_bytes + length - 1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
