"""Finding personal data by weak supervision. Texts and spans pass through DataFrame functions only.

Patterns propose candidate spans, and five labelers vote on each: its form and its check digits, a gazetteer,
the cue words before it, and its boundaries. No span is labelled by hand. The labelers' reliabilities come
from how they agree, and their weighted votes are the labels on which a span classifier is trained.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateboard.llm.corpus import prepare_texts, let
from lateboard.llm.pii_kinds import (
    NON_PII_CUES,
    PII_KINDS,
    PatternLabeler,
    PiiKind,
    any_of,
)
from lateboard.llm.weak_labels import estimate_reliabilities, fit_classifier
from lateboard.workspace import materialize_as_parquet

BASE_KINDS = tuple(kind.name for kind in PII_KINDS if kind.is_base)
LABELERS = ("form", "check", "gazetteer", "cue", "boundary")

_CONTEXT_CHARS = 48
# Prior probability that a candidate is PII, for base and non-base kinds.
_BASE_PRIOR, _ADDED_PRIOR = 0.5, 0.2

# Classifier features in addition to the votes, as name -> (input column, regex).
_FEATURE_PATTERNS = {
    "long": ("value", "^.{16}"),
    "very_long": ("value", "^.{32}"),
    "spaced": ("value", " "),
    "hyphenated": ("value", "-"),
    "assigned": ("before", r"""[:=] *["']?\z"""),
    "opens_line": ("before", r"\n\z"),
}


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler ``reliabilities`` and logistic regression ``weights`` for each PII kind."""

    reliabilities: Mapping[str, Mapping[str, float]]
    weights: Mapping[str, list[float]]

    @classmethod
    def fit(cls, candidates: DataFrame) -> SpanClassifier:
        """Fit on all candidates, collecting only counts per vote/feature combination (at most 3^5 * 2^6 per kind)."""
        pattern_counts = sorted(
            candidates.groupBy("kind", "votes", "traits").count().collect()
        )
        reliabilities, weights = {}, {}
        for kind_index, kind in enumerate(PII_KINDS):
            kind_rows = [
                [row["count"], *row.votes, *row.traits]
                for row in pattern_counts
                if row.kind == kind_index
            ]
            matrix = np.reshape(
                kind_rows, (-1, 1 + len(LABELERS) + len(_FEATURE_PATTERNS))
            )
            counts, (votes, features) = matrix[:, 0], np.hsplit(
                matrix[:, 1:], [len(LABELERS)]
            )
            prior = _BASE_PRIOR if kind.is_base else _ADDED_PRIOR
            estimates = estimate_reliabilities(votes, counts, prior)
            reliabilities[kind.name] = dict(zip(LABELERS, estimates.tolist()))
            weights[kind.name] = fit_classifier(
                votes, features, counts, estimates, prior
            ).tolist()
        return cls(reliabilities, weights)

    def probability(self) -> Column:
        """The probability that a row of :func:`labelled_candidates` is personal data."""
        weights = F.lit([self.weights[kind.name] for kind in PII_KINDS])[F.col("kind")]
        terms = F.zip_with(
            weights,
            F.concat(F.lit([1]), "votes", "traits"),
            lambda weight, feature: weight * feature,
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )


def detect_pii(
    docs: DataFrame, threshold: float = 0.5, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return the PII ``spans`` for each ``doc_id``, sorted by kind (in ``PII_KINDS`` order) and start offset.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``probability``. Valid matches
    of the ``BASE_KINDS`` are always included. Other spans are included if their probability is at least
    ``threshold`` and they do not overlap a base span. If no classifier is given, one is trained on ``docs``.

    Null or empty texts have no spans, extra columns are ignored, and empty input returns no rows. Null and
    duplicate ids are handled by :func:`~lateboard.llm.corpus.deduplicate_by_id`.
    """
    texts = prepare_texts(docs)
    candidates = materialize_as_parquet(label_candidates(texts))
    scored = candidates.withColumn(
        "probability", (classifier or SpanClassifier.fit(candidates)).probability()
    )
    is_predicted_pii = _select_by_kind(lambda kind: not kind.is_base) & (
        F.col("probability") >= threshold
    )
    pii = scored.where(F.col("is_base") | is_predicted_pii)

    span = F.struct(
        _select_by_kind(lambda kind: kind.name).alias("kind"),
        "start",
        "end",
        "probability",
    ).alias("span")
    doc_spans = pii.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("kind", span))).span.alias("spans")
    )
    return texts.join(doc_spans, "doc_id", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def label_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``kind`` index, ``start``, ``end``, ``votes`` and ``traits``.

    ``is_base`` flags valid matches of base kinds. Votes are computed map-side, so no text is shuffled.
    """
    value, before = F.col("value"), F.col("before")
    is_mid_token = before.rlike(r"[\p{L}\p{N}/]\z") | F.col("after").rlike(
        r"^(?:[\p{L}\p{N}/%]|[.,][0-9])"
    )
    votes = {
        "form": _select_by_kind(lambda kind: _labeler_vote(kind.form, value)),
        "check": _select_by_kind(
            lambda kind: F.when(kind.check(value), 1).otherwise(-1) if kind.check else 0
        ),
        "gazetteer": _select_by_kind(lambda kind: _labeler_vote(kind.gazetteer, value)),
        "cue": _select_by_kind(
            lambda kind: _labeler_vote(
                PatternLabeler(
                    _build_cue_pattern(kind.cues, 2),
                    _build_cue_pattern(NON_PII_CUES, 1),
                ),
                before,
            )
        ),
        "boundary": -is_mid_token.cast("int"),
    }
    labeled = texts.select(
        "doc_id", F.inline(let(F.col("text"), _find_matches))
    ).select(
        *("doc_id", "kind", "number", "gap"),
        F.length(value).alias("length"),
        F.array(*(votes[labeler] for labeler in LABELERS)).alias("votes"),
        F.array(
            *(
                F.col(column).rlike(pattern).cast("int")
                for column, pattern in _FEATURE_PATTERNS.values()
            )
        ).alias("traits"),
    )

    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("doc_id", "kind").orderBy("number")
    )
    is_base_kind = _select_by_kind(lambda kind: kind.is_base)
    is_base = is_base_kind & (F.col("votes")[LABELERS.index("check")] >= 0)
    spans = labeled.repartition("doc_id").withColumns(
        {"start": end - F.col("length"), "end": end, "is_base": is_base}
    )
    candidates = spans.withColumn(
        "is_apart", is_base_kind | ~_overlaps_base_span()
    ).where("is_apart")
    return candidates.select(
        "doc_id", "kind", "start", "end", "is_base", "votes", "traits"
    )


def _find_matches(text: Column) -> Column:
    """Return all matches, each with its context and the ``gap`` length since the previous match of the same kind."""

    def match_kind(kind_index: int, kind: PiiKind) -> Column:
        def to_structs(values: Column, gaps: Column) -> Column:
            def to_struct(value: Column, i: Column) -> Column:
                fields = {
                    "kind": F.lit(kind_index),
                    "number": i,
                    "value": value,
                    "gap": F.length(gaps[i]),
                }
                context = {
                    "before": F.right(gaps[i], F.lit(_CONTEXT_CHARS)),
                    "after": F.left(gaps[i + 1], F.lit(2)),
                }
                return F.struct(
                    *(field.alias(name) for name, field in (fields | context).items())
                )

            return F.transform(values, to_struct)

        def add_context(values: Column) -> Column:
            return F.when(
                F.size(values) > 0,
                let(F.split(text, kind.pattern), lambda gaps: to_structs(values, gaps)),
            )

        return let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), add_context)

    def match_all_kinds(has_digit: Column) -> Column:
        prefilters = (
            text.contains(kind.mark) if kind.mark else has_digit for kind in PII_KINDS
        )
        matches = (
            F.when(prefilter, match_kind(*entry))
            for prefilter, entry in zip(prefilters, enumerate(PII_KINDS))
        )
        return F.flatten(F.array_compact(F.array(*matches)))

    return let(text.rlike("[0-9]"), match_all_kinds)


def _select_by_kind(value_fn: Callable[[PiiKind], object]) -> Column:
    """Select the literal or column that ``value_fn`` returns for the row's kind."""
    return F.coalesce(
        *(
            F.when(F.col("kind") == index, value_fn(kind))
            for index, kind in enumerate(PII_KINDS)
        )
    )


def _labeler_vote(labeler: PatternLabeler, text: Column) -> Column:
    def matches(pattern: str | None) -> Column:
        return text.rlike(pattern) if pattern else F.lit(False)

    return (
        F.when(matches(labeler.against), -1)
        .when(matches(labeler.in_favour), 1)
        .otherwise(0)
    )


def _build_cue_pattern(cues: str, max_gap_words: int) -> str:
    """Build a regex for context ending in a cue plus up to ``max_gap_words`` words, e.g. "card number is"."""
    return rf"(?iu)(?<!\p{{L}}){any_of(cues)}(?!\p{{L}})(?:[ _-]\p{{L}}++){{0,{max_gap_words}}}[^\p{{L}}\p{{N}}]*+\z"


def _overlaps_base_span() -> Column:
    doc_window = Window.partitionBy("doc_id")
    last_end = F.max(F.when(F.col("is_base"), F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(F.when(F.col("is_base"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    return F.coalesce(
        (last_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
