"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from lateboard.llm import queries
from lateboard.llm.pii import detect_pii
from lateboard.llm.weak_labels import (
    estimate_reliabilities,
    fit_classifier,
    soft_labels,
)
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_text,
    read_document_texts,
)


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_valid_card_number(match: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return 13 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_baseline_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts):
    return [
        [span[:3] for span in row.spans]
        for row in collect_sorted_by_id(detect_pii(make_documents(spark, texts)))
    ]


def test_baseline_spans_match_reference_regexes(spark, as_if_large):
    rng = random.Random(3)
    parts = [
        *"a@.+-_ ()\n07\U0001f600",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0" * 12,
        "4111 1111 1111 1111",
        "+49 30 1234567",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "a@b.c_d@e.f",
        *("".join(rng.choices(parts, k=25)) for _ in range(600)),
    ]
    actual = [
        [span for span in spans if span[0] in BASELINE_DETECTORS]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [find_baseline_spans(text) for text in texts]


def test_long_runs_cause_no_catastrophic_backtracking_or_stack_overflow(spark):
    runs = [
        "a" * 200_000,
        "1" * 200_000,
        "1 " * 100_000,
        "Ab " * 50_000,
        "+1" * 20_000,
        "x@y" + ".z" * 50_000,
    ]
    actual = collect_pii_spans(spark, [f"{run} ; me@example.org" for run in runs])
    assert all(
        ("email", len(run) + 3, len(run) + 17) in spans
        for run, spans in zip(runs, actual)
    )


def test_labeling_functions_detect_additional_pii_without_false_positives(spark):
    expected = {
        "Please ask Maria Examplez about it": [("name", "Maria Examplez")],
        "We thank Dr. Xenna Quorrel.": [("name", "Xenna Quorrel")],
        "They live at 12 Imaginary Street now": [("address", "12 Imaginary Street")],
        "Ring (212) 555-0187 today": [("localphone", "(212) 555-0187")],
        "Telefon: 030 5550123": [("localphone", "030 5550123")],
        "It is 219-09-9999.": [("ssn", "219-09-9999")],
        "Pay to DE89 3704 0044 0532 0130 00 soon": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "My account number is 0012345678": [("account", "0012345678")],
        'api_token = "0123abcd0123abcd0123abcd"': [
            ("secret", "0123abcd0123abcd0123abcd")
        ],
        "Call +1 (212) 555-0187": [("phone", "+1 (212) 555-0187")],
        "See commit 0123abcd0123abcd0123abcd and order 212-555-0187": [],
        "New York had 12 345 678 visitors in 1999-2001, says Thomas University": [],
        "Pay to DE88 3704 0044 0532 0130 00, or 000-12-3456": [],
        make_text(500, 1): [],
    }
    for text, spans in zip(expected, collect_pii_spans(spark, expected), strict=True):
        assert [(kind, text[start:end]) for kind, start, end in spans] == expected[text]


def test_label_model_recovers_reliabilities_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.97, 0.85, 0.6, 0.58, 0.55])
    labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < true_reliabilities, labels, -labels) * (
        rng.random((50_000, 5)) < 0.8
    )
    estimates = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True), prior=0.3
    )
    assert estimates == pytest.approx(true_reliabilities, abs=0.02)
    weighted = soft_labels(votes, estimates, 0.3) > 0.5
    majority = votes.sum(axis=1) > 0
    assert (weighted == (labels[:, 0] > 0)).mean() > (
        majority == (labels[:, 0] > 0)
    ).mean() + 0.05


def test_classifier_predicts_from_feature_when_labeling_functions_abstain():
    votes = np.array([[1, 1], [0, -1]])
    features = np.array([[1], [0]])
    bias, _, _, feature_weight = fit_classifier(
        votes, features, np.array([500, 500]), np.array([0.9, 0.9]), prior=0.2
    )
    assert bias < 0 < bias + feature_weight


def test_job_hashes_baseline_spans_and_adds_only_secret_spans(spark, medium_dir):
    for row, text in zip(
        collect_sorted_by_id(queries.personal_data(spark, medium_dir)),
        read_document_texts(medium_dir),
        strict=True,
    ):
        baseline = [
            f"{kind}:{start}:{end}" for kind, start, end in find_baseline_spans(text)
        ]
        secrets = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'token = "(\w+)"', text)
        ]
        assert row.spans == ",".join(baseline + secrets)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(baseline).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in BASELINE_DETECTORS] == [
            sum(span.startswith(kind) for span in baseline)
            for kind in BASELINE_DETECTORS
        ]
