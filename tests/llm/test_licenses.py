"""Tests for license detection. The modified and negated notices are synthetic."""

import re
import textwrap

from lateboard.llm import queries
from lateboard.llm.license_templates import TEMPLATES
from lateboard.llm.licenses import scan_licenses
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    evaluate_on_texts,
    make_text,
    read_document_texts,
)

MIT = TEMPLATES[0].wording


def scan(spark, texts):
    return evaluate_on_texts(spark, texts, scan_licenses("text"))


def test_distinguishes_each_template_from_similar_licenses_in_code_comments(spark):
    notices = [
        textwrap.indent(
            textwrap.fill(" ".join(template.wording.upper().split()), 60), "# "
        )
        for template in TEMPLATES
    ]
    texts = [
        f"{make_text(90, i)}\n{notice}\n{make_text(90, -i)}"
        for i, notice in enumerate(notices)
    ]
    assert [result.licenses for result in scan(spark, texts)] == [
        [template.license] for template in TEMPLATES
    ]


def test_reports_word_differences_and_leaves_significant_changes_unconfirmed(spark):
    expected_by_text = {
        MIT.replace("any person", "anyone"): (["any", "person"], ["anyone"], True),
        MIT.replace("is hereby", "is not hereby"): ([], ["not"], False),
        "This is not released under the MIT License.": ([], ["not"], False),
        "Licensed under the Apache Licence, v2": ([], [], True),
        "Licensed under the Apache License, Version 1.1": (["2"], [], False),
    }
    for result, expected in zip(
        scan(spark, expected_by_text), expected_by_text.values()
    ):
        assert [
            (notice.missing_words, notice.added_words, notice.confirmed)
            for notice in result.notices
        ] == [expected]
        assert result.notices[0].bytes_saved > 0


def test_finds_all_notices_in_long_text_with_correct_offsets(spark):
    lines = ["under the MIT License", "All rights reserved", "under CC BY-NC 4.0"] * 150
    text = f"\U0001f600 {make_text(200_000, 1)}\n" + ".\nAlso: ".join(lines)
    (result,) = scan(spark, [text])
    assert [text[notice.start : notice.end] for notice in result.notices] == lines


def test_returns_no_matches_for_texts_without_notices(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "She lost her driving licence under the bridge.",
        "Ask for permission first. " * 500,
    ]
    assert scan(spark, texts) == [([], [])] * len(texts)


def test_job_detects_license_notices_in_corpus(spark, medium_dir):
    patterns = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    expected = [
        [name for name, pattern in patterns.items() if re.search(pattern, text)]
        for text in read_document_texts(medium_dir)
    ]
    assert [
        row.licenses
        for row in collect_sorted_by_id(queries.license_scan(spark, medium_dir))
    ] == expected
