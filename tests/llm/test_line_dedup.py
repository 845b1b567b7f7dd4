import random

import pytest

from lateboard.llm import queries
from lateboard.llm.line_dedup import remove_duplicate_lines
from tests.comparison import run_sql
from tests.llm.builders import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents


def brute_force_line_dedup(texts, width):
    seen = set()
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank_lines = [
            (index, content)
            for index, line in enumerate(lines)
            if (content := line.strip(" \t\x0b\x0c\r"))
        ]
        for start in range(len(non_blank_lines) - width + 1):
            indices, window = zip(*non_blank_lines[start : start + width])
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        yield text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        ), sorted(removed)


@pytest.mark.parametrize("width", [1, 3])
def test_duplicate_window_removal_matches_brute_force(spark, as_if_large, width):
    rng = random.Random(1)
    lines = ["a", "b", "c", " a\r", "d", "e", "A", "", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(80)),
        "a\nb\n" * 20_000,
    ]
    rows = collect_sorted_by_id(
        remove_duplicate_lines(make_documents(spark, texts), width)
    )
    for row, (text, removed) in zip(
        rows, brute_force_line_dedup(texts, width), strict=True
    ):
        assert (row.text, row.n_removed_lines) == (text, len(removed))
        assert [
            index
            for first, last in row.removed_spans
            for index in range(first, last + 1)
        ] == removed


def test_merges_overlapping_windows_and_keeps_two_line_duplicates(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny\nb\nc\nd", "a\nb\nz", "a\nb\nc\nd"]
    rows = collect_sorted_by_id(remove_duplicate_lines(make_documents(spark, texts)))
    assert [row.text for row in rows] == [texts[0], "x\ny", texts[2], ""]
    assert (rows[1].removed_spans, rows[1].n_lines) == ([(1, 5), (7, 9)], 10)


def test_job_matches_reference_sql(spark, medium_dir):
    expected = (
        run_sql(queries.read_sql("line_dedup"), medium_dir)
        .sort_by("doc_id")
        .to_pylist()
    )
    assert (
        queries.line_dedup(spark, medium_dir).toArrow().sort_by("doc_id").to_pylist()
        == expected
    )
    assert any(row["n_removed_lines"] for row in expected)
