"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row

from lateboard.workspace import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c\n",
    "one",
    "ONE two\x0bThree  four",
    "Éa éa\xa0éa \x1c \x85 İi \U0001f600\U0001d400 漢字 é",
    "a\x00 a a\x00\x00 \x00",
    "line\nline\n\nline\r\nline \nline\n",
    "12345678 123456789 1234567812345678 12345678123456789",
    "x" * 70_000,
]

_FOLD_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, fold_case: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_FOLD_CASE if fold_case else {})
    )


def make_text(n_words: int, seed: int, words_per_line: int = 12) -> str:
    """Generate lines of random words, about a third of which are English stop words."""
    rng = random.Random(seed)
    stop_words = "the the the of of and to a in is".split()
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 1 / 3
            else "".join(rng.choices(string.ascii_lowercase, k=6))
        )
        for _ in range(n_words)
    ]
    lines = (
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_documents(
    spark, texts: Iterable[str | None], langs: Iterable = (), sources: Iterable = ()
) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0. Language defaults to ``en`` and source to ``web``."""
    langs, sources = iter(langs), iter(sources)
    rows = [
        (doc_id, text, next(langs, "en"), next(sources, "web"), len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, SCHEMA)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def evaluate_on_texts(
    spark, texts: Iterable[str | None], struct_col: Column
) -> list[Row]:
    """Evaluate a struct column expression on each text and return the values in input order."""
    return [
        row.value
        for row in collect_sorted_by_id(
            make_documents(spark, texts).select("doc_id", struct_col.alias("value"))
        )
    ]


def read_document_texts(data_dir: str) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
