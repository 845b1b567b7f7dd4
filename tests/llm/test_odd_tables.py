"""Test every operator against empty tables, null and duplicate IDs, and conflicting column names."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from lateboard.llm.jaccard import JaccardJoin
from lateboard.llm.language_id import LanguageClassifier
from lateboard.llm.language_model import LanguageModel
from lateboard.llm.licenses import scan_licenses
from lateboard.llm.line_dedup import remove_duplicate_lines
from lateboard.llm.mixing import TargetWeights, mix_sources
from lateboard.llm.neighbours import VectorIndex
from lateboard.llm.packing import pack
from lateboard.llm.pii import detect_pii
from lateboard.llm.quality import fit_references, evaluate_quality
from lateboard.llm.tokens import tokenize
from tests.llm.builders import EDGE_CASE_TEXTS, make_documents, make_text

CONFLICTING_COLUMNS = "count id row size lane slot first last kind value start place lists shard spans score offset removed_spans"

ID_KEYED_OPERATORS = {
    "personal data": detect_pii,
    "language model": lambda docs: LanguageModel.fit(docs).score(docs),
    "line dedup": lambda docs: remove_duplicate_lines(docs).select(
        "doc_id", "text", "removed_spans"
    ),
    "mixing": mix_sources,
    "jaccard": lambda docs: JaccardJoin.of(docs).components(),
    "packing": lambda docs: pack(tokenize(docs, 2048)),
    "neighbours": lambda docs: VectorIndex.build(docs).search(docs),
}
ROW_WISE_OPERATORS = {
    "licences": lambda docs: docs.select("doc_id", scan_licenses("text")),
    "language": lambda docs: docs.select(
        "doc_id", LanguageClassifier.fit(docs, steps=20).predict("text")
    ),
    "quality": lambda docs: docs.select(
        "doc_id", evaluate_quality("text", fit_references(docs, min_documents=1))
    ),
}


@pytest.fixture(scope="module")
def tables(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        make_text(60, 1),
        make_text(60, 1),
        "All rights reserved. Write to nobody@example.org",
    ]
    plain = make_documents(
        spark, texts, langs=[None, "de", None, "de"], sources=[None, "", "books"]
    ).withColumns(
        {
            "text": F.when(
                F.col("doc_id") == 3, F.lit(b"not \xff UTF-8").cast("string")
            ).otherwise(F.col("text")),
            "vec_id": F.col("doc_id"),
            "embedding": F.array("doc_id", "n_chars"),
        }
    )
    all_null = spark.range(1).select(
        *(F.lit(None).cast(data_type) for _, data_type in plain.dtypes)
    )
    messy = (
        plain.union(plain)
        .union(all_null)
        .withColumns({name: F.create_map() for name in CONFLICTING_COLUMNS.split()})
    )
    return {
        "plain": plain.coalesce(2),
        "messy": messy.coalesce(2),
        "empty": plain.where("doc_id < 0"),
    }


def run_on_tables(operator, tables):
    with ThreadPoolExecutor() as pool:
        return dict(
            zip(
                tables, pool.map(lambda docs: operator(docs).collect(), tables.values())
            )
        )


@pytest.mark.parametrize("name", ID_KEYED_OPERATORS)
def test_keyed_operators_ignore_duplicates_null_ids_and_extra_columns(tables, name):
    results = run_on_tables(ID_KEYED_OPERATORS[name], tables)
    assert results["plain"] and not results["empty"]
    assert sorted(results["messy"]) == sorted(results["plain"])


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_row_wise_operators_preserve_row_count(tables, name):
    results = run_on_tables(ROW_WISE_OPERATORS[name], tables)
    assert {name: len(rows) for name, rows in results.items()} == {
        name: docs.count() for name, docs in tables.items()
    }


def test_pii_line_dedup_and_mixing_use_no_python_udfs_or_cross_joins(
    tables, monkeypatch, capsys
):
    dataframe_cls = type(tables["plain"])
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or get_writer(df))
    )
    docs = tables["plain"]
    weights = TargetWeights({"web": 1})
    for result in (
        detect_pii(docs),
        remove_duplicate_lines(docs),
        mix_sources(docs, weights),
    ):
        result.explain()
    plans = capsys.readouterr().out
    assert "Exchange" in plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plans
    )
