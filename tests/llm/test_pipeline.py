import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lateboard.workspace import materialize_as_parquet
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    read_document_texts,
)
from tests.llm.test_packing import encode, get_vocabulary_path

FOOTER = make_text(36, 500)
ONE_LINE = make_text(200, 501, words_per_line=200)
FIXTURE_TEXTS = {
    "first footer": f"{make_text(96, 502)}\n{FOOTER}",
    "second footer": f"{make_text(96, 503)}\n{FOOTER}",
    "copy": f"{make_text(96, 502)}\n{FOOTER}",
    "original": ONE_LINE,
    "near copy": f"{ONE_LINE} and one more",
    "shouting": make_text(100, 504).upper(),
}
DOC_IDS = {name: doc_id for doc_id, name in enumerate(FIXTURE_TEXTS)}


@pytest.fixture(scope="module")
def stages(spark):
    """Return each stage's output for a corpus with a dominant source, duplicate rows and a conflicting column name."""
    texts = [
        *FIXTURE_TEXTS.values(),
        *EDGE_CASE_TEXTS,
        *(make_text(400, seed) for seed in range(150)),
    ]
    docs = make_documents(
        spark, texts, sources=["books", "news", None] * 15
    ).withColumn("n_lines", F.lit("mine"))
    docs, results = docs.union(docs).coalesce(3), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_as_parquet(stage(spark, docs, "unused"))
        results[name] = docs.toPandas()
    return results


def get_dropped_ids(stages, stage_name, previous_stage_name):
    return set(stages[previous_stage_name].doc_id) - set(stages[stage_name].doc_id)


def test_all_stages_except_last_preserve_columns(stages):
    for result in list(stages.values())[:-1]:
        assert list(result) == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            "n_lines",
        ]
        assert result.n_chars.equals(result.text.str.len()) and set(result.n_lines) == {
            "mine"
        }


def test_quality_rules_drop_only_low_quality_documents(stages):
    low_quality_ids = range(
        DOC_IDS["shouting"], len(FIXTURE_TEXTS) + len(EDGE_CASE_TEXTS)
    )
    assert set(range(low_quality_ids.stop + 150)) - set(
        stages["quality_rules"].doc_id
    ) == set(low_quality_ids)


def test_removes_duplicate_lines_and_near_duplicate_documents(stages):
    texts = stages["line_dedup"].set_index("doc_id").text
    assert (texts[DOC_IDS["first footer"]], texts[DOC_IDS["second footer"]]) == (
        FIXTURE_TEXTS["first footer"],
        make_text(96, 503),
    )
    assert get_dropped_ids(stages, "line_dedup", "quality_rules") == {DOC_IDS["copy"]}
    assert get_dropped_ids(stages, "jaccard_join", "line_dedup") == {
        DOC_IDS["near copy"]
    }


def test_mixing_downsamples_dominant_source(stages):
    before, after = (
        (stages[name].source == "web").mean()
        for name in ("jaccard_join", "source_mixing")
    )
    assert after < before - 0.05


def test_packed_tokens_match_source_mixing_output(stages):
    mixed = stages["source_mixing"]
    chunks_by_doc = stages["packing"].sort_values("start").groupby("doc_id").token_ids
    packed = {
        doc_id: np.frombuffer(b"".join(chunks), "<u4").tolist()
        for doc_id, chunks in chunks_by_doc
    }
    assert packed == dict(zip(mixed.doc_id, encode(mixed.text, get_vocabulary_path())))


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_tables_and_null_rows(spark, stage):
    assert stage(spark, make_documents(spark, []), "unused").isEmpty()
    null_docs = make_documents(spark, [None] * 2, [None] * 2, [None] * 2).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(0))
    )
    expected_ids = [] if stage is corpus_pipeline.filter_by_quality else [1]
    assert [
        row.doc_id for row in stage(spark, null_docs, "unused").collect()
    ] == expected_ids


def test_pipeline_retains_most_documents_and_fills_sequences(spark, medium_dir):
    chunks = corpus_pipeline.run(spark, medium_dir).drop("token_ids").toPandas()
    assert 0.6 < chunks.doc_id.nunique() / len(read_document_texts(medium_dir)) < 0.85
    assert chunks.groupby("sequence_id").length.sum().mean() > 0.99 * 2048
