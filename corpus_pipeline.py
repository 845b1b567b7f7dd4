"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the columns of ``docs``. Empty input
produces empty output. Stages after the first drop rows with a null ``doc_id`` and deduplicate by ``doc_id``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateboard.llm.jaccard import drop_near_duplicates
from lateboard.llm.line_dedup import remove_duplicate_lines
from lateboard.llm.mixing import mix_sources, select_mixed_documents
from lateboard.llm.packing import WINDOW, pack
from lateboard.llm.quality import fit_references, evaluate_quality
from lateboard.llm.queries import read_documents
from lateboard.llm.tokens import tokenize
from lateboard.session import build_session
from lateboard.sources.outputs import OutputDirectory
from lateboard.workspace import scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return docs.where(evaluate_quality("text", fit_references(docs)).kept)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, recompute ``n_chars`` and drop documents that lose all their words."""
    # Nest the input columns in a struct to avoid name collisions with the columns the operator adds.
    row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    deduplicated = remove_duplicate_lines(docs.select("doc_id", "text", row_struct))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    has_words_left = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    return deduplicated.where(has_words_left).select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by target weight and drop documents that exceed their source's quota."""
    return select_mixed_documents(docs, mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``token_ids``, checksum and position in a packed sequence."""
    return pack(tokenize(docs, WINDOW)).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_corpus),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written to a Parquet table named after the stage, which the next stage reads.
    """
    docs = read_documents(spark, sf_dir)
    output_dir = OutputDirectory.open(spark, out_dir, "corpus_pipeline")
    for name, stage in STAGES:
        with scratch_scope():
            docs = output_dir.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="the folder for each stage's table")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.out_dir)
