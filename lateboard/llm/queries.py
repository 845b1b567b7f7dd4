"""Jobs that each apply one corpus operator to the ``documents`` or ``embeddings`` table in a data directory."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lateboard.llm.jaccard import JaccardJoin
from lateboard.llm.language_id import LanguageClassifier
from lateboard.llm.language_model import LanguageModel
from lateboard.llm.licenses import scan_licenses
from lateboard.llm.line_dedup import remove_duplicate_lines
from lateboard.llm.mixing import mix_sources
from lateboard.llm.neighbours import VectorIndex
from lateboard.llm.packing import WINDOW, pack
from lateboard.llm.pii import BASE_KINDS, detect_pii
from lateboard.llm.quality import fit_references, evaluate_quality
from lateboard.llm.tokens import tokenize


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's spans of personal data as ``kind:start:end``, with counts and a digest of the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bigram and unigram log probabilities from a model trained on 6/7 of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _is_holdout(folds=7)
    model = LanguageModel.fit(docs.where(~held_out))
    train_tokens = F.lit(model.smoothing.n_tokens).cast("long").alias("train_tokens")
    scored = model.score(docs).join(model.baseline(docs), "doc_id")
    return scored.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and report how each notice differs from the standard text."""
    return _select_measures_with_id(
        read_documents(spark, data_dir), scan_licenses("text")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line windows from each document and report the lines removed."""
    return remove_duplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a stream that downweights large sources and keeps the source mix constant."""
    return mix_sources(read_documents(spark, data_dir))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return JaccardJoin.of(read_documents(spark, data_dir)).components()


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = _is_holdout(folds=4)
    predictions = _select_measures_with_id(
        docs, LanguageClassifier.fit(docs.where(~held_out)).predict("text")
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "accepted")


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = tokenize(read_documents(spark, data_dir), WINDOW, tokenizer_file)
    return pack(
        chunks.select(
            "doc_id",
            "start",
            "length",
            F.crc32("token_ids").alias("ids_crc32"),
            "doc_tokens",
        )
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document resembles prose in one of the corpus languages, along with its quality metrics."""
    docs = read_documents(spark, data_dir)
    return _select_measures_with_id(
        docs, evaluate_quality("text", fit_references(docs))
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return VectorIndex.build(vectors).search(vectors.where("vec_id % 100 = 0"), k=10)


def read_sql(name: str) -> str:
    """Load the DuckDB reference query that computes a job's result, or its exact columns, from the input tables."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def _is_holdout(folds: int) -> Column:
    """Flag one fold as the holdout set. The split depends only on the id, so it is stable as the corpus grows."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def _select_measures_with_id(docs: DataFrame, measures: Column) -> DataFrame:
    return docs.select("doc_id", measures.alias("measures")).select(
        "doc_id", "measures.*"
    )
