"""Strict parsing of CSV files whose headers differ from one file to the next.

Spark's CSV reader applies a declared schema by position and cannot report why a line is malformed. This
module maps columns by each file's own header, and every line is either parsed or given a rejection reason.
LF or CRLF always ends a line, empty lines are skipped, and a file's first line is its header.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from lateboard.operators.lookups import KEY_ROWS, join_lookup
from lateboard.sources.csv_fields import column_names, parse_lines
from lateboard.workspace import (
    limit_arrow_batch_bytes,
    materialize,
    materialize_as_parquet,
)

CHUNK_CHARACTERS = 1 << 20
MAX_COLUMNS = 4_096
# Approximate batch size limit for each task, since parsing uses many times the input size in memory.
MAX_BATCH_BYTES = 2 << 20

_HEADER_PATTERN = r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"


class ParsedFiles(NamedTuple):
    """``lines`` has one row per data line and ``headers`` one per file. Both include the files' passthrough columns."""

    lines: DataFrame
    headers: DataFrame


def parse_bodies(
    files: DataFrame,
    schema: StructType,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize_as_parquet,
    chunk_characters: int = CHUNK_CHARACTERS,
) -> ParsedFiles:
    """Parse files whose full contents are in a ``body`` column, scanning that column once.

    Each line has its ``line_text``, a ``reason`` (null if valid) and the typed fields. ``materialize_fn``
    materializes the lines, and may first drop or trim valid ones. A file's first chunk, usually the whole file,
    is parsed without a shuffle. Remaining chunks are deferred and repartitioned to parse large files in parallel.
    """
    carried = files.drop("body").schema
    text = F.regexp_replace("body", _HEADER_PATTERN, "")
    split_text = F.regexp_extract_all(
        text, F.lit(rf"(?s).{{0,{chunk_characters}}}+[^\n]*+\n?"), 0
    )
    chunks = F.when(F.octet_length("body") > chunk_characters, split_text).otherwise(
        F.array(text)
    )
    chunk_rows = with_header(files).select(
        *carried.names, "header", F.posexplode(chunks).alias("chunk_no", "text")
    )
    is_first = F.col("chunk_no") == 0
    chunk = F.col("text")
    chunk_rows = chunk_rows.withColumns(
        {
            "text": F.when(is_first, chunk).otherwise(""),
            "line_text": F.when(~is_first, chunk),
        }
    )
    staging_schema = StructType(
        [
            *_build_line_schema(carried, schema),
            *StructType.fromDDL("header string, chunk_no int"),
        ]
    )
    fields = to_arrow_schema(schema)
    staging_fields = to_arrow_schema(staging_schema)

    def parse_first_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deferred = batch.append_column("reason", pa.repeat("set_aside", len(batch)))
            for rows in chain([deferred], _parse_batch(batch, carried.names, fields)):
                columns_by_name = dict(zip(rows.column_names, rows.columns))
                columns = [
                    columns_by_name.get(field.name, pa.nulls(len(rows), field.type))
                    for field in staging_fields
                ]
                yield pa.record_batch(columns, staging_fields.names)

    with limit_arrow_batch_bytes(files.sparkSession, MAX_BATCH_BYTES):
        staged = materialize_fn(
            chunk_rows.mapInArrow(parse_first_chunks, staging_schema)
        )
        lines = staged.where(F.isnull("chunk_no")).drop("header", "chunk_no")
        remaining_chunks = staged.where("chunk_no > 0").selectExpr(
            *carried.names, "header", "chunk_no", "line_text AS text"
        )
        if not remaining_chunks.isEmpty():
            repartitioned = remaining_chunks.repartition(
                *carried.names, "chunk_no"
            ).drop("chunk_no")
            lines = lines.unionByName(
                materialize_fn(_parse_chunks(repartitioned, schema))
            )
    return ParsedFiles(
        lines, staged.where("chunk_no = 0").select(*carried.names, "header")
    )


def parse_files(
    spark: SparkSession, path: str, schema: StructType, keep_others: bool = False
) -> DataFrame:
    """Parse CSV files of any size from ``path``, processing each input split separately.

    Returns ``file_name``, a unique ``line_id`` and the line columns of :func:`parse_bodies`. If
    ``keep_others`` is set, columns that are not in the schema are appended as strings.
    """
    line = F.make_valid_utf8("value")
    raw_lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_id"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("text"),
    )
    # Materialize the lines so that both passes below see the same nondeterministic line IDs.
    lines = materialize_as_parquet(raw_lines.where(F.col("text") != ""))
    headers = materialize(_extract_headers(lines))
    if keep_others:
        header_columns = (
            headers.select(F.explode(_map_headers(column_names)))
            .distinct()
            .take(MAX_COLUMNS + 1)
        )
        if len(header_columns) > MAX_COLUMNS:
            raise ValueError(
                f"The files at {path} name over {MAX_COLUMNS} columns; do some lack their header?"
            )
        extra_columns = sorted(
            name for (name,) in header_columns if name not in schema.names
        )
        schema = StructType(
            [*schema, *(StructField(name, StringType()) for name in extra_columns)]
        )
    # A file name and header take more space than a line. Blank them for the largest file to avoid
    # copying them onto each of its lines, and use them as the defaults.
    default_name, default_header = headers.orderBy(F.desc(KEY_ROWS)).select(
        "file_name", "header"
    ).first() or ("", "")
    header_lookup = (
        headers.withColumn("name", F.col("file_name"))
        .replace(default_name, "", "name")
        .replace(default_header, "", "header")
    )
    data_lines = join_lookup(lines, header_lookup, ["file_name"], ["line_id"]).where(
        "line_id != header_id"
    )
    parsed = _parse_chunks(
        data_lines.selectExpr("name AS file_name", "line_id", "header", "text"),
        schema,
        default_header,
    )
    return parsed.replace("", default_name, "file_name")


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` column with the first non-empty line of ``body``."""
    return files.withColumn("header", F.regexp_extract("body", _HEADER_PATTERN, 1))


def find_missing_columns(headers: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Return one row for each expected column missing from a file's ``header``.

    The result is materialized so that headers are read under the same Arrow batch size limit as data lines.
    """

    def get_missing_names(header: str) -> list[str]:
        names = set(column_names(header))
        return [name for name in dict.fromkeys(expected) if name not in names]

    missing_columns = headers.withColumn(
        "missing_column", F.explode(_map_headers(get_missing_names))
    ).drop("header")
    with limit_arrow_batch_bytes(headers.sparkSession, MAX_BATCH_BYTES):
        return materialize_as_parquet(missing_columns)


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header. Finds its line ID first, since aggregating the text would make Spark sort all lines."""
    splits = lines.groupBy("file_name", "split_start").agg(
        F.min("line_id").alias("line_id"), F.count("*").alias("n")
    )
    files = splits.groupBy("file_name").agg(
        F.min_by("line_id", "split_start").alias("line_id"), F.sum("n").alias("n")
    )
    header_ids = materialize(files.withColumn(KEY_ROWS, F.col("n")))
    headers = join_lookup(
        lines.select("line_id", "text"), header_ids, ["line_id"]
    ).where(F.isnotnull("file_name"))
    return headers.selectExpr(
        "file_name", f"n AS {KEY_ROWS}", "line_id AS header_id", "text AS header"
    )


def _map_headers(get_names: Callable[[str], list[str]]) -> Column:
    """Apply ``get_names`` to the ``header`` column, calling it once per distinct header in a batch."""

    @F.arrow_udf("array<string>")
    def get_names_udf(headers: pa.Array) -> pa.Array:
        encoded = headers.dictionary_encode()
        return pa.array(
            map(get_names, encoded.dictionary.to_pylist()), pa.list_(pa.string())
        ).take(encoded.indices)

    return get_names_udf("header")


def _parse_chunks(
    texts: DataFrame, schema: StructType, usual_header: str = ""
) -> DataFrame:
    """Parse each ``text`` chunk of complete lines using its ``header``, or ``usual_header`` if that is empty.

    All other columns are passed through.
    """
    carried = texts.drop("header", "text").schema
    fields = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _parse_batch(batch, carried.names, fields, usual_header)

    return texts.mapInArrow(parse_partition, _build_line_schema(carried, schema))


def _parse_batch(
    texts: pa.RecordBatch,
    carried: Sequence[str],
    fields: pa.Schema,
    usual_header: str = "",
) -> Iterator[pa.RecordBatch]:
    for header, batch in _iter_batches_by_header(texts):
        lines = pc.split_pattern(
            pc.replace_substring(batch["text"], "\r\n", "\n"), "\n"
        )
        has_text = pc.not_equal(lines.flatten(), "")
        parent_indices, lines = pc.list_parent_indices(lines).filter(
            has_text
        ), lines.flatten().filter(has_text)
        passthrough = {name: batch[name].take(parent_indices) for name in carried}
        yield pa.record_batch(
            {
                **passthrough,
                "line_text": lines,
                **parse_lines(lines, header or usual_header, fields),
            }
        )


def _iter_batches_by_header(
    texts: pa.RecordBatch,
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield batches grouped by header, each with at most ``MAX_BATCH_BYTES`` of text excluding its first row."""
    headers = texts["header"].dictionary_encode()
    sizes = pc.binary_length(texts["text"]).fill_null(0).to_numpy()
    for header_index, header in enumerate(headers.dictionary.to_pylist()):
        indices = np.flatnonzero(
            headers.indices.fill_null(-1).to_numpy() == header_index
        )
        for batch_indices in np.split(
            indices,
            np.flatnonzero(np.diff(sizes[indices].cumsum() // MAX_BATCH_BYTES)) + 1,
        ):
            yield header, texts.take(batch_indices)


def _build_line_schema(carried: StructType, schema: StructType) -> StructType:
    return StructType(
        [
            *carried,
            StructField("line_text", StringType()),
            StructField("reason", StringType()),
            *schema,
        ]
    )
