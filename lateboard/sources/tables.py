"""Readers for the input tables. Each is a file or directory named ``<name>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lateboard.operators.columns import require_columns
from lateboard.sources.files import is_directory
from lateboard.sources.schemas import TABLE_SCHEMAS

BYTES_PER_BATCH = 64 << 30


def read_table(
    spark: SparkSession, data_dir: str, name: str, keep_others: bool = False
) -> DataFrame:
    """Read a table and cast it to its declared schema. Fails if a declared column is missing.

    If ``keep_others`` is set, columns that are not in the schema are appended.
    """
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, schema.names, name)
    cast_exprs = (
        f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    extra_columns = [
        f"`{column}`"
        for column in df.columns
        if keep_others and column.lower() not in schema.names
    ]
    return df.selectExpr(*cast_exprs, *extra_columns)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream. A large backlog is split across several micro-batches."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # Partition discovery requires a non-glob path, but a file stream can only read a single file through a glob.
    path = f"{data_dir}/{name}.parquet"
    stream = reader.parquet(
        path if is_directory(spark, path) else f"{data_dir}/{{{name}.parquet}}"
    )
    return stream.select(*TABLE_SCHEMAS[name].names)
