"""Helpers to run a stream with the ``availableNow`` trigger and append its micro-batches exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lateboard.sources.files import find_paths
from lateboard.sources.outputs import OutputDirectory
from lateboard.workspace import create_small_dataframe


def run_available_now(writer: DataStreamWriter, out: OutputDirectory) -> None:
    """Process all data that has arrived since the checkpoint in ``out``, then stop."""
    writer.option("checkpointLocation", out.path("checkpoint")).trigger(
        availableNow=True
    ).start().awaitTermination()


def append_batch(
    out: OutputDirectory, table: str, batch_id: int, rows: DataFrame
) -> DataFrame:
    """Write a micro-batch to its own ``batch_id`` partition. A replay overwrites it, so the write is idempotent."""
    return out.write(f"{table}/batch_id={batch_id}", rows)


def read_batches(out: OutputDirectory, table: str, schema: StructType) -> DataFrame:
    """Read all rows appended to a table so far, or return an empty DataFrame if no batch has been written."""
    if not find_paths(out.spark, out.path(table)):
        return create_small_dataframe(out.spark, [], schema)
    return out.spark.read.schema(schema).parquet(out.path(table)).select(*schema.names)
