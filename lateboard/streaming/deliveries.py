"""Streaming ingestion of flight CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lateboard.flights.cleaning import clean
from lateboard.flights.deliveries import (
    get_accepted_lines,
    get_rejected_lines,
    materialize_parsed_lines,
)
from lateboard.flights.features import with_target
from lateboard.sources.csv_lines import parse_bodies
from lateboard.sources.outputs import OutputDirectory
from lateboard.sources.schemas import FLIGHT_CSV_SCHEMA
from lateboard.sources.tables import stream_table
from lateboard.streaming.sinks import append_batch, run_available_now, read_batches
from lateboard.workspace import run_concurrently, scratch_scope

__all__ = ["stream_flight_files"]

LEDGER_SCHEMA = "file_id long, file_name string, n_accepted long, n_rejected long, n_clean long, n_delayed long"


def stream_flight_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest delivered flight files exactly once, and return the ledger of row counts per file.

    Appends to ``delivered_flights``, to the quarantine table ``rejected_flights``, and to ``ledger``.
    """
    out = OutputDirectory.open(spark, out_dir, "stream_flight_files")

    @scratch_scope()
    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        parsed, headers = parse_bodies(
            files, FLIGHT_CSV_SCHEMA, materialize_parsed_lines
        )
        tables = {
            "delivered_flights": get_accepted_lines(parsed).drop("file_name"),
            "rejected_flights": get_rejected_lines(parsed, ["file_id"]),
            "ledger": _build_ledger(headers.drop("header"), parsed),
        }
        appends = {
            name: partial(append_batch, out, name, batch_id, df)
            for name, df in tables.items()
        }
        run_concurrently(spark, appends)

    run_available_now(
        stream_table(spark, data_dir, "flight_files").writeStream.foreachBatch(
            ingest_batch
        ),
        out,
    )
    return read_batches(out, "ledger", StructType.fromDDL(LEDGER_SCHEMA))


def _build_ledger(files: DataFrame, parsed: DataFrame) -> DataFrame:
    line_counts = parsed.groupBy("file_id").agg(
        F.count_if(F.isnull("reason")).alias("n_accepted"),
        F.count("reason").alias("n_rejected"),
    )
    flights_by_file = with_target(clean(get_accepted_lines(parsed))).groupBy("file_id")
    flight_counts = flights_by_file.agg(
        F.count("*").alias("n_clean"), F.sum("is_delayed").alias("n_delayed")
    )
    return (
        files.join(line_counts, "file_id", "left")
        .join(flight_counts, "file_id", "left")
        .fillna(0)
    )
