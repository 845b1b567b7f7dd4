"""Jobs that ingest raw CSV files into typed tables and quarantine invalid records."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateboard.flights.cleaning import clean
from lateboard.flights.deliveries import (
    get_accepted_lines,
    get_rejected_lines,
    materialize_parsed_lines,
    materialize_rejected_lines,
    validate_lookup,
)
from lateboard.flights.features import feature_table
from lateboard.sources.csv_lines import (
    find_missing_columns,
    parse_bodies,
    parse_files,
    with_header,
)
from lateboard.sources.outputs import OutputDirectory
from lateboard.sources.schemas import FLIGHT_COLUMNS, FLIGHT_CSV_SCHEMA, TABLE_SCHEMAS
from lateboard.sources.tables import read_table
from lateboard.workspace import materialize, run_concurrently

__all__ = [
    "flight_file_header_gaps",
    "import_csv_folder",
    "ingest_flight_files",
    "ingest_lookup_files",
    "process_raw_files",
    "rejected_flight_lines",
]

log = logging.getLogger(__name__)

LOOKUP_TABLES = ("airlines", "airports")


def process_raw_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the processed feature CSV from the raw flight, airline and airport files.

    Writes ``processed_flights`` and all outputs of the two ingest jobs.
    """
    out = OutputDirectory.open(spark, out_dir, "process_raw_files")
    tasks = {
        name: partial(_write_delivered_lookup, data_dir, name, out)
        for name in LOOKUP_TABLES
    }
    tables = run_concurrently(
        spark, {"flights": partial(_write_delivered_flights, data_dir, out), **tasks}
    )
    flights = clean(tables["flights"]).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    features = feature_table(flights, tables["airlines"], tables["airports"])
    return out.write_csv("processed_flights", features.drop("row_id"), flights.count())


def ingest_flight_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw flight files into a typed table using their headers, with one row per valid line.

    Writes ``delivered_flights``, the quarantine table ``rejected_flights``, and ``header_gaps``.
    """
    return _write_delivered_flights(
        data_dir, OutputDirectory.open(spark, out_dir, "ingest_flight_files")
    )


def ingest_lookup_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw airline and airport files into typed lookup tables with one row per code.

    Writes ``airlines``, ``airports`` and a quarantine table for each, and returns the union of both lookups.
    """
    out = OutputDirectory.open(spark, out_dir, "ingest_lookup_files")
    tables = run_concurrently(
        spark,
        {
            name: partial(_write_delivered_lookup, data_dir, name, out)
            for name in LOOKUP_TABLES
        },
    )

    def normalize_lookup(df: DataFrame, lookup_name: str) -> DataFrame:
        return df.withColumnRenamed(lookup_name, "entry_name").select(
            F.lit(lookup_name).alias("lookup"), "*"
        )

    airports = normalize_lookup(tables["airports"], "airport")
    airlines = normalize_lookup(tables["airlines"], "airline")
    return airports.unionByName(airlines, allowMissingColumns=True)


def rejected_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw lines that fail validation, with the rejection reason, so that data providers can fix them."""
    parsed = parse_bodies(
        read_table(spark, data_dir, "flight_files"),
        FLIGHT_CSV_SCHEMA,
        materialize_rejected_lines,
    )
    return get_rejected_lines(parsed.lines, ["file_id"])


def flight_file_header_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flight columns missing from each raw file's header, which are null for all of its rows."""
    return find_missing_columns(
        with_header(read_table(spark, data_dir, "flight_files")).drop("body"),
        FLIGHT_COLUMNS,
    )


def import_csv_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert ``flights.csv``, ``airlines.csv`` and ``airports.csv`` into a data directory for the other jobs.

    Each may be a single file of any size or a directory of files. Invalid lines are quarantined.
    Returns the flights, with a ``row_id`` added and any extra columns kept as strings.
    """
    out = OutputDirectory.open(spark, out_dir, "import_csv_folder")
    for name in LOOKUP_TABLES:
        _write_lookup(
            parse_files(spark, f"{data_dir}/{name}.csv", TABLE_SCHEMAS[name]).drop(
                "line_id"
            ),
            name,
            out,
        )
    parsed = materialize_parsed_lines(
        parse_files(
            spark, f"{data_dir}/flights.csv", FLIGHT_CSV_SCHEMA, keep_others=True
        )
    )
    out.write("rejected_flights", get_rejected_lines(parsed, ["file_name"]))
    flights = (
        get_accepted_lines(parsed)
        .drop("file_name")
        .withColumnRenamed("line_id", "row_id")
    )
    return out.write("flights.parquet", flights)


def _write_delivered_flights(data_dir: str, out: OutputDirectory) -> DataFrame:
    lines, headers = parse_bodies(
        read_table(out.spark, data_dir, "flight_files"),
        FLIGHT_CSV_SCHEMA,
        materialize_parsed_lines,
    )
    outputs = out.write_all(
        delivered_flights=get_accepted_lines(lines).drop("file_name"),
        rejected_flights=get_rejected_lines(lines, ["file_id"]),
        header_gaps=find_missing_columns(headers, FLIGHT_COLUMNS),
    )
    for column, n_files in sorted(
        outputs["header_gaps"].groupBy("missing_column").count().collect()
    ):
        log.warning("%d flight files have no column %s", n_files, column)
    return outputs["delivered_flights"]


def _write_delivered_lookup(
    data_dir: str, name: str, out: OutputDirectory
) -> DataFrame:
    raw_files = read_table(out.spark, data_dir, "lookup_files").where(
        F.col("file_name") == f"{name}.csv"
    )
    return _write_lookup(
        parse_bodies(raw_files, TABLE_SCHEMAS[name], materialize).lines, name, out
    )


def _write_lookup(
    parsed_lines: DataFrame, name: str, out: OutputDirectory
) -> DataFrame:
    lines = materialize(validate_lookup(parsed_lines))
    rejected_lines = lines.where(F.isnotnull("reason")).select(
        "file_name", "line_text", "reason", "n_lines"
    )
    out.write(f"rejected_{name}", rejected_lines)
    return out.write(
        f"{name}.parquet", get_accepted_lines(lines).select(*TABLE_SCHEMAS[name].names)
    )
