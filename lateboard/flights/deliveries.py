"""Split the parsed lines of incoming CSV files into accepted and rejected records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateboard.workspace import materialize_as_parquet


def materialize_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Materialize parsed lines to avoid reparsing for each output. Raw text is kept only for rejected lines."""
    return materialize_as_parquet(
        parsed.withColumn(
            "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
        )
    )


def materialize_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Materialize only the rejected lines."""
    return materialize_as_parquet(parsed.where(F.isnotnull("reason")))


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the typed columns of the valid lines."""
    return parsed.where(F.isnull("reason")).drop("line_text", "reason")


def get_rejected_lines(parsed: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Return each file's distinct rejected lines for quarantine, with the rejection reason and occurrence count."""
    rejected = parsed.where(F.isnotnull("reason"))
    return rejected.groupBy(*file_columns, "line_text", "reason").agg(
        F.count("*").alias("n_lines")
    )


def validate_lookup(parsed: DataFrame) -> DataFrame:
    """Deduplicate a lookup file's lines, count them in ``n_lines`` and set a rejection reason for invalid keys.

    ``iata_code`` is required. Distinct lines that share a code are all rejected, because there is
    no way to tell which is correct.
    """
    lines = parsed.groupBy(*parsed.columns).agg(F.count("*").alias("n_lines"))
    null_checked = lines.withColumn(
        "reason", F.coalesce("reason", F.when(F.isnull("iata_code"), "missing_code"))
    )
    n_valid_per_code = F.count_if(F.isnull("reason")).over(
        Window.partitionBy("iata_code")
    )
    return null_checked.withColumn(
        "reason", F.coalesce("reason", F.when(n_valid_per_code > 1, "conflicting_code"))
    )
