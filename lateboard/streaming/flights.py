"""Streaming jobs that update tables as flight records arrive.

Records can arrive months late and must still count toward their event-time hour or month, so the
aggregations have no watermark. Their state holds one row per group, not per flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateboard.flights.cleaning import clean, enrich, with_airline_name
from lateboard.flights.features import (
    AIRPORT_HOUR,
    CALENDAR_FEATURES,
    with_calendar,
    with_target,
)
from lateboard.flights.measures import ANOMALY_MEASURES, DELAYS
from lateboard.ml.isolation_forest import ANOMALOUS, IsolationForest
from lateboard.operators.columns import drop_missing
from lateboard.operators.lateness import aggregate_delays
from lateboard.operators.ordering import report_rank
from lateboard.plans.anomalies import score_flights
from lateboard.plans.inputs import load_clean, load_lookups
from lateboard.sources.keyed_table import KeyedTable
from lateboard.sources.outputs import OutputDirectory
from lateboard.sources.tables import read_table, stream_table
from lateboard.streaming.sinks import append_batch, run_available_now, read_batches
from lateboard.workspace import create_small_dataframe

__all__ = [
    "stream_airline_delays",
    "stream_anomaly_alerts",
    "stream_enriched_flights",
    "stream_hourly_congestion",
]


def stream_enriched_flights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, enrich and label new flight records, append them to ``enriched_flights``, and return that table."""
    out = OutputDirectory.open(spark, out_dir, "stream_enriched_flights")
    enriched = enrich(
        with_calendar(_stream_labelled_flights(spark, data_dir)),
        *load_lookups(spark, data_dir),
    ).select(
        "row_id",
        "fl_date",
        "airline",
        "airline_name",
        "origin_airport",
        "origin_state",
        "destination_airport",
        "dest_state",
        *DELAYS,
        *CALENDAR_FEATURES,
        "is_delayed",
    )
    run_available_now(
        enriched.writeStream.format("parquet").option(
            "path", out.path("enriched_flights")
        ),
        out,
    )
    return read_batches(out, "enriched_flights", enriched.schema)


def stream_hourly_congestion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain departure and delay metrics per airport and hour in ``hourly_congestion``, and return that table.

    Each micro-batch upserts only the airport-hours that changed.
    """
    out = OutputDirectory.open(spark, out_dir, "stream_hourly_congestion")
    hourly_stats = aggregate_delays(
        with_calendar(_stream_labelled_flights(spark, data_dir)), AIRPORT_HOUR
    ).drop("n_rows")
    table = KeyedTable(spark, out.path("hourly_congestion"), AIRPORT_HOUR)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if table.exists():
            table.merge(batch)
        else:
            table.replace(batch)

    run_available_now(
        hourly_stats.writeStream.outputMode("update").foreachBatch(upsert_batch), out
    )
    return (
        table.read()
        if table.exists()
        else create_small_dataframe(spark, [], hourly_stats.schema)
    )


def stream_airline_delays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a monthly ranking of airlines by mean delay in ``scoreboard``, and return that table."""
    out = OutputDirectory.open(spark, out_dir, "stream_airline_delays")
    keys = ["airline_name", "month"]
    flights = with_airline_name(
        _stream_labelled_flights(spark, data_dir),
        read_table(spark, data_dir, "airlines"),
    )
    monthly_stats = aggregate_delays(flights, keys).drop("n_rows")
    table = KeyedTable(spark, out.path("scoreboard"), keys)

    def with_rank(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "mean_rank", report_rank("mean_delay", "airline_name", within=["month"])
        )

    # One flight can change every rank in its month, and the table is small, so overwrite it in full.
    run_available_now(
        monthly_stats.writeStream.outputMode("complete").foreachBatch(
            lambda batch, _: table.replace(with_rank(batch))
        ),
        out,
    )
    return (
        table.read()
        if table.exists()
        else with_rank(create_small_dataframe(spark, [], monthly_stats.schema))
    )


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score new flight records with a saved anomaly model, and return all scores so far.

    Appends all scores to ``scores`` and anomalous ones to ``alerts``. If ``out_dir`` has no ``model``
    yet, one is first trained on the available flights; later runs reuse it.
    """
    out = OutputDirectory.open(spark, out_dir, "stream_anomaly_alerts")
    flights = drop_missing(_stream_labelled_flights(spark, data_dir), ANOMALY_MEASURES)

    def score_stream(forest: IsolationForest) -> DataFrame:
        is_alert = (F.col("anomaly") == ANOMALOUS).alias("is_alert")
        return forest.score(flights).select(
            "row_id", "origin_airport", "arrival_delay", "anomaly_score", is_alert
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(
            out,
            "alerts",
            batch_id,
            append_batch(out, "scores", batch_id, batch).where("is_alert"),
        )

    if not IsolationForest.is_saved(spark, out.path("model")):
        forest, _ = score_flights(load_clean(spark, data_dir))
        if not forest.scaler.n_rows:
            return create_small_dataframe(spark, [], score_stream(forest).schema)
        forest.save(spark, out.path("model"))
    scores = score_stream(IsolationForest.load(spark, out.path("model")))
    run_available_now(scores.writeStream.foreachBatch(write_batch), out)
    return read_batches(out, "scores", scores.schema)


def _stream_labelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_target(clean(stream_table(spark, data_dir, "flights")))
