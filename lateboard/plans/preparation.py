"""Jobs that clean flights and derive their features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateboard.flights.cleaning import clean, enrich, warn_missing_dates
from lateboard.flights.features import (
    CALENDAR_FEATURES,
    CONGESTION_KEYS,
    ROUTE,
    enrich_feature_table,
    count_congestion,
    feature_table,
    with_congestion,
)
from lateboard.plans.inputs import load_clean, load_flights, load_lookups
from lateboard.sources.outputs import OutputDirectory
from lateboard.sources.tables import read_table
from lateboard.workspace import materialize

__all__ = [
    "build_feature_table",
    "calendar_features",
    "clean_flights",
    "congestion_features",
    "enrich_flights",
    "preview_flights",
]


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_others: bool = False,
) -> DataFrame:
    """Clean and enrich the flights, derive all their features, and write ``processed_flights`` as CSV.

    With ``keep_others``, flight columns that no job uses, such as a tail number, are also passed through.
    """
    flights = clean(read_table(spark, data_dir, "flights", keep_others))
    features = feature_table(flights, *load_lookups(spark, data_dir))
    out = OutputDirectory.open(spark, out_dir, "build_feature_table")
    return out.write_csv("processed_flights", features, flights.count())


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep completed flights with known delays, fill missing delay-cause minutes and add the flight date."""
    flights = load_clean(spark, data_dir)
    warn_missing_dates(flights.where(F.isnull("fl_date")).count())
    return flights


def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cleaned flights with the carrier name and both airports' name, city, state and coordinates."""
    return enrich(load_clean(spark, data_dir), *load_lookups(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the departure hour, period of day, season, and weekend and holiday flags for each cleaned flight."""
    return load_flights(spark, data_dir).select("row_id", "fl_date", *CALENDAR_FEATURES)


def congestion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cleaned flight, count departures from its airport in the same hour and flights on its route."""
    flights = with_congestion(load_flights(spark, data_dir))
    return flights.select("row_id", *ROUTE, "fl_date", "dep_hour", *CONGESTION_KEYS)


def preview_flights(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of the feature table by ``row_id``, without building the full table."""
    flights = load_flights(spark, data_dir)
    max_row_id = (
        flights.select("row_id")
        .orderBy("row_id")
        .limit(n)
        .agg(F.max("row_id"))
        .first()[0]
    )
    preview_df = materialize(flights.where(F.col("row_id") <= F.lit(max_row_id)))

    def count_matches(feature: str) -> DataFrame:
        matching_flights = flights.join(
            F.broadcast(preview_df), list(CONGESTION_KEYS[feature]), "left_semi"
        )
        return materialize(count_congestion(matching_flights, feature))

    features = with_congestion(
        preview_df, {feature: count_matches(feature) for feature in CONGESTION_KEYS}
    )
    return enrich_feature_table(features, *load_lookups(spark, data_dir))
