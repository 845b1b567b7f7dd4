"""Clean raw flight records and enrich them with airline and airport attributes."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateboard.flights.measures import CAUSES, DELAYS
from lateboard.functions.calendar import date_from_parts
from lateboard.functions.values import all_not_null
from lateboard.operators.columns import (
    explode_rows,
    drop_missing,
    nans_to_nulls,
    require_columns,
)
from lateboard.operators.lookups import join_dimension

log = logging.getLogger(__name__)

_DATE_PARTS = ("year", "month", "day")


def flight_date() -> Column:
    return date_from_parts(*map(F.col, _DATE_PARTS))


def clean(flights: DataFrame) -> DataFrame:
    """Drop flights that were cancelled or diverted, or are missing a departure or arrival delay.

    Converts NaN to null, fills missing delay-cause minutes with 0, drops ``cancellation_reason`` and
    adds ``fl_date`` (null for invalid dates). Other columns pass through.
    """
    require_columns(
        flights, ("cancelled", "diverted", *_DATE_PARTS, *DELAYS, *CAUSES), "flights"
    )
    completed = drop_missing(flights.where("cancelled = 0 AND diverted = 0"), DELAYS)
    filled = nans_to_nulls(completed.drop("cancellation_reason")).fillna(0, CAUSES)
    return filled.withColumn("fl_date", flight_date())


def warn_missing_dates(n_undated: int) -> None:
    """Warn about clean flights without a valid date, which get no holiday flags or hourly congestion."""
    log.log(
        logging.WARNING if n_undated else logging.INFO,
        "%d clean flights have no valid date",
        n_undated,
    )


def compute_cleaning_funnel(flights: DataFrame) -> DataFrame:
    """Count the raw flights dropped by each :func:`clean` rule, in order, and the flights that remain."""
    outcomes = {
        "cancelled": ~F.col("cancelled").eqNullSafe(0),
        "diverted": ~F.col("diverted").eqNullSafe(0),
        "missing_delay": ~all_not_null(DELAYS),
        "kept_without_date": flight_date().isNull(),
        "kept": F.lit(True),
    }
    first_match = F.coalesce(
        *(F.when(condition, outcome) for outcome, condition in outcomes.items())
    )

    def build_funnel_row(ordinal: int, outcome: str) -> dict:
        n_rows = F.count_if(F.col("first_match") == outcome)
        return {
            "ordinal": ordinal,
            "outcome": outcome,
            "n_rows": n_rows,
            "share": F.try_divide(n_rows, F.count("*")),
        }

    matched = nans_to_nulls(flights).select(first_match.alias("first_match"))
    return matched.agg(
        explode_rows(build_funnel_row(*step) for step in enumerate(outcomes, start=1))
    )


def with_airline_name(df: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``airline_name`` by exact match on IATA code; unmatched codes get null."""
    return join_dimension(
        df, "airline", airlines, "iata_code", {"airline": "airline_name"}
    )


def _with_airport(
    df: DataFrame, airports: DataFrame, join_key: str, prefix: str
) -> DataFrame:
    suffixes = {
        "airport": "airport_name",
        "city": "city",
        "state": "state",
        "latitude": "lat",
        "longitude": "lon",
    }
    attributes = {
        source_column: f"{prefix}_{suffix}"
        for source_column, suffix in suffixes.items()
    }
    return join_dimension(
        df, join_key, nans_to_nulls(airports), "iata_code", attributes
    )


def with_origin(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the origin airport's name, city, state and coordinates by exact match on IATA code."""
    return _with_airport(df, airports, "origin_airport", "origin")


def with_destination(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the destination airport's name, city, state and coordinates by exact match on IATA code."""
    return _with_airport(df, airports, "destination_airport", "dest")


def enrich(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the airline name and the origin and destination attributes without adding or dropping rows."""
    return with_destination(
        with_origin(with_airline_name(flights, airlines), airports), airports
    )
