"""Calendar, congestion and target features for cleaned flights."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateboard.flights.cleaning import enrich, warn_missing_dates
from lateboard.functions import calendar
from lateboard.functions.values import all_not_null, flag
from lateboard.operators.lookups import KEY_ROWS, join_lookup
from lateboard.workspace import materialize, run_concurrently

DELAY_THRESHOLD_MINUTES = 15

CALENDAR_FEATURES = (
    "day_period",
    "dep_hour",
    "season",
    "is_weekend",
    "is_holiday",
    "near_holiday",
)

ROW_ID = ("row_id",)
AIRPORT_HOUR = ("origin_airport", "fl_date", "dep_hour")
ROUTE = ("origin_airport", "destination_airport")

# Grouping keys for each congestion feature. Only flights with a non-null flight number are counted.
CONGESTION_KEYS = {"flights_same_hour_origin": AIRPORT_HOUR, "route_popularity": ROUTE}


def with_calendar(
    flights: DataFrame, holidays: Collection[date] = calendar.HOLIDAYS
) -> DataFrame:
    """Add the ``CALENDAR_FEATURES`` columns. Requires an ``fl_date`` column."""
    hour = calendar.hhmm_hour(F.col("scheduled_departure"))
    day = F.col("fl_date")
    return flights.withColumns(
        {
            "day_period": calendar.day_period(hour),
            "dep_hour": hour,
            "season": calendar.season(F.col("month")),
            "is_weekend": calendar.is_weekend(F.col("day_of_week")),
            "is_holiday": calendar.is_holiday(day, holidays),
            "near_holiday": calendar.near_holiday(day, holidays),
        }
    )


def with_target(
    flights: DataFrame, threshold_minutes: float = DELAY_THRESHOLD_MINUTES
) -> DataFrame:
    """Add the ``is_delayed`` label: 1 if the arrival delay is at least ``threshold_minutes``, otherwise 0."""
    return flights.withColumn(
        "is_delayed", flag(F.col("arrival_delay") >= threshold_minutes)
    )


def count_congestion(flights: DataFrame, feature: str) -> DataFrame:
    """Compute a congestion feature and the row count per key. The feature is null if any key column is null."""
    keys = CONGESTION_KEYS[feature]
    n_flights = F.when(all_not_null(keys), F.count("flight_number"))
    return flights.groupBy(*keys).agg(
        n_flights.alias(feature), F.count("*").alias(KEY_ROWS)
    )


def build_congestion_tables(flights: DataFrame) -> dict[str, DataFrame]:
    """Materialize both :func:`count_congestion` tables and return them keyed by feature name."""
    tasks = {
        feature: partial(materialize, count_congestion(flights, feature))
        for feature in CONGESTION_KEYS
    }
    return run_concurrently(flights.sparkSession, tasks)


def count_total_flights(congestion_tables: Mapping[str, DataFrame]) -> int:
    """Return the total flight count from :func:`build_congestion_tables` output, and warn about missing dates."""
    hourly_counts = congestion_tables["flights_same_hour_origin"]
    counts_by_has_date = dict(
        hourly_counts.groupBy(F.isnotnull("fl_date")).sum(KEY_ROWS).collect()
    )
    warn_missing_dates(counts_by_has_date.get(False, 0))
    return sum(counts_by_has_date.values())


def with_congestion(
    flights: DataFrame, congestion_tables: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Add both congestion features, computed from ``flights`` unless ``congestion_tables`` is provided.

    Aggregating and joining back avoids the skew of a window function, which would send all rows
    for a busy hour or route to a single task.
    """
    for feature, counts in (
        congestion_tables or build_congestion_tables(flights)
    ).items():
        flights = join_lookup(flights, counts, CONGESTION_KEYS[feature], ROW_ID)
    return flights


def with_congestion_placeholders(flights: DataFrame) -> DataFrame:
    """Add placeholder columns that are null exactly where the congestion features would be, without aggregating."""
    return flights.withColumns(
        {
            feature: F.when(all_not_null(keys), 0).cast("long")
            for feature, keys in CONGESTION_KEYS.items()
        }
    )


def enrich_feature_table(
    features_df: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Add airline and airport attributes to fully featurized flights, in the feature table's column order.

    The wide string columns are joined last to keep them out of shuffles.
    """
    enriched = enrich(features_df, airlines, airports)
    derived_columns = (*CALENDAR_FEATURES, *CONGESTION_KEYS, "is_delayed")
    return enriched.select(
        *(name for name in enriched.columns if name not in derived_columns),
        *derived_columns,
    )


def feature_table(
    clean_flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return cleaned flights with airline and airport attributes plus calendar, congestion and target features."""
    flights = with_target(with_calendar(clean_flights))
    congestion_tables = build_congestion_tables(flights)
    count_total_flights(congestion_tables)
    return enrich_feature_table(
        with_congestion(flights, congestion_tables), airlines, airports
    )
