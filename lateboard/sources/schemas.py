"""Declared schemas of the input tables and files."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_TIMETABLE_FIELDS = [
    *_make_fields(_INT, "year", "month", "day", "day_of_week"),
    *_make_fields(_TEXT, "airline"),
    *_make_fields(_INT, "flight_number"),
    *_make_fields(_TEXT, "origin_airport", "destination_airport"),
    *_make_fields(_INT, "scheduled_departure"),
]

_FLIGHT_FIELDS = [
    *_TIMETABLE_FIELDS,
    *_make_fields(
        _DOUBLE, "departure_delay", "arrival_delay", "scheduled_time", "elapsed_time"
    ),
    *_make_fields(_DOUBLE, "air_time", "taxi_out", "taxi_in"),
    *_make_fields(_INT, "distance", "cancelled", "diverted"),
    *_make_fields(_TEXT, "cancellation_reason"),
    *_make_fields(_DOUBLE, "air_system_delay", "security_delay", "airline_delay"),
    *_make_fields(_DOUBLE, "late_aircraft_delay", "weather_delay"),
]

FLIGHT_COLUMNS = tuple(field.name for field in _FLIGHT_FIELDS)

# Row schema of a delivered flight CSV file. The aircraft's tail number is optional.
FLIGHT_CSV_SCHEMA = StructType([*_make_fields(_TEXT, "tail_number"), *_FLIGHT_FIELDS])

TABLE_SCHEMAS = {
    "flights": StructType([*_make_fields(_LONG, "row_id"), *_FLIGHT_FIELDS]),
    "airlines": StructType(_make_fields(_TEXT, "iata_code", "airline")),
    "airports": StructType(
        [
            *_make_fields(_TEXT, "iata_code", "airport", "city", "state", "country"),
            *_make_fields(_DOUBLE, "latitude", "longitude"),
        ]
    ),
    "flight_files": StructType(
        [*_make_fields(_LONG, "file_id"), *_make_fields(_TEXT, "file_name", "body")]
    ),
    "lookup_files": StructType(_make_fields(_TEXT, "file_name", "body")),
    "flight_revisions": StructType(
        [
            *_make_fields(_LONG, "revision_id", "row_id"),
            *_make_fields(TimestampType(), "revised_at"),
            *_FLIGHT_FIELDS,
        ]
    ),
    "planned_flights": StructType(
        [
            *_make_fields(_LONG, "plan_id"),
            *_TIMETABLE_FIELDS,
            *_make_fields(_DOUBLE, "scheduled_time"),
            *_make_fields(_INT, "distance"),
        ]
    ),
    "delay_forecasts": StructType(
        [
            *_make_fields(_LONG, "forecast_id", "row_id"),
            *_make_fields(_TEXT, "forecaster"),
            *_make_fields(_DOUBLE, "delay_probability", "predicted_minutes"),
        ]
    ),
}
