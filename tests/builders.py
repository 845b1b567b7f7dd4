"""Builders for small test tables. All carriers, airports, flights and forecasts are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from lateboard.sources.schemas import FLIGHT_COLUMNS, TABLE_SCHEMAS

NAN = float("nan")

AIRLINES = [
    {"iata_code": "A1", "airline": "Amber Aéro, Ltd."},
    {"iata_code": "A2", "airline": "Amber Aéro, Ltd."},
    {"iata_code": "B1", "airline": ' "Blue" \\ Wings '},
    {"iata_code": "C1", "airline": None},
    {"iata_code": "D1", "airline": ""},
]

AIRPORTS = [
    {
        "iata_code": "AAA",
        "airport": "Far\r\nField\n",
        "city": "NA",
        "state": "N",
        "latitude": 1.5,
        "longitude": -2.25,
    },
    {
        "iata_code": "BBB",
        "airport": "L'Est\xa0",
        "city": "",
        "state": "E",
        "latitude": NAN,
        "longitude": None,
    },
    {
        "iata_code": "CCC",
        "airport": "#3",
        "city": "\x00",
        "state": None,
        "latitude": 0.1,
        "longitude": 1e-7,
    },
    {
        "iata_code": "ZZZ",
        "airport": "Unused",
        "city": "Far",
        "state": "W",
        "latitude": 9.0,
        "longitude": 9.0,
    },
]


def make_flight(row_id: int, **overrides) -> dict:
    """Build a flight record, defaulting to an on-time flight on Monday, 2 March 2015."""
    defaults = {
        "row_id": row_id,
        "year": 2015,
        "month": 3,
        "day": 2,
        "day_of_week": 1,
        "airline": "A1",
        "flight_number": 7,
        "origin_airport": "AAA",
        "destination_airport": "BBB",
        "scheduled_departure": 830,
        "departure_delay": 1.0,
        "arrival_delay": 2.0,
        "scheduled_time": 100.0,
        "elapsed_time": 101.0,
        "air_time": 80.0,
        "taxi_out": 15.0,
        "taxi_in": 6.0,
        "distance": 600,
        "cancelled": 0,
        "diverted": 0,
    }
    return defaults | overrides


def make_revision(revision_id: int, row_id: int, hour: int | None, **overrides) -> dict:
    revised_at = None if hour is None else datetime(2016, 1, 1, hour, tzinfo=UTC)
    return make_flight(row_id, **overrides) | {
        "revision_id": revision_id,
        "revised_at": revised_at,
    }


def make_csv_body(flights: list[dict], columns=FLIGHT_COLUMNS) -> str:
    lines = (
        ",".join("" if row.get(name) is None else str(row[name]) for name in columns)
        for row in flights
    )
    return "\n".join([",".join(columns).upper(), *lines])


def add_file(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table to simulate an incremental load."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])),
        table_dir / file_name,
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def make_edge_case_flights(n_rows: int, seed: int = 1) -> list[dict]:
    """Generate flights with nulls, NaNs, boundary values, invalid dates, malformed codes and duplicates."""
    rng = random.Random(seed)
    minutes = [
        -70.0,
        -60.0,
        -5.0,
        0.0,
        0.25,
        14.0,
        15.0,
        15.0,
        36.0,
        180.0,
        250.0,
        1500.0,
        NAN,
        None,
    ]
    choices = {
        "year": [2015] * 12 + [2016, 0, None],
        "month": [1, 1, 2, 3, 7, 7, 11, 12, 13, 0, None],
        "day": [1, 2, 3, 4, 4, 26, 29, 31, -1, None],
        "day_of_week": [0, 1, 5, 6, 7, 9, None],
        "airline": ["A1", "A2", "B1", "C1", "D1", "a1", "A1 ", "nan", None],
        "flight_number": [1, 2, 3, None],
        "origin_airport": [
            "AAA",
            "AAA",
            "BBB",
            "CCC",
            "aaa",
            "10423",
            "",
            "\uff21",
            "\U0001d400",
            None,
        ],
        "destination_airport": ["AAA", "BBB", "CCC", "BBB ", None],
        "scheduled_departure": [
            -5,
            5,
            459,
            500,
            1159,
            1200,
            1700,
            2059,
            2100,
            2400,
            2530,
            None,
        ],
        "distance": [0, 500, 501, 1000, 2500, 6000, 6001, None],
        "cancelled": [0] * 15 + [1, 2, None],
        "diverted": [0] * 15 + [1, None],
        "cancellation_reason": [None, None, "B"],
        "taxi_in": [6.0, None],
        "air_time": [None, NAN],
        **dict.fromkeys(
            [
                "departure_delay",
                "arrival_delay",
                "scheduled_time",
                "elapsed_time",
                "taxi_out",
            ],
            minutes,
        ),
        **dict.fromkeys(
            ["air_system_delay", "airline_delay", "late_aircraft_delay"],
            [None] * 6 + minutes[3:],
        ),
    }
    overrides = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(n_rows)
    ]
    # A third of the rows are duplicates of the default flight, differing only in row_id.
    return [
        (
            make_flight(row_id)
            if row_id % 3 == 2
            else make_flight(row_id, **overrides[row_id])
        )
        for row_id in range(n_rows)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(2)
    revisions = [
        make_revision(revision_id, rng.randrange(370, 410), rng.choice([None, 1, 2]))
        | {name: row.get(name) for name in FLIGHT_COLUMNS}
        for revision_id, row in enumerate(make_edge_case_flights(70, seed=3))
    ]
    forecasts = [
        {
            "forecast_id": forecast_id,
            "row_id": rng.choice([None, 2, *rng.sample(range(410), 8)]),
            "forecaster": rng.choice(["ash", "Ash", "elm", None]),
            "delay_probability": rng.choice(
                [0.0, 0.5, 1.0, NAN, None, *(round(rng.random(), 2) for _ in range(5))]
            ),
            "predicted_minutes": rng.choice([0.0, 7.25, 15.0, 60.5, NAN, None]),
        }
        for forecast_id in range(600)
    ]
    singleton_forecast = {
        "forecast_id": 600,
        "row_id": 2,
        "forecaster": "fir",
        "delay_probability": 0.5,
        "predicted_minutes": 30.0,
    }
    return {
        "flights": make_edge_case_flights(400),
        "airlines": AIRLINES,
        "airports": AIRPORTS,
        "flight_revisions": revisions + revisions[:5],
        "planned_flights": [
            row | {"plan_id": row["row_id"]}
            for row in make_edge_case_flights(40, seed=4)
        ],
        "delay_forecasts": [*forecasts, *forecasts[:20], singleton_forecast],
    }
