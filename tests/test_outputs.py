"""Tests for CSV table output."""

import pandas as pd

from lateboard.plans.preparation import build_feature_table
from lateboard.sources import outputs
from tests.builders import make_flight, write_tables
from tests.comparison import assert_same_rows


def test_large_feature_table_is_gzipped_and_round_trips(spark, tmp_path, monkeypatch):
    # Use synthetic carrier codes to exercise CSV quoting.
    flights = [
        make_flight(1),
        make_flight(2, airline='a,"b"\nc'),
        make_flight(3, airline=""),
        make_flight(4, airline=None),
    ]
    data_dir = write_tables(tmp_path / "data", flights=flights)
    uncompressed_df = build_feature_table(spark, data_dir, str(tmp_path / "short"))
    monkeypatch.setattr(outputs, "PLAIN_CSV_ROWS", 3)
    assert_same_rows(
        build_feature_table(spark, data_dir, str(tmp_path / "long")),
        uncompressed_df,
        tolerance=0,
    )
    for pattern in ("short/processed_flights/*.csv", "long/processed_flights/*.csv.gz"):
        assert sorted(
            row_id
            for part_file in tmp_path.glob(pattern)
            for row_id in pd.read_csv(part_file).row_id
        ) == [1, 2, 3, 4]
