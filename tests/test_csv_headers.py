"""Test the size of CSV header batches sent to Python workers, using synthetic files."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lateboard.plans.ingest import flight_file_header_gaps, ingest_flight_files
from lateboard.sources import csv_lines
from lateboard.sources.schemas import FLIGHT_COLUMNS

N_FILES = 200


@pytest.mark.parametrize(
    ("job", "column", "value"),
    [
        (ingest_flight_files, "month", 1),
        (flight_file_header_gaps, "missing_column", "year"),
    ],
)
def test_large_headers_are_validated_in_small_batches(
    spark, tmp_path, monkeypatch, job, column, value
):
    names = [*(name for name in FLIGHT_COLUMNS if name != "year"), "x" * 100_000]
    body = f"{','.join(names)}\n{','.join('1' * len(names))}\n"
    files = pa.table(
        {
            "file_id": range(N_FILES),
            "file_name": ["sent.csv"] * N_FILES,
            "body": [body] * N_FILES,
        }
    )
    pq.write_table(files, tmp_path / "flight_files.parquet")
    column_names = csv_lines.column_names
    n_batches = spark.sparkContext.accumulator(0)

    def column_names_spy(header):
        n_batches.add(1)
        return column_names(header)

    monkeypatch.setattr(csv_lines, "column_names", column_names_spy)
    rows = job(spark, str(tmp_path)).select("file_id", column).collect()
    assert sorted(rows) == [(file_id, value) for file_id in range(N_FILES)]
    assert n_batches.value >= 8
