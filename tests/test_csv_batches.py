"""Test the size of CSV batches sent to Python workers, using synthetic files."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lateboard.catalog import JOBS
from lateboard.sources import csv_lines
from lateboard.workspace import BATCH_BYTES_SETTING, limit_arrow_batch_bytes
from tests.sessions import session_settings

N_FILES = 150


@pytest.fixture
def watched_dir(tmp_path, monkeypatch):
    """Write 15 MB of files (100 valid lines and one invalid line each) and make parsing fail on batches over 5 MiB."""
    body = "TAIL_NUMBER,YEAR\n" + f"{'x' * 994},2015\n" * 100 + "x,soon\n"
    files = pa.table(
        {
            "file_id": range(N_FILES),
            "file_name": ["sent.csv"] * N_FILES,
            "body": [body] * N_FILES,
        }
    )
    pq.write_table(files, tmp_path / "flight_files.parquet")
    parse_batch = csv_lines._parse_batch

    def parse_with_size_check(batch, *options):
        if batch.nbytes > 5 << 20:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return parse_batch(batch, *options)

    monkeypatch.setattr(csv_lines, "_parse_batch", parse_with_size_check)
    return str(tmp_path)


def test_batch_limit_resets_on_outermost_exit_and_preserves_lower_session_limit(spark):
    with limit_arrow_batch_bytes(spark, 1_000):
        with limit_arrow_batch_bytes(spark, 1_000):
            limit = spark.conf.get(BATCH_BYTES_SETTING)
        assert spark.conf.get(BATCH_BYTES_SETTING, None) == limit
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None
    with session_settings(spark, {BATCH_BYTES_SETTING: "500"}):
        with limit_arrow_batch_bytes(spark, 1_000):
            assert spark.conf.get(BATCH_BYTES_SETTING) == "500"
        assert spark.conf.get(BATCH_BYTES_SETTING) == "500"


def test_streaming_uses_small_batches(spark, watched_dir):
    counts = JOBS["stream_flight_files"](spark, watched_dir).select(
        "file_id", "n_accepted", "n_rejected"
    )
    assert sorted(counts.collect()) == [(file_id, 100, 1) for file_id in range(N_FILES)]


def test_ingestion_uses_small_batches(spark, watched_dir):
    counts = (
        JOBS["ingest_flight_files"](spark, watched_dir)
        .groupBy("file_id", "year")
        .count()
    )
    assert sorted(counts.collect()) == [
        (file_id, 2015, 100) for file_id in range(N_FILES)
    ]


def test_validation_uses_small_batches(spark, watched_dir):
    rejected = JOBS["rejected_flight_lines"](spark, watched_dir)
    assert sorted(rejected.collect()) == [
        (file_id, "x,soon", "bad_number", 1) for file_id in range(N_FILES)
    ]


@pytest.mark.parametrize("own_limit", ["268435456", "64m", "1GB"])
def test_batches_stay_small_when_session_limit_is_large(spark, watched_dir, own_limit):
    with session_settings(spark, {BATCH_BYTES_SETTING: own_limit}):
        rejected = JOBS["rejected_flight_lines"](spark, watched_dir).collect()
        assert spark.conf.get(BATCH_BYTES_SETTING) == own_limit
    assert sorted(rejected) == [
        (file_id, "x,soon", "bad_number", 1) for file_id in range(N_FILES)
    ]
