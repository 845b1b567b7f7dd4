"""Test that tasks parse CSV text in bounded chunks, using synthetic files."""

from collections import Counter

import pyarrow as pa

from lateboard.sources.csv_lines import _parse_batch


def test_large_batch_is_parsed_in_bounded_chunks():
    text = f"{'x' * 97},1\n" * 1_000
    files = pa.record_batch(
        {
            "file_id": range(200),
            "header": ["CODE,N", "OTHER,N"] * 100,
            "text": [text] * 200,
        }
    )
    line_counts = Counter()
    for parsed in _parse_batch(files, ["file_id"], pa.schema({"n": pa.int32()})):
        assert parsed["line_text"].nbytes < 3 << 20
        line_counts.update(zip(parsed["file_id"].to_pylist(), parsed["n"].to_pylist()))
    assert line_counts == {(file_id, 1): 1_000 for file_id in range(200)}
