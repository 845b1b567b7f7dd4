"""Batched shuffling of 64-bit hashes: each row packs all the values from one block of texts for one shard.

A corpus has about as many n-grams as words, so one Spark row per n-gram would take several times the text's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lateboard.llm.text import COUNTING_BYTES, RaggedArray, iter_blocks

# A task holds one shard in memory at a time, and the shard count scales with the input.
VALUES_PER_SHARD = 2_000_000
# Fewer shards would be distributed unevenly across the shuffle partitions.
_MIN_SHARDS = 64


def shard_count(n_values: int) -> int:
    return max(_MIN_SHARDS, -(-n_values // VALUES_PER_SHARD))


def assign_hash_range(hashes: np.ndarray, n_ranges: np.ndarray | int) -> np.ndarray:
    """Assign each hash to one of ``n_ranges`` equal-width ranges."""
    return ((hashes >> 32) * np.asarray(n_ranges, np.uint64) >> 32).view(np.int64)


def scatter(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per ``shard``, with its values from each column packed into a binary payload.

    Payloads use a byte stream split layout: the first byte of every value, then the second, and so on.
    This lets shuffle compression remove the unused bytes of counts and ids.
    """
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    bounds = np.flatnonzero(np.diff(shards[order], prepend=-1, append=-2))
    payloads = {}
    for name, values in columns.items():
        raw_bytes = values[order].view(np.uint8).reshape(-1, 8)
        payloads[name] = pa.array(
            (raw_bytes[start:end].T.tobytes() for start, end in pairwise(bounds)),
            pa.binary(),
        )
    return pa.record_batch({"shard": shards[order[bounds[:-1]]], **payloads})


def gather(payloads: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode payloads from :func:`scatter` into a flat array of unsigned integers."""
    byte_planes = [
        np.frombuffer(payload, np.uint8).reshape(8, -1)
        for payload in payloads.to_pylist() or [b""]
    ]
    return np.stack(np.hstack(byte_planes), axis=1).view(np.uint64).ravel()


def count_hashes(
    texts: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], np.ndarray],
    n_shards: int,
    summarize: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Count hashes across all ``texts`` and apply ``summarize`` to each shard's hashes and counts.

    Blocks are pre-aggregated before the shuffle and partial counts are merged incrementally, so
    arbitrarily frequent hashes are safe.
    """

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, COUNTING_BYTES):
            hashes, counts = np.unique(hash_fn(block), return_counts=True)
            yield scatter(
                assign_hash_range(hashes, n_shards), hashes=hashes, counts=counts
            )

    def count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts, n_pending = [], 0
        for batch in batches:
            if n_pending > VALUES_PER_SHARD:
                partial_counts = [_merge_counts(partial_counts)]
                n_pending = 0
            partial_counts.append(
                (gather(batch["hashes"]), gather(batch["counts"]).view(np.int64))
            )
            n_pending += len(partial_counts[-1][0])
        yield summarize(*_merge_counts(partial_counts))

    block_counts = texts.mapInArrow(
        count_blocks, "shard long, hashes binary, counts binary"
    )
    return block_counts.groupBy("shard").applyInArrow(count_shard, schema)


def group_by_hash(
    hashes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct hashes and the values grouped by hash. The input must not be empty."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    bounds = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1], [True]]))
    return hashes[bounds[:-1]], RaggedArray(values[order], bounds)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = group_by_hash(*map(np.concatenate, zip(*partial_counts)))
    return hashes, counts.sums(counts.values)
