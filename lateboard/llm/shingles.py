"""Global ordering of word shingles, which the Jaccard join partitions into fragments.

Shingles are ordered by ascending document frequency. Those unique to one document cannot contribute to an overlap
and are dropped. Those that occur in exactly the same documents are interchangeable, so they are merged into one
*bundle* whose *weight* is the shingle count. A long shared passage then costs no more than a single shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateboard.llm.shards import (
    gather,
    group_by_hash,
    assign_hash_range,
    scatter,
    shard_count,
)
from lateboard.llm.text import (
    COUNTING_BYTES,
    GOLDEN_GAMMA,
    RaggedArray,
    find_sorted,
    hash_words,
    iter_blocks,
    mix64,
)

FINGERPRINT_COLUMNS = ["fingerprint_0", "fingerprint_1"]
# A bundle id is also its sort key: log2 of its frequency is shifted by this many bits, with a hash in the low bits.
FREQUENCY_SHIFT = 57

_MAX_HOT_SHINGLES = 1 << 18
# A shingle is considered skewed within a block if it occurs in this fraction of the block's documents.
_SKEW_SHARE_THRESHOLD = 1 / 256


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Hash each text's distinct ``width``-word shingles. A shorter text yields one, or none if it has no words."""
    words = hash_words(texts)
    padding = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    return words.padded(0, padding).windows(width).distinct()


def profile_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's ``n_shingles``, 128-bit shingle set fingerprint, and skewed shingles (``crowded``)."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, COUNTING_BYTES):
            sets = shingle_sets(block["text"], width)
            sorted_hashes = np.sort(sets.values)
            cutoff = max(1, int(block.num_rows * _SKEW_SHARE_THRESHOLD))
            frequent = np.unique(
                sorted_hashes[cutoff:][
                    sorted_hashes[cutoff:] == sorted_hashes[:-cutoff]
                ]
            )
            skewed = sets.where(find_sorted(frequent, sets.values) < len(frequent))
            fingerprint_parts = (
                sets.sums(values).view(np.int64)
                for values in (sets.values, mix64(sets.values))
            )
            skewed_lists = pa.ListArray.from_arrays(
                skewed.bounds, skewed.values.view(np.int64)
            )
            names = ["doc_id", "n_shingles", *FINGERPRINT_COLUMNS, "crowded"]
            yield pa.record_batch(
                [block["doc_id"], sets.sizes, *fingerprint_parts, skewed_lists], names
            )

    schema = "doc_id long, n_shingles long, fingerprint_0 long, fingerprint_1 long, crowded array<long>"
    return texts.mapInArrow(profile_batches, schema)


def build_shared_bundles(
    texts: DataFrame, profiles: DataFrame, width: int, hot_threshold: int
) -> DataFrame:
    """Return one row per ``doc_id`` and ``bundle`` of shingles shared with other documents, with its ``weight``.

    Postings are sharded by shingle. Hot shingles, flagged as skewed in at least ``hot_threshold`` documents,
    are sharded by document instead, and each forms its own bundle. Treating a shingle as hot affects only
    its position in the ordering, never the overlap counts.
    """
    n_shards = shard_count(profiles.agg(F.sum("n_shingles")).first()[0] or 0)
    skewed_counts = (
        profiles.select(F.explode("crowded").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hot_shingles = skewed_counts.where(F.col("count") >= hot_threshold).orderBy(
        F.desc("count"), "shingle"
    )
    hot_table = hot_shingles.limit(_MAX_HOT_SHINGLES).toArrow().sort_by("shingle")
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in hot_table.columns]
    )

    def lookup_hot_counts(shingles: np.ndarray) -> np.ndarray:
        hot_keys, counts = hot_broadcast.value
        return np.append(counts, 0)[find_sorted(hot_keys, shingles.view(np.int64))]

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, COUNTING_BYTES):
            sets = shingle_sets(block["text"], width)
            doc_ids = np.repeat(block["doc_id"].to_numpy().view(np.uint64), sets.sizes)
            shard_keys = sets.values.copy()
            is_hot = lookup_hot_counts(sets.values) > 0
            shard_keys[is_hot] = mix64(doc_ids[is_hot])
            yield scatter(
                assign_hash_range(shard_keys, n_shards),
                shingles=sets.values,
                holders=doc_ids,
            )

    def bundle_shard(shard: pa.Table) -> pa.Table:
        shingles, posting_lists = group_by_hash(
            gather(shard["shingles"]), gather(shard["holders"])
        )
        hot_counts = lookup_hot_counts(shingles)
        doc_freqs = np.where(hot_counts > 0, hot_counts, posting_lists.sizes)
        signatures = np.where(
            hot_counts > 0,
            shingles,
            posting_lists.sums(mix64(posting_lists.values + GOLDEN_GAMMA)),
        )

        shared = np.flatnonzero(doc_freqs > 1)
        freq_buckets = np.log2(doc_freqs[shared]).astype(np.int64)
        sort_keys = freq_buckets << FREQUENCY_SHIFT | (
            mix64(signatures[shared]) >> 64 - FREQUENCY_SHIFT
        ).view(np.int64)
        bundles, first_idx, weights = np.unique(
            sort_keys, return_index=True, return_counts=True
        )
        members = RaggedArray.counting(posting_lists.sizes[shared[first_idx]])
        doc_ids = posting_lists.values[
            posting_lists.bounds[shared[first_idx]][members.rows] + members.values
        ].view(np.int64)
        return pa.table(
            {
                "doc_id": doc_ids,
                "bundle": bundles[members.rows],
                "weight": weights[members.rows],
            }
        )

    postings = texts.mapInArrow(
        emit_postings, "shard long, shingles binary, holders binary"
    )
    shard_bundles = postings.groupBy("shard").applyInArrow(
        bundle_shard, "doc_id long, bundle long, weight long"
    )
    return shard_bundles.groupBy("doc_id", "bundle").agg(
        F.sum("weight").alias("weight")
    )
