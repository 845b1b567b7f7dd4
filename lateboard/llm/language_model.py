"""Text scoring with an n-gram model whose counts are stored in a log-frequency Bloom filter.

A text is tokenised into words, with ASCII lowercasing, followed by an end-of-text token. Tokens and
n-grams are represented only by their hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateboard.llm.bloom_filter import (
    DEQUANTISED_COUNTS,
    LevelCache,
    build_shard,
    probe_levels,
)
from lateboard.llm.corpus import prepare_texts
from lateboard.llm.shards import (
    VALUES_PER_SHARD,
    count_hashes,
    gather,
    assign_hash_range,
    scatter,
    shard_count,
)
from lateboard.llm.text import (
    COUNTING_BYTES,
    RaggedArray,
    find_sorted,
    hash_words,
    iter_blocks,
)
from lateboard.workspace import broadcast_file, materialize_as_parquet

# Maximum size of a filter that is broadcast to every executor.
BROADCAST_BYTES = 256 << 20
# Maximum number of exact token counts to broadcast.
MAX_COMMON_TOKENS = 1 << 22

_START, _END = 1, 2
_EMPTY_SHARD = bytes(8)
# A key's lowest bits hold the length of its n-gram.
_LENGTH_MASK = np.uint64(7)
_BYTES_PER_WORD = 6
# Context count at which the interpolation weight against the next lower order reaches half its maximum.
_HALF_WEIGHT_COUNT = 100
_MAX_INTERPOLATION_WEIGHT = 0.5

_SCORE_SCHEMA = "doc_id long, n_tokens long, score double"

_LevelLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation of all n-gram lengths up to ``order``, with add-one smoothing for unigrams."""

    order: int
    n_documents: int
    n_tokens: int
    n_distinct_tokens: int

    @property
    def add_one_total(self) -> int:
        return self.n_tokens + self.n_distinct_tokens + 1

    def log_probabilities(
        self, tokens: RaggedArray, lookup_levels: _LevelLookup
    ) -> np.ndarray:
        def lookup_counts(length: int) -> np.ndarray:
            return DEQUANTISED_COUNTS[lookup_levels(_ngram_keys(tokens, length).values)]

        counts = lookup_counts(1)
        probabilities = (counts + 1) / self.add_one_total
        for length in range(2, self.order + 1):
            context_counts = np.roll(counts, 1)
            context_counts[tokens.bounds[:-1]] = self.n_documents
            # An n-gram cannot be more frequent than its prefix or suffix, so capping removes many false positives.
            counts = np.minimum(
                lookup_counts(length), np.minimum(counts, context_counts)
            )
            weights = (
                _MAX_INTERPOLATION_WEIGHT
                * context_counts
                / (context_counts + _HALF_WEIGHT_COUNT)
            )
            probabilities = (
                weights * counts / np.maximum(context_counts, 1)
                + (1 - weights) * probabilities
            )
        return tokens.sums(np.log10(np.minimum(probabilities, 1.0)))


@dataclass(frozen=True)
class LanguageModel:
    """A sharded n-gram language model.

    ``shards`` has one row per key range, holding its ``filter`` and its ``tokens`` with their exact ``counts``.

    Every method reads ``doc_id`` and ``text`` and ignores other columns. A null text is treated as empty, so it
    has only the end-of-text token. Null and duplicate ids are handled by
    :func:`~lateboard.llm.corpus.deduplicate_by_id`. A model fitted on an empty corpus scores every text as 0,
    and scoring empty input returns no rows.
    """

    shards: DataFrame
    n_shards: int
    filter_bytes: int
    smoothing: Smoothing

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 2) -> LanguageModel:
        """Count every n-gram of up to ``order`` tokens. There is no pruning, so the filter grows with the corpus."""
        if not 1 <= order <= _LENGTH_MASK:
            raise ValueError(f"The order must be from 1 to {_LENGTH_MASK}.")
        texts = prepare_texts(docs).select("text")
        n_documents, n_bytes = texts.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        n_shards = shard_count(order * (n_bytes or 0) // _BYTES_PER_WORD)

        def extract_ngram_keys(block: pa.RecordBatch) -> np.ndarray:
            return _all_ngram_keys(_hash_tokens(block["text"]), order)

        def build_shard_row(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            is_unigram = keys & _LENGTH_MASK == 1
            vocabulary = {
                "tokens": [keys[is_unigram].view(np.int64)],
                "counts": [counts[is_unigram]],
            }
            filter_data = build_shard(keys, counts).tobytes()
            return pa.record_batch(
                {
                    "shard": assign_hash_range(keys[:1], n_shards),
                    "filter": [filter_data],
                    **vocabulary,
                }
            )

        schema = "shard long, filter binary, tokens array<long>, counts array<long>"
        shards = materialize_as_parquet(
            count_hashes(texts, extract_ngram_keys, n_shards, build_shard_row, schema)
        )
        stat_exprs = (
            "length(filter)",
            "aggregate(counts, 0L, (total, count) -> total + count)",
            "size(tokens)",
        )
        filter_bytes, *token_totals = shards.selectExpr(
            *(f"nvl(sum({expr}), 0)" for expr in stat_exprs)
        ).first()
        return cls(
            shards, n_shards, filter_bytes, Smoothing(order, n_documents, *token_totals)
        )

    def score(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Return each document's ``n_tokens``, log10 probability as ``score``, and ``perplexity``.

        A filter of up to ``broadcast_bytes`` is broadcast to avoid a shuffle. A larger filter stays sharded
        and the n-grams are shuffled to the shards in batches. Both strategies give the same result.
        """
        texts = prepare_texts(docs)
        can_broadcast = self.filter_bytes <= broadcast_bytes
        scored_df = (
            self._score_in_place(texts)
            if can_broadcast
            else self._score_by_shards(texts)
        )
        return scored_df.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )

    def baseline(
        self, docs: DataFrame, max_common_tokens: int = MAX_COMMON_TOKENS
    ) -> DataFrame:
        """Compute a unigram baseline from exact counts: each document's ``n_known`` tokens and add-one ``base_score``.

        Tokens with a relative frequency of at least ``1 / max_common_tokens`` are broadcast, which caps their
        number at ``max_common_tokens``. Only the remaining rare tokens need a shuffle join.
        """
        vocabulary = self.shards.select(
            F.inline(F.arrays_zip("tokens", "counts")).alias("token", "count")
        )
        is_common = F.col("count") >= self.smoothing.n_tokens / max_common_tokens
        common_vocabulary = vocabulary.where(is_common).toArrow().sort_by("token")
        broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in common_vocabulary.columns]
        )

        def score_common_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            common_keys = broadcast_vocabulary.value[0]
            common_counts = np.append(broadcast_vocabulary.value[1], 0)
            for block in iter_blocks(batches):
                tokens = _ngram_keys(_hash_tokens(block["text"]), 1)
                keys, inverse_indices = np.unique(
                    tokens.values.view(np.int64), return_inverse=True
                )
                counts = common_counts[find_sorted(common_keys, keys)][inverse_indices]
                rare_tokens = tokens.where(counts == 0)
                sums = {
                    "n_known": tokens.sizes - rare_tokens.sizes,
                    "log_counts": tokens.sums(np.log10(counts + 1)),
                }
                rare_lists = pa.ListArray.from_arrays(
                    rare_tokens.bounds, rare_tokens.values.view(np.int64)
                )
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "n_tokens": tokens.sizes,
                        **sums,
                        "rare": rare_lists,
                    }
                )

        schema = "doc_id long, n_tokens long, n_known long, log_counts double, rare array<long>"
        common_scores = materialize_as_parquet(
            prepare_texts(docs).mapInArrow(score_common_tokens, schema)
        )
        rare_counts = common_scores.select(
            "doc_id", F.explode("rare").alias("token")
        ).join(vocabulary.where(~is_common), "token")
        partial_scores = common_scores.drop("rare").union(
            rare_counts.select(
                "doc_id", F.lit(0), F.lit(1), F.log10(F.col("count") + 1)
            )
        )
        base_score = F.sum("log_counts") - F.sum("n_tokens") * math.log10(
            self.smoothing.add_one_total
        )
        return partial_scores.groupBy("doc_id").agg(
            F.sum("n_known").alias("n_known"), base_score.alias("base_score")
        )

    def _score_in_place(self, texts: DataFrame) -> DataFrame:
        (file_name, shard_sizes), smoothing = self._broadcast_filter, self.smoothing

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filter_words = np.asarray(
                np.memmap(SparkFiles.get(file_name), np.uint64, mode="r")
            )
            lookup_levels = LevelCache(
                RaggedArray.of_sizes(filter_words, shard_sizes)
            ).levels_of
            for block in iter_blocks(batches):
                yield _score_documents(
                    block["doc_id"],
                    _hash_tokens(block["text"]),
                    smoothing,
                    lookup_levels,
                )

        return texts.mapInArrow(score_blocks, _SCORE_SCHEMA)

    @cached_property
    def _broadcast_filter(self) -> tuple[str, np.ndarray]:
        """Broadcast the concatenated shards as a single file, shared by the workers on each executor.

        Returns the file name and the shard sizes in 64-bit words.
        """
        shard_ids = range(self.n_shards)
        bytes_by_shard = dict(self.shards.select("shard", F.length("filter")).collect())
        filter_rows = self.shards.orderBy("shard").select("filter").toLocalIterator()
        chunks = (
            next(filter_rows)["filter"] if shard in bytes_by_shard else _EMPTY_SHARD
            for shard in shard_ids
        )
        shard_sizes = np.array(
            [bytes_by_shard.get(shard, len(_EMPTY_SHARD)) // 8 for shard in shard_ids]
        )
        return broadcast_file(self.shards.sparkSession, chunks), shard_sizes

    def _score_by_shards(self, texts: DataFrame) -> DataFrame:
        """Score texts by shuffling batched lookup requests to the filter shards.

        Each block of texts sends one request of distinct keys per shard and receives one byte per key.
        Blocks and requests are materialized in the same table so they stay consistent across task retries.
        """
        smoothing = self.smoothing
        n_shards = self.n_shards

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches, COUNTING_BYTES):
                keys = _distinct_ngram_keys(
                    _hash_tokens(block["text"]), smoothing.order
                )
                tables = map(
                    pa.table,
                    (block, scatter(assign_hash_range(keys, n_shards), keys=keys)),
                )
                rows = pa.concat_tables(tables, promote_options="default")
                yield from rows.append_column(
                    "block", pa.repeat(block["doc_id"][0], len(rows))
                ).to_batches()

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            tokens = _hash_tokens(block["text"].combine_chunks())
            requested_keys = _distinct_ngram_keys(tokens, smoothing.order)
            levels = np.frombuffer(
                b"".join(responses.sort_by("shard")["levels"].to_pylist()), np.uint8
            )
            doc_ids = block["doc_id"].combine_chunks()
            return pa.table(
                _score_documents(
                    doc_ids,
                    tokens,
                    smoothing,
                    lambda keys: levels[np.searchsorted(requested_keys, keys)],
                )
            )

        staged_df = materialize_as_parquet(
            texts.mapInArrow(
                build_requests,
                "doc_id long, text string, shard long, keys binary, block long",
            )
        )
        blocks = staged_df.where(F.isnull("shard")).select("block", "doc_id", "text")
        responses = self._probe_in_shards(
            staged_df.where(F.isnotnull("shard")).select("block", "shard", "keys")
        )
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(score_block, _SCORE_SCHEMA)
        )

    def _probe_in_shards(self, requests: DataFrame) -> DataFrame:
        """Look up the ``levels`` for each request's keys, preserving key order.

        Keys are deduplicated per block, so load is balanced across shards. Under heavy load, every shard is
        replicated across several tasks.
        """

        def probe_shard(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
            filter_words = np.frombuffer(
                shard["filter"][0].as_py() if shard.num_rows else _EMPTY_SHARD,
                np.uint64,
            )
            levels = probe_levels(
                RaggedArray(filter_words, np.array([0, len(filter_words)])),
                gather(shard_requests["keys"]),
            ).astype(np.uint8)
            end_offsets = np.cumsum(
                pc.binary_length(shard_requests["keys"]).to_numpy() // 8
            )
            levels_per_request = pa.array(
                [chunk.tobytes() for chunk in np.split(levels, end_offsets)[:-1]],
                pa.binary(),
            )
            return shard_requests.select(["block", "shard"]).append_column(
                "levels", levels_per_request
            )

        shard_load = requests.groupBy("shard").agg(
            (F.sum(F.length("keys")) / 8).alias("n_keys")
        )
        n_replicas = F.lit(
            shard_load.agg(F.ceil(F.max("n_keys") / VALUES_PER_SHARD)).first()[0] or 1
        ).cast("long")
        salted_requests = requests.withColumn(
            "copy", F.pmod(F.xxhash64("block"), n_replicas)
        )
        replicated_shards = self.shards.select(
            "shard",
            "filter",
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias("copy"),
        )
        cogrouped = salted_requests.groupBy("shard", "copy").cogroup(
            replicated_shards.groupBy("shard", "copy")
        )
        return cogrouped.applyInArrow(
            probe_shard, "block long, shard long, levels binary"
        )


def _hash_tokens(texts: pa.Array) -> RaggedArray:
    return hash_words(texts).padded(_END, 1)


def _ngram_keys(tokens: RaggedArray, length: int) -> RaggedArray:
    """Return the key of the n-gram that ends at each token."""
    ngrams = tokens.padded(_START, length - 1, in_front=True).windows(length)
    return RaggedArray(ngrams.values & ~_LENGTH_MASK | np.uint64(length), ngrams.bounds)


def _all_ngram_keys(tokens: RaggedArray, order: int) -> np.ndarray:
    return np.concatenate(
        [_ngram_keys(tokens, length).values for length in range(1, order + 1)]
    )


def _distinct_ngram_keys(tokens: RaggedArray, order: int) -> np.ndarray:
    """Return the distinct n-gram keys in sorted order, which is also shard order."""
    keys = _all_ngram_keys(tokens, order)
    return RaggedArray(keys, np.array([0, len(keys)])).distinct().values


def _score_documents(
    doc_ids: pa.Array,
    tokens: RaggedArray,
    smoothing: Smoothing,
    lookup_levels: _LevelLookup,
) -> pa.RecordBatch:
    scores = smoothing.log_probabilities(tokens, lookup_levels)
    return pa.record_batch(
        {"doc_id": doc_ids, "n_tokens": tokens.sizes, "score": scores}
    )
