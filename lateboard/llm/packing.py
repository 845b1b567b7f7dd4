"""Packing of document pieces into fixed-length training sequences."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateboard.llm.corpus import with_prefix_sum
from lateboard.llm.packing_plan import Combination, plan_combinations
from lateboard.llm.tokens import ID_TYPE
from lateboard.workspace import create_small_dataframe, materialize_as_parquet

WINDOW = 2048

_PIECE_KEY = ["doc_id", "start"]
_ASSIGNMENT_SCHEMA = (
    "size long, first_rank long, end_rank long, first_sequence long, per_sequence long"
)


def pack(
    pieces: DataFrame,
    window: int = WINDOW,
    depth: int = 3,
    size_classes: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, so that sequences hold up to ``window`` tokens.

    ``pieces`` come from :func:`~lateboard.llm.tokens.tokenize`, which defines how edge-case documents are handled.
    They are keyed by ``doc_id`` and ``start``, and a ``length`` outside 1 to ``window`` is an error. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others pass through. Empty input gives no sequences.

    Only the length histogram is collected to the driver. With ``depth`` and ``size_classes`` to bound its search,
    :func:`~lateboard.llm.packing_plan.plan_combinations` turns it into a plan of a few rows per length, regardless
    of the number of pieces. Pieces of equal length are assigned to sequences in a random order determined by
    ``seed``. Sequence ids and offsets are both zero-based and contiguous.
    """
    pieces = materialize_as_parquet(pieces.drop("sequence_id", "offset"))
    size = F.when(F.col("length").between(1, window), F.col("length").cast("long"))
    piece_sizes = pieces.select(*_PIECE_KEY, "length", size.alias("size"))

    counts = dict(piece_sizes.groupBy("size").count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {window}.")
    plan = plan_combinations(
        np.array([counts.get(size, 0) for size in range(window + 1)]),
        depth,
        size_classes,
    )
    assignments = create_small_dataframe(
        pieces.sparkSession, _iter_assignments(plan), _ASSIGNMENT_SCHEMA
    )

    ranked = with_prefix_sum(piece_sizes, "rank", F.lit(1), "size", _PIECE_KEY, seed)
    assigned = (
        ranked.join(F.broadcast(assignments), "size")
        .where("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
    )
    offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(*_PIECE_KEY)
    ) - F.col("length")
    return pieces.join(
        assigned.select(*_PIECE_KEY, "sequence_id", offset.alias("offset")), _PIECE_KEY
    )


def assemble_sequences(
    packed: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Build one training row per sequence: ``sequence_id``, ``n_tokens``, the pieces' ``offsets`` and ``token_ids``.

    Token ids are padded to ``window`` unless the token count is a power of two, since such sequences can be
    batched with others of the same length without padding.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    concatenated = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    padded = F.rpad(
        concatenated,
        padded_length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    offsets = F.col("parts.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "n_tokens", offsets, padded.alias("token_ids")
    )


def _iter_assignments(
    plan: Counter[Combination],
) -> Iterator[tuple[int, int, int, int, int]]:
    """For each size in each combination, yield the rank range of the pieces assigned to its sequences."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for combination, n_sequences in plan.items():
        for size, per_sequence in Counter(combination).items():
            yield size, next_rank[size], next_rank[
                size
            ] + n_sequences * per_sequence, first_sequence, per_sequence
            next_rank[size] += n_sequences * per_sequence
        first_sequence += n_sequences
