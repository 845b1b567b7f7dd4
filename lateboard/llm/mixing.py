"""Source mixing to target weights with Pfair scheduling (Baruah et al., 1996), using only DataFrame functions.

Each source is a queue (a "lane") of equal-sized blocks. With weight ``w``, its block ``k`` is released at slot
``floor(k / w)`` and is due before slot ``ceil((k + 1) / w)``. Each slot is assigned to the released block with the
earliest deadline, so after any ``t`` slots each lane's block count is within one of ``w * t``.

Lanes and blocks are DataFrame rows, so there may be any number of either. The slots match those of a sequential
scheduler, but are computed for all time spans in parallel (following Dekel and Sahni, 1983).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateboard.llm.corpus import deduplicate_by_id, with_prefix_sum
from lateboard.workspace import materialize, materialize_as_parquet

BLOCK_CHARS = 8192
# A lane's last block takes a full slot even if nearly empty, which skews the mix unless lanes have several blocks.
_BLOCKS_PER_LANE = 8
# Weights are scaled to integer quotas, the largest of which has this many digits.
_QUOTA_DIGITS = 13
# A single task schedules spans of up to 2 ** _TASK_LEVELS slots.
_TASK_LEVELS = 14


@dataclass(frozen=True)
class TargetWeights:
    """Relative weights of ``named`` sources (None is the null source). The rest split the ``others`` weight by size."""

    named: Mapping[str | None, float]
    others: float = 0.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.named.values(), self.others)
        ):
            raise ValueError("Weights must be finite and not negative.")

    def rank(self, source: Column) -> Column:
        """Return the source's position in ``named``. All other sources share the last rank."""
        ranks = {name: rank for rank, name in enumerate(self.named)}
        map_args = (
            F.lit(value)
            for name, rank in ranks.items()
            if name is not None
            for value in (name, rank)
        )
        named_rank = F.try_element_at(
            F.create_map(*map_args).cast("map<string, int>"), source
        )
        return F.coalesce(
            named_rank,
            F.when(source.isNull(), F.lit(ranks.get(None))),
            F.lit(len(ranks)),
        )


def mix_sources(
    docs: DataFrame,
    weights: TargetWeights | None = None,
    block_chars: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a stream that maintains the target source weights throughout.

    A lane's documents are shuffled using ``seed`` and concatenated; each belongs to the block that contains its
    first character. The mixture ends at the first slot whose source is exhausted, so no document is repeated.
    By default, sources are weighted by smoothed size: their own size up to the mean, and ``sqrt(size * mean)``
    above it. The block size defaults to the lesser of ``BLOCK_CHARS`` and an eighth of the typical smoothed size.

    Returns one row per document: ``doc_id``, ``source``, its ``size`` in characters, its source's
    ``target_weight``, its ``lane_offset``, and its ``block`` with ``release``, ``deadline`` and ``slot``.
    The stream consists of the ``selected`` rows ordered by ``slot`` and ``lane_offset``.

    A null source is treated like any other, and a null or empty text has size 1. Deadline ties are broken by the
    order of named sources, then by name. Weights of absent sources are redistributed among the rest; a zero-weight
    source gets no slots and is not selected. Other columns are ignored, and empty input gives an empty
    result. Null and duplicate ids are handled by :func:`~lateboard.llm.corpus.deduplicate_by_id`.
    """
    if block_chars is not None and block_chars < 1:
        raise ValueError("A block needs at least one character.")
    source = F.col("source")
    size = F.greatest(F.length("text"), F.lit(1)).cast("long")
    doc_sizes = materialize_as_parquet(
        deduplicate_by_id(docs).select(
            "doc_id", source.cast("string"), size.alias("size")
        )
    )
    rank = weights.rank(source) if weights else F.lit(0)
    lane = F.struct(
        rank.alias("rank"),
        source.isNull().alias("is_null"),
        F.ifnull(source, F.lit("")).alias("name"),
    )
    docs_with_lanes = doc_sizes.withColumn("lane", lane)

    lanes = materialize(
        docs_with_lanes.groupBy("lane").agg(F.sum("size").alias("size"))
    )
    smoothed_size = _smoothed_size(lanes)
    if block_chars is None:
        block_chars = min(
            BLOCK_CHARS,
            math.ceil(_typical_size(lanes, smoothed_size) / _BLOCKS_PER_LANE),
        )
    lanes = _with_quotas(
        lanes, _configured_weight(lanes, weights) if weights else smoothed_size
    )
    blocks = _schedule_blocks(
        lanes.withColumn("n_blocks", F.expr(f"(size - 1) div {block_chars} + 1"))
    )
    end_slot = blocks.where("missing").agg(F.min("slot")).first()[0] or 0

    doc_offsets = with_prefix_sum(
        docs_with_lanes, "lane_offset", F.col("size"), "lane", ["doc_id"], seed
    )
    doc_offsets = doc_offsets.withColumn(
        "block", F.expr(f"lane_offset div {block_chars}")
    )
    scheduled_docs = doc_offsets.join(blocks, ["lane", "block"], "left")
    columns = (
        "doc_id",
        "source",
        "size",
        "target_weight",
        "lane_offset",
        "block",
        "release",
        "deadline",
        "slot",
    )
    is_selected = F.isnotnull("slot") & (F.col("slot") < end_slot)
    return scheduled_docs.select(*columns, is_selected.alias("selected")).fillna(
        {"target_weight": 0.0}
    )


def select_mixed_documents(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` selected by a :func:`mix_sources` result, in stream order."""
    positions = mixture.where("selected").select("doc_id", "slot", "lane_offset")
    rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    return rows.join(positions, "doc_id").orderBy("slot", "lane_offset").select("row.*")


def _smoothed_size(lanes: DataFrame) -> Column:
    total_size, n_lanes = lanes.agg(F.sum("size"), F.count("*")).first()
    return F.least(
        "size",
        F.ceil(F.sqrt(F.col("size") * (total_size / n_lanes if n_lanes else 0.0))),
    )


def _typical_size(lanes: DataFrame, size: Column) -> float:
    """Return the median size, which resists skew, capped at the mean and bounded below to limit the block count."""
    mean, median = lanes.agg(F.avg(size), F.median(size)).first()
    return min(mean, max(median, mean / _BLOCKS_PER_LANE)) if mean else 1


def _configured_weight(lanes: DataFrame, weights: TargetWeights) -> Column:
    rank = F.col("lane.rank")
    others_size = (
        lanes.where(rank == len(weights.named)).agg(F.sum("size")).first()[0] or 1
    )
    named_weights = F.lit([float(weight) for weight in weights.named.values()]).cast(
        "array<double>"
    )
    return F.coalesce(
        F.get(named_weights, rank), F.col("size") / others_size * float(weights.others)
    )


def _with_quotas(lanes: DataFrame, weight: Column) -> DataFrame:
    """Keep the lanes with positive weight and add an integer ``quota`` proportional to it."""
    max_weight = lanes.agg(F.max(weight)).first()[0] or 1
    scale = 10.0 ** (_QUOTA_DIGITS - 1 - math.floor(math.log10(max_weight)))
    return lanes.where(weight > 0).withColumn(
        "quota", F.greatest(weight * scale, F.lit(1)).cast("decimal(18, 0)")
    )


def _schedule_blocks(lanes: DataFrame) -> DataFrame:
    """Return one row per block with its ``slot``, including a ``missing`` sentinel block past each lane's end."""
    total_quota, n_blocks, n_periods = lanes.selectExpr(
        "ifnull(sum(quota), 1)",
        "ifnull(sum(n_blocks + 1), 0)",
        "ifnull(max((n_blocks + 1) / double(quota)), 0)",
    ).first()
    if n_periods * int(total_quota) >= 2**62:
        raise ValueError("A weight is too small for its source's slots to be numbered.")

    chunk_size = 1 << _TASK_LEVELS
    chunks = lanes.withColumn(
        "first", F.expr(f"explode(sequence(0, n_blocks, {chunk_size}))")
    ).repartition("lane", "first")
    blocks = chunks.withColumn(
        "block",
        F.expr(f"explode(sequence(first, least(first + {chunk_size - 1}, n_blocks)))"),
    )
    blocks_with_deadlines = blocks.selectExpr(
        "lane",
        "block",
        "block = n_blocks AS missing",
        f"double(quota) / {total_quota}D AS target_weight",
        f"block * {total_quota}BD div quota AS release",
        f"((block + 1) * {total_quota}BD + quota - 1) div quota AS deadline",
    )
    return _earliest_deadline_first(blocks_with_deadlines, n_blocks.bit_length())


def _earliest_deadline_first(blocks: DataFrame, n_levels: int) -> DataFrame:
    """Assign a ``slot`` to each block. There must be fewer than ``2 ** n_levels`` blocks.

    Time is divided into spans of ``2 ** level`` slots. A block starts at its release slot, and a span with more
    blocks than slots defers those with the latest deadlines to the start of the next span. The first pass does
    this for second halves, from short spans to long, so that every span has capacity for all blocks that start
    after its first slot. The second pass does it for first halves, from long spans to short, which determines
    the half each block is scheduled in, down to a single slot.
    """
    local_levels = range(min(n_levels, _TASK_LEVELS))
    global_levels = range(_TASK_LEVELS, n_levels)
    blocks = _defer_within_tasks(
        blocks.withColumn("slot", F.col("release")), local_levels, half=1
    )
    for level in global_levels:
        blocks = _defer_across_tasks(blocks, level, half=1)
    for level in reversed(global_levels):
        blocks = _defer_across_tasks(blocks, level, half=0)
    return _defer_within_tasks(blocks, reversed(local_levels), half=0)


def _defer_within_tasks(
    blocks: DataFrame, levels: Iterable[int], half: int
) -> DataFrame:
    """Defer overflow blocks in short spans. Each span fits in one partition, so all levels share one shuffle."""
    blocks = blocks.withColumn(
        "stretch", F.shiftright("slot", _TASK_LEVELS)
    ).repartition("stretch")
    for level in levels:
        rank = _deadline_rank("stretch", F.shiftright("slot", level))
        blocks = blocks.withColumn("place", rank).withColumn(
            "slot", _deferred_slot(F.col("place"), level, half)
        )
    return materialize(blocks.drop("stretch", "place"))


def _defer_across_tasks(blocks: DataFrame, level: int, half: int) -> DataFrame:
    """Defer overflow blocks in spans too long for a single task.

    Blocks due within their span are never deferred and are only counted, leaving one per lane and span to rank.
    """
    blocks_with_spans = blocks.withColumn("span", F.shiftright("slot", level))
    is_deferrable = F.col("deadline") > F.shiftleft(F.col("span") + 1, level)
    due = blocks_with_spans.where(~is_deferrable)
    deferrable = blocks_with_spans.where(is_deferrable).join(
        due.groupBy("span").count(), "span", "left"
    )
    ranked = deferrable.withColumn(
        "place", F.ifnull("count", F.lit(0)) + _deadline_rank("span")
    )
    deferred = ranked.withColumn("slot", _deferred_slot(F.col("place"), level, half))
    return materialize(
        due.select(blocks.columns)
        .union(deferred.select(blocks.columns))
        .repartition("lane", "block")
    )


def _deadline_rank(*partition_cols: Column | str) -> Column:
    return F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("deadline", "lane")
    )


def _deferred_slot(rank: Column, level: int, half: int) -> Column:
    span = F.shiftright("slot", level)
    return F.when(
        (span % 2 == half) & (rank > 1 << level), F.shiftleft(span + 1, level)
    ).otherwise(F.col("slot"))
