"""Exact-size random samples, splits and folds that are independent of partitioning.

Every row gets a random key by hashing its id. A split is a set of boundaries in that key order.
The boundaries are found by counting keys in progressively narrower buckets, so the rows are never
sorted or shuffled, and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateboard.functions.values import flag
from lateboard.workspace import get_shuffle_partitions

SEED = 42

# Maximum number of label classes. A few thousand bucket counts are collected to the driver for each.
MAX_STRATA = 100

# Number of low bits of the 64-bit key that each counting pass ignores.
_SHIFTS = (52, 38, 24, 10, 0)
_INITIAL_BUCKET_COUNT = 1 << (64 - _SHIFTS[0])

_DUPLICATES_PER_TASK = 100_000

Stratum = Hashable
BucketCounts = dict[Stratum, list[tuple[int, int]]]


def random_key(id_columns: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Hash each id to a uniform 64-bit key. Keys with different salts are independent."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *id_columns)


def random_fraction(id_columns: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Scale :func:`random_key` to the range [0, 1]."""
    return random_key(id_columns, salt, seed) / 2.0**64 + 0.5


def sample_rows(
    df: DataFrame,
    n: int,
    id_columns: Sequence[str],
    seed: int = SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Sample exactly ``n`` rows, or all rows if there are fewer. Passing a known ``n_rows`` avoids a count."""
    n_rows = df.count() if n_rows is None else n_rows
    # Oversample by ten standard deviations: the probability that fewer than n rows pass is below 1e-20.
    fraction = (n + 10 * math.sqrt(n) + 50) / max(n_rows, 1)
    candidates = df.where(random_fraction(id_columns, "sample", seed) <= fraction)
    return candidates.orderBy(
        random_key(id_columns, "sample", seed), *id_columns
    ).limit(n)


def number_duplicates(df: DataFrame, output_column: str) -> DataFrame:
    """Number identical rows from 0, spreading large groups of duplicates across tasks."""
    last_index = F.col("_copies") - 1
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(_DUPLICATES_PER_TASK))),
        )
        # Without an explicit partition count, Spark would coalesce these few rows back into one partition.
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_first")
        .withColumn(
            output_column,
            F.explode(
                F.sequence(
                    "_first",
                    F.least(F.col("_first") + _DUPLICATES_PER_TASK - 1, last_index),
                )
            ),
        )
        .drop("_copies", "_first")
    )


def train_test_split(
    df: DataFrame,
    id_columns: Sequence[str],
    label: str | None = None,
    test_fraction: float = 0.2,
    folds: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Add ``side`` ('test' for ``test_fraction`` of the rows, rounded up) and a ``fold`` for training rows.

    With a ``label``, the test set and every fold are stratified by class.
    """

    def get_split_sizes(
        stratum_sizes: Mapping[Stratum, int],
    ) -> dict[Stratum, list[int]]:
        n_test = math.ceil(Fraction(str(test_fraction)) * sum(stratum_sizes.values()))
        test_sizes = _allocate_proportionally(n_test, stratum_sizes)
        return {
            key: [test_sizes[key], *split_evenly(size - test_sizes[key], folds)]
            for key, size in stratum_sizes.items()
        }

    split_index = _assign_splits(
        df, random_key(id_columns, "split", seed), label, get_split_sizes
    )
    return df.withColumns(
        {
            "side": F.when(split_index == 0, "test").otherwise("train"),
            "fold": F.when(split_index > 0, split_index - 1),
        }
    )


def assign_folds(
    df: DataFrame,
    id_columns: Sequence[str],
    label: str | None = None,
    folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based ``fold``. Fold sizes differ by at most one, within each class if there is a ``label``."""

    def get_split_sizes(
        stratum_sizes: Mapping[Stratum, int],
    ) -> dict[Stratum, list[int]]:
        return {key: split_evenly(size, folds) for key, size in stratum_sizes.items()}

    return df.withColumn(
        "fold",
        _assign_splits(
            df, random_key(id_columns, "folds", seed), label, get_split_sizes
        ),
    )


def split_evenly(total: int, n_splits: int) -> list[int]:
    """Return sizes that sum to ``total`` and differ by at most one, largest first."""
    return [total // n_splits + (index < total % n_splits) for index in range(n_splits)]


def _allocate_proportionally(
    n_samples: int, sizes: Mapping[Stratum, int]
) -> dict[Stratum, int]:
    """Allocate ``n_samples`` in proportion to ``sizes`` using the largest remainder method."""
    total = sum(sizes.values())
    quotas = {key: divmod(n_samples * size, total) for key, size in sizes.items()}
    n_unallocated = n_samples - sum(base_count for base_count, _ in quotas.values())
    rounded_up_strata = sorted(quotas, key=lambda key: (-quotas[key][1], repr(key)))[
        :n_unallocated
    ]
    return {
        key: base_count + (key in rounded_up_strata)
        for key, (base_count, _) in quotas.items()
    }


def _assign_splits(
    df: DataFrame,
    key: Column,
    label: str | None,
    get_split_sizes: Callable[[Mapping[Stratum, int]], Mapping[Stratum, list[int]]],
) -> Column:
    """Build an expression for each row's split index, sizing each stratum's splits with ``get_split_sizes``."""
    stratum = F.col(label) if label else F.lit(True)
    keyed_df = df.select(stratum.alias("stratum"), key.alias("key"))
    counts = _count_buckets(
        keyed_df, _SHIFTS[0], at_most=MAX_STRATA * _INITIAL_BUCKET_COUNT + 1
    )
    if len(counts) > MAX_STRATA:
        raise ValueError(
            f"{label} has over {MAX_STRATA} classes; leave the label out to split without strata"
        )

    stratum_sizes = {
        value: sum(n for _, n in buckets) for value, buckets in counts.items()
    }
    start_ranks = [
        (value, rank)
        for value, sizes in get_split_sizes(stratum_sizes).items()
        for rank in accumulate(sizes[:-1])
        if rank < stratum_sizes[value]
    ]
    boundaries = _find_split_boundaries(keyed_df, counts, start_ranks)
    return sum(
        (
            flag(stratum.eqNullSafe(value) & (key >= boundary))
            for value, boundary in boundaries
        ),
        F.lit(0),
    )


def _count_buckets(keyed_df: DataFrame, shift: int, at_most: int) -> BucketCounts:
    """Return sorted ``(key prefix, row count)`` pairs for each stratum's non-empty buckets."""
    counts_df = keyed_df.groupBy("stratum", F.shiftright("key", shift)).count()
    counts = defaultdict(list)
    for stratum, prefix, n in counts_df.take(at_most):
        counts[stratum].append((prefix, n))
    return {stratum: sorted(buckets) for stratum, buckets in counts.items()}


def _find_split_boundaries(
    keyed_df: DataFrame,
    counts: BucketCounts,
    start_ranks: Sequence[tuple[Stratum, int]],
) -> list[tuple[Stratum, int]]:
    """For each ``(stratum, rank)``, find a key with exactly ``rank`` of the stratum's rows below it."""
    boundaries = []
    pending = [
        (stratum, *_locate_rank(counts[stratum], rank)) for stratum, rank in start_ranks
    ]
    for shift, next_shift in zip(_SHIFTS, (*_SHIFTS[1:], None)):
        boundaries += [
            (stratum, prefix << shift)
            for stratum, prefix, offset in pending
            if offset == 0
        ]
        pending = [
            (stratum, prefix, offset)
            for stratum, prefix, offset in pending
            if offset > 0
        ]
        if not pending:
            break
        if next_shift is None:
            raise ValueError(
                "Rows cannot be split exactly, because their ids are not unique"
            )
        extra_bits = shift - next_shift
        prefixes = sorted({prefix for _, prefix, _ in pending})
        candidates = keyed_df.where(F.shiftright("key", shift).isin(prefixes))
        counts = _count_buckets(
            candidates, next_shift, at_most=MAX_STRATA * len(prefixes) << extra_bits
        )
        pending = [
            (
                stratum,
                *_locate_rank(
                    [
                        bucket
                        for bucket in counts[stratum]
                        if bucket[0] >> extra_bits == prefix
                    ],
                    offset,
                ),
            )
            for stratum, prefix, offset in pending
        ]
    return boundaries


def _locate_rank(buckets: Sequence[tuple[int, int]], rank: int) -> tuple[int, int]:
    """Return the prefix of the bucket containing the row at ``rank``, and that row's offset in the bucket."""
    for prefix, n in buckets:
        if rank < n:
            return prefix, rank
        rank -= n
    raise RuntimeError("The input changed while it was being split")
