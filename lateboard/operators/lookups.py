"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateboard.functions.values import all_not_null
from lateboard.workspace import materialize, get_shuffle_partitions

# The column of a derived lookup that holds the source row count for each key.
KEY_ROWS = "key_rows"

MAX_HOT_KEYS = 20_000

# Maximum broadcast size for a lookup whose keys each match many rows.
CEILING_SETTING = "spark.lateboard.lookupBroadcastCeiling"
_DEFAULT_CEILING = "256m"

_ROWS_PER_KEY_THRESHOLD = 50
_HASH_JOIN_BYTES_PER_TASK = 32 << 20
# Maximum size of a broadcast Bloom filter in 64-bit words, enough for about 30 million keys.
_BLOOM_FILTER_WORDS = 1 << 22


def join_dimension(
    df: DataFrame,
    key: str,
    dimension: DataFrame,
    dimension_key: str,
    attributes: Mapping[str, str],
) -> DataFrame:
    """Left join a stored dimension table. ``attributes`` maps its column names to output names.

    No join hint is needed because Spark knows a stored table's size: it broadcasts tables below the
    session's threshold, and otherwise shuffles and splits skewed partitions adaptively.
    """
    renamed = [F.col(source).alias(target) for source, target in attributes.items()]
    joined = df.join(
        dimension.select(F.col(dimension_key).alias(key), *renamed), key, "left"
    )
    return joined.select(*df.columns, *attributes.values())


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    ids: Sequence[str] = (),
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left join a materialized lookup that was derived from the data and may grow with it.

    The lookup must have one row per key and a ``KEY_ROWS`` column. It is broadcast if its estimated
    size is small enough. Otherwise only the ``hot_keys`` most frequent keys are broadcast and the rest
    are shuffled, so no shuffled key has more than ``1 / hot_keys`` of the rows. Rows with hot keys
    are salted with a hash of ``ids``, or of all columns if ``ids`` is empty.
    """
    keys, spark = list(keys), df.sparkSession
    value_cols = [name for name in lookup.columns if name not in (*keys, KEY_ROWS)]
    lookup_bytes, rows_per_key = _estimate_lookup_stats(lookup)
    if lookup_bytes <= _get_broadcast_threshold(spark, rows_per_key):
        return df.join(F.broadcast(lookup.drop(KEY_ROWS)), keys, "left").select(
            *df.columns, *value_cols
        )

    most_frequent = materialize(lookup.orderBy(F.desc(KEY_ROWS), *keys).limit(hot_keys))
    hot_lookup = most_frequent.select(*keys, F.struct(*value_cols).alias("_hot"))
    # This salt is always -1, but Spark would optimize a literal out of the shuffle key.
    shuffle_lookup = lookup.select(
        *keys,
        F.least(F.lit(-1), KEY_ROWS).alias("_salt"),
        F.struct(*value_cols).alias("_rest"),
    )
    # Rows with hot or null keys do not need the shuffle join, so they get a non-negative salt that never matches.
    hash_salt = F.shiftrightunsigned(F.xxhash64(*(ids or df.columns)), 1)
    salt = F.when(F.isnull("_hot") & all_not_null(keys), -1).otherwise(hash_salt)
    joined = (
        df.join(F.broadcast(hot_lookup), keys, "left")
        .withColumn("_salt", salt)
        .join(
            shuffle_lookup.hint(_choose_shuffle_strategy(spark, lookup_bytes)),
            [*keys, "_salt"],
            "left",
        )
    )
    return joined.select(
        *df.columns,
        *(F.coalesce("_hot", "_rest")[name].alias(name) for name in value_cols),
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, hot_fraction: float = 0.002
) -> DataFrame:
    """Inner join two large tables, using salting to handle key skew in ``df``.

    A frequent-items sketch finds every key with more than ``hot_fraction`` of the rows. Those rows are
    salted across all shuffle partitions, and the matching ``lookup`` row is replicated for each salt.
    The salt is based on row position, which also spreads identical rows; ``df`` must therefore be read
    directly from storage, so that a retried task sees the same row order. A Bloom filter drops most
    unmatched ``lookup`` rows before the join.
    """
    n_salts = get_shuffle_partitions(df.sparkSession)
    is_hot = F.col(key).isin(
        df.where(F.isnotnull(key)).freqItems([key], hot_fraction).first()[0]
    )
    hash_salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), n_salts)
    salted = df.withColumn("_salt", F.when(is_hot, hash_salt).otherwise(0))
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    return salted.join(
        bloom_semi_join(lookup, df, key).withColumn("_salt", all_salts), [key, "_salt"]
    ).drop("_salt")


def bloom_semi_join(
    df: DataFrame, other: DataFrame, key: str, filter_words: int = _BLOOM_FILTER_WORDS
) -> DataFrame:
    """Semi-join to ``other`` using a bounded Bloom filter, without shuffling ``df``. May keep false positives."""
    hash_sql = f"xxhash64(`{key}`)"
    word_index = F.expr(f"pmod({hash_sql} >> 18, {filter_words})")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int({hash_sql} >> {shift} & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _estimate_lookup_stats(lookup: DataFrame) -> tuple[int, float]:
    """Return the estimated in-memory size (8 bytes per field plus strings and arrays) and the mean ``KEY_ROWS``."""
    row_bytes = F.lit(8 * len(lookup.columns))
    for name, data_type in lookup.dtypes:
        if data_type == "string":
            row_bytes += F.coalesce(F.octet_length(name) + 8, F.lit(0))
        elif data_type.startswith("array"):
            row_bytes += F.coalesce(F.array_size(name) * 8 + 16, F.lit(0))
    total_bytes, rows_per_key = lookup.agg(F.sum(row_bytes), F.avg(KEY_ROWS)).first()
    return total_bytes or 0, rows_per_key or 0.0


def _get_broadcast_threshold(spark: SparkSession, rows_per_key: float) -> int:
    """Return the session's threshold, raised to the ceiling if a shuffle would move far more data than the lookup."""
    threshold = _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    ceiling = _parse_byte_size(spark.conf.get(CEILING_SETTING, _DEFAULT_CEILING))
    use_ceiling = threshold > 0 and rows_per_key >= _ROWS_PER_KEY_THRESHOLD
    return max(threshold, ceiling) if use_ceiling else threshold


def _parse_byte_size(setting: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _choose_shuffle_strategy(spark: SparkSession, lookup_bytes: int) -> str:
    """Choose the join hint. A shuffled hash join avoids a sort but cannot spill, so it needs small partitions."""
    return (
        "shuffle_hash"
        if lookup_bytes / get_shuffle_partitions(spark) <= _HASH_JOIN_BYTES_PER_TASK
        else "merge"
    )
