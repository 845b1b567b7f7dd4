"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lateboard.workspace import get_shuffle_partitions

MAX_LANGUAGES = 1024


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Deduplicate on ``id_column`` so that operators can use it as a unique key.

    Rows with a null id are dropped. Among duplicates, the row whose string representation sorts last
    is kept. The duplicate check reads only the ids, so full rows are not shuffled if ids are already unique.
    """
    non_null_df = df.where(F.isnotnull(id_column))
    n_rows, n_ids = non_null_df.agg(F.count("*"), F.count_distinct(id_column)).first()
    if n_rows == n_ids:
        return non_null_df
    keyed_df = non_null_df.select(
        F.col(id_column).alias("id"), F.struct("*").alias("row")
    )
    return (
        keyed_df.groupBy("id")
        .agg(F.max_by("row", F.col("row").cast("string")).alias("row"))
        .select("row.*")
    )


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text with nulls as empty strings and invalid UTF-8 as the Unicode replacement character."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, deduplicated with :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
    )


def aggregate_by_language(docs: DataFrame, *aggregations: Column) -> list[Row]:
    """Collect the aggregations per ``lang``, sorted by language. Raise if there are over ``MAX_LANGUAGES`` values."""
    rows = (
        docs.groupBy("lang").agg(*aggregations).orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it does not hold languages."
        )
    return rows


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_prefix_sum(
    df: DataFrame,
    output_column: str,
    amount: Column,
    group_key: str,
    id_columns: list[str],
    seed: int,
) -> DataFrame:
    """Add an exclusive prefix sum of ``amount`` per group, ordered by a hash of ``seed`` and ``id_columns``.

    The hash space is split into ranges based on the shuffle partition count, and only per-range totals are
    combined, so groups can be arbitrarily large. Group keys must not be null. ``df`` is scanned twice.
    """
    sort_key = F.xxhash64(F.lit(seed), *id_columns)
    bucketed_df = df.withColumn(
        "_range",
        F.shiftright(
            sort_key, 64 - get_shuffle_partitions(df.sparkSession).bit_length()
        ),
    )
    group_window = Window.partitionBy(group_key).orderBy("_range")
    range_window = (
        Window.partitionBy(group_key, "_range")
        .orderBy(sort_key, *id_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = bucketed_df.groupBy(group_key, "_range").agg(
        F.sum(amount).alias("_total")
    )
    offsets_df = totals_df.select(
        group_key,
        "_range",
        (F.sum("_total").over(group_window) - F.col("_total")).alias("_carried"),
    )
    prefix_sum = F.col("_carried") + F.sum(amount).over(range_window) - amount
    return bucketed_df.join(offsets_df, [group_key, "_range"]).select(
        *df.columns, prefix_sum.alias(output_column)
    )
