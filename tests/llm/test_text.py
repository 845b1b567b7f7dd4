import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lateboard.llm.corpus import deduplicate_by_id, with_prefix_sum
from lateboard.llm.shards import gather, scatter
from lateboard.llm.text import RaggedArray, hash_words, iter_blocks
from lateboard.workspace import create_small_dataframe
from tests.llm.builders import make_text, split_words
from tests.sessions import session_settings


@settings(max_examples=200)
@given(st.lists(st.text("aAb é\n\t\x00\xa0", max_size=40), min_size=2, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_words(pa.array(texts).slice(1))
    expected = [split_words(text) for text in texts[1:]]
    assert hashed.sizes.tolist() == [len(words) for words in expected]
    words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(words, hashed.values)))
        == len(set(words))
        == len(set(hashed.values))
    )


def test_word_hashes_are_independent_of_batching():
    texts = [
        make_text(n_words, seed)
        for seed, n_words in enumerate([9_000, 0, 40_000, 3, 12_000, 12_000, 0])
    ]
    batched = hash_words(pa.array(texts))
    unbatched = [hash_words(pa.array([text])).values for text in texts]
    assert batched.sizes.tolist() == [len(hashes) for hashes in unbatched]
    np.testing.assert_array_equal(batched.values, np.concatenate(unbatched))
    assert hash_words(pa.array([], pa.string())).bounds.tolist() == [0]


@settings(max_examples=200)
@given(st.lists(st.lists(st.integers(1, 3), max_size=8), max_size=6), st.integers(1, 5))
def test_windows_respect_row_boundaries_and_hashes_are_equal_iff_windows_are_equal(
    rows, width
):
    values = RaggedArray.of_sizes(
        np.array(sum(rows, []), np.uint64),
        np.array([len(row) for row in rows], np.int64),
    )
    hashed = values.windows(width)
    expected = [list(zip(*(row[offset:] for offset in range(width)))) for row in rows]
    assert hashed.sizes.tolist() == [len(windows) for windows in expected]
    windows = sum(expected, [])
    assert (
        len(set(zip(windows, hashed.values, strict=True)))
        == len(set(windows))
        == len(set(hashed.values))
    )


@settings(max_examples=100)
@given(st.lists(st.tuples(st.sampled_from([0, 3, 70_000]), st.integers(0, 2**64 - 1))))
def test_scatter_gather_groups_values_by_shard(pairs):
    shards = np.array([s for s, _ in pairs], np.int64)
    values = np.array([v for _, v in pairs], np.uint64)
    sharded = scatter(shards, values=values)
    assert sharded["shard"].to_pylist() == sorted(set(shards))
    assert (
        gather(sharded["values"]).tolist()
        == values[np.argsort(shards, kind="stable")].tolist()
    )


def test_blocks_are_sized_by_bytes_without_splitting_texts():
    texts = ["ab", "", "c" * 50, "d", "e", "f" * 9]
    batches = [
        pa.record_batch({"text": pa.array(rows, pa.string())}) for rows in (texts, [])
    ]
    assert [block["text"].to_pylist() for block in iter_blocks(batches, 10)] == [
        texts[:3],
        texts[3:],
    ]


def test_deduplicate_by_id_keeps_one_row_per_non_null_id(spark):
    df = create_small_dataframe(
        spark,
        [(1, "a"), (1, "b"), (None, "c"), (2, None), (2, None)],
        "doc_id long, row string",
    )
    assert sorted(deduplicate_by_id(df).collect()) == [(1, "b"), (2, None)]


def test_prefix_sums_are_contiguous_and_independent_of_partition_count(spark):
    df = spark.range(300).selectExpr(
        "id", "int(id % 3 = 0) AS group", "id % 5 + 1 AS amount"
    )

    def compute_prefix_sums(n_partitions: int):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            totals = with_prefix_sum(
                df, "before", F.col("amount"), "group", ["id"], seed=1
            ).toPandas()
        return totals.sort_values(["group", "before"], ignore_index=True)

    totals = compute_prefix_sums(20)
    assert totals.equals(compute_prefix_sums(1))
    assert (totals.before + totals.amount).equals(
        totals.groupby("group").amount.cumsum()
    )
