"""Tests for join, window and graph operators, covering the plans for both small and large inputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lateboard.operators.graphs import connected_components
from lateboard.operators.lookups import (
    CEILING_SETTING,
    KEY_ROWS,
    join_lookup,
    join_salted,
    bloom_semi_join,
)
from lateboard.operators.ordering import (
    RangePartitionedWindow,
    latest_per_key,
    mark_best,
    number_rows,
    top_k,
)
from lateboard.workspace import materialize, create_small_dataframe
from tests.sessions import session_settings


def skewed_rows(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    df = spark.range(0, 9_000, numPartitions=4)
    return df.selectExpr("id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key")


def materialize_doubled_keys(df):
    key_counts_df = (
        df.where("key % 5 != 0").groupBy("key").agg(F.count("*").alias(KEY_ROWS))
    )
    return materialize(key_counts_df.withColumn("double", F.col("key") * 2))


def test_join_lookup_adds_columns_and_preserves_rows(spark, either_plan):
    skewed_df = skewed_rows(spark)
    joined_df = join_lookup(
        skewed_df, materialize_doubled_keys(skewed_df), ["key"], hot_keys=2
    )
    assert joined_df.columns == ["id", "key", "double"]
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.selectExpr("*", "if(key % 5 != 0, key * 2, NULL)").collect()
    )


def test_join_lookup_avoids_hot_and_null_key_skew_when_too_large_to_broadcast(
    spark, as_if_large
):
    skewed_df = skewed_rows(spark)
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.autoBroadcastJoinThreshold": "1kb",
        },
    ):
        joined_df = join_lookup(
            skewed_df, materialize_doubled_keys(skewed_df), ["key"], hot_keys=2
        )
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
        )
    assert len(partition_sizes) == 12
    assert partition_sizes.max() < 9_000 / 5


@pytest.mark.parametrize(
    "threshold, key_rows, is_shuffled",
    [("1", 999, False), ("1", 2, True), ("-1", 999, True)],
)
def test_join_lookup_increases_broadcast_threshold_when_many_rows_match(
    spark, capsys, threshold, key_rows, is_shuffled
):
    lookup_df = materialize(
        spark.range(9).withColumns(
            {"double": F.col("id") * 2, KEY_ROWS: F.lit(key_rows)}
        )
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        join_lookup(spark.range(20), lookup_df, ["id"]).explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == is_shuffled


def test_salted_join_reduces_skew_and_matches_unsalted_join(spark, as_if_large):
    skewed_df = skewed_rows(spark)
    lookup_df = spark.range(-1, 300).selectExpr("id AS key", "id * 2 AS double")
    joined_df = join_salted(skewed_df, lookup_df, "key")
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key").collect()
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().toPandas()["count"].max()
        < 2_400
    )


@pytest.mark.parametrize("filter_words, most_strangers", [(1, 20_000), (2_000, 50)])
def test_bloom_semi_join_keeps_all_matches_with_bounded_false_positives(
    spark, filter_words, most_strangers
):
    df = spark.range(-1, 20_000).toDF("key")
    matching_keys = {-1, *range(1, 9_000, 3)}
    result_keys = {
        row.key
        for row in bloom_semi_join(
            df, skewed_rows(spark), "key", filter_words
        ).collect()
    }
    assert (
        matching_keys <= result_keys
        and len(result_keys - matching_keys) <= most_strangers
    )


@pytest.mark.parametrize("ceiling, is_shuffled", [("1m", False), ("1", True)])
def test_join_lookup_respects_max_broadcast_size_when_many_rows_match(
    spark, capsys, ceiling, is_shuffled
):
    lookup_df = spark.range(10).selectExpr(
        "id AS key", "id AS value", f"900 AS {KEY_ROWS}"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1", CEILING_SETTING: ceiling}
    ):
        join_lookup(skewed_rows(spark), lookup_df, ["key"]).explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == is_shuffled


def test_window_totals_and_lead_span_range_partitions(spark, either_plan):
    rng = np.random.default_rng(0)
    input_pdf = pd.DataFrame(
        {
            "g": rng.choice(list("aaaaabc"), 300),
            "x": rng.permutation(300),
            "n": rng.integers(9, size=300),
        }
    )
    window = RangePartitionedWindow.of(
        spark.createDataFrame(input_pdf), [F.desc("x")], ["g"]
    )
    result_pdf = (
        window.with_next("following", F.col("n"))
        .with_totals(n=F.col("n"))
        .rows.toPandas()
    )
    result_pdf = result_pdf.sort_values("x", ascending=False)
    by_group = input_pdf.sort_values("x", ascending=False).groupby("g")["n"]
    assert result_pdf["running_n"].tolist() == by_group.cumsum().tolist()
    assert result_pdf["total_n"].tolist() == by_group.transform("sum").tolist()
    np.testing.assert_array_equal(result_pdf["following"], by_group.shift(-1))


def test_rows_are_numbered_in_code_point_order(spark, either_plan):
    names = ["b", "B", "", "a ", "a", "\uff21", "\U0001d400", "é"]
    numbered_df = number_rows(
        create_small_dataframe(spark, zip(names), "name string"), "number", ["name"]
    )
    assert dict(numbered_df.collect()) == {
        name: number for number, name in enumerate(sorted(names))
    }


def test_rankings_handle_ties_and_nulls(spark):
    scores_df = create_small_dataframe(
        spark,
        [("c", 0.9), ("b", 0.9), ("a", None), ("d", 0.1)],
        "name string, score double",
    )
    assert top_k(scores_df, 2, [F.desc("score"), "name"]).select(
        "name", "place"
    ).collect() == [("b", 1), ("c", 2)]
    for maximize, expected_best in [(True, "b"), (False, "d")]:
        marked_df = mark_best(scores_df, "score", maximize, F.col("name"))
        assert {row.name: row.is_best for row in marked_df.collect()} == {
            name: name == expected_best for name in "abcd"
        }


def test_latest_per_key_returns_latest_row_and_treats_null_as_earliest(spark):
    rows = [(1, None, 9, "x"), (1, 5, 1, "y"), (1, 5, 2, None), (2, None, 1, "z")]
    latest_df = latest_per_key(
        create_small_dataframe(spark, rows, "id int, at int, no int, v string"),
        ["id"],
        ["at", "no"],
    )
    assert sorted(latest_df.collect()) == [(1, 5, 2, None), (2, None, 1, "z")]


@pytest.mark.parametrize("chain_length", [2, 150])
@pytest.mark.parametrize("edges_at_once", [25, 1_000_000])
def test_connected_components_of_chains_with_random_node_order(
    spark, either_plan, chain_length, edges_at_once
):
    chains = (
        np.random.default_rng(1).permutation(3 * chain_length).reshape(3, -1).tolist()
    )
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [(999, 999)]
    components_df = connected_components(
        create_small_dataframe(spark, edges * 2, "a long, b long"), edges_at_once
    )
    assert sorted(components_df.collect()) == sorted(
        (node, min(chain)) for chain in chains for node in sorted(chain)[1:]
    )
