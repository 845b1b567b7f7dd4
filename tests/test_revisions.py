import pytest
from pyspark.sql import functions as F

from lateboard.catalog import load_equivalent_sql
from lateboard.plans.revisions import (
    refresh_congestion_features,
    upsert_flight_revisions,
)
from lateboard.sources import keyed_table
from lateboard.sources.keyed_table import KeyedTable
from lateboard.workspace import create_small_dataframe
from tests.builders import (
    add_file,
    make_edge_case_tables,
    make_flight,
    make_revision,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql

SQL = load_equivalent_sql()


def stop(*_):
    raise InterruptedError


def test_merge_inserts_updates_and_deletes_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_change_sets=3)
    assert not table.exists()
    expected = {1: "a", 2: "b"}
    table.replace(create_small_dataframe(spark, expected.items(), "id int, v string"))
    initial_snapshot_df = table.read()
    for changes in [
        {2: None, 3: "c"},
        {1: "gone", 3: "d"},
        {1: "back"},
        {3: "gone", 9: "gone"},
    ]:
        table.merge(
            create_small_dataframe(spark, changes.items(), "id int, v string"),
            delete_where=F.col("v") == "gone",
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != "gone"
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert dict(initial_snapshot_df.collect()) == {1: "a", 2: "b"}


def test_batched_upserts_match_single_merge(spark, tmp_path, monkeypatch):
    tables = make_edge_case_tables()
    revisions = tables["flight_revisions"][::-1]
    out_dir = str(tmp_path / "out")
    first_batch_dir, second_batch_dir, all_revisions_dir = (
        write_tables(tmp_path / name, flights=tables["flights"], flight_revisions=batch)
        for name, batch in {
            "first": revisions[:40],
            "second": revisions[40:],
            "everything": revisions,
        }.items()
    )
    upsert_flight_revisions(spark, first_batch_dir, out_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_table, "create_marker", stop)
        upsert_flight_revisions(spark, second_batch_dir, out_dir)

    expected = run_sql(SQL["upsert_flight_revisions"], all_revisions_dir)
    assert_same_rows(
        upsert_flight_revisions(spark, second_batch_dir, out_dir), expected
    )
    files_before_replay = sorted((tmp_path / "out").rglob("*"))
    assert_same_rows(
        upsert_flight_revisions(spark, all_revisions_dir, out_dir), expected
    )
    assert sorted((tmp_path / "out").rglob("*")) == files_before_replay


def test_incremental_feature_refresh_matches_full_rebuild(spark, tmp_path):
    tables = make_edge_case_tables()
    data_dir = write_tables(
        tmp_path,
        flights=tables["flights"],
        flight_revisions=tables["flight_revisions"][:30],
    )
    out_dir = str(tmp_path / "out")
    refresh_congestion_features(spark, data_dir, out_dir)
    add_file(data_dir, "flight_revisions", tables["flight_revisions"][30:])
    assert not refresh_congestion_features(spark, data_dir, out_dir).isEmpty()
    assert refresh_congestion_features(spark, data_dir, out_dir).isEmpty()

    rebuild_sql = f"""
        WITH merged AS ({SQL["upsert_flight_revisions"]})
        SELECT * FROM (WITH flights AS (FROM merged) {SQL["congestion_features"]})
    """
    stored_df = KeyedTable(spark, f"{out_dir}/congestion_features", ["row_id"]).read()
    assert_same_rows(stored_df.drop("flight_number"), run_sql(rebuild_sql, data_dir))


@pytest.mark.parametrize(
    "job, table",
    [
        (upsert_flight_revisions, "flights"),
        (refresh_congestion_features, "congestion_features"),
    ],
)
def test_rerun_ingests_flights_that_arrive_after_their_revisions(
    spark, tmp_path, job, table
):
    flights, revisions = (
        make_edge_case_tables()[name] for name in ("flights", "flight_revisions")
    )
    data_dir = write_tables(
        tmp_path, flights=flights[::2], flight_revisions=revisions[:50]
    )
    job(spark, data_dir, str(tmp_path / "rerun"))
    add_file(data_dir, "flights", flights[1::2])
    add_file(data_dir, "flight_revisions", revisions[50:])
    for run in ("rerun", "fresh"):
        job(spark, data_dir, str(tmp_path / run))
    assert_same_rows(
        *(
            KeyedTable(spark, f"{tmp_path}/{run}/{table}", ["row_id"]).read()
            for run in ("rerun", "fresh")
        )
    )


def test_rescheduled_flight_with_unchanged_counts_is_stored_but_not_reported(
    spark, tmp_path
):
    rescheduled = make_revision(1, 1, 1, scheduled_departure=2000)
    data_dir = write_tables(
        tmp_path, flights=[make_flight(1)], flight_revisions=[rescheduled]
    )
    out_dir = str(tmp_path / "out")
    assert refresh_congestion_features(spark, data_dir, out_dir).isEmpty()
    add_file(
        data_dir, "flight_revisions", [make_revision(2, 2, 1, scheduled_departure=2030)]
    )
    changes = sorted(refresh_congestion_features(spark, data_dir, out_dir).collect())
    assert changes == [(1, "changed", 1, 2, 1, 2), (2, "added", None, 2, None, 2)]
