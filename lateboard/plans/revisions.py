"""Jobs that keep stored tables up to date as carriers send corrections and additions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateboard.flights import revisions
from lateboard.flights.features import CONGESTION_KEYS, with_congestion
from lateboard.sources.keyed_table import KeyedTable
from lateboard.sources.outputs import OutputDirectory
from lateboard.sources.tables import read_table
from lateboard.workspace import materialize_as_parquet

__all__ = ["refresh_congestion_features", "upsert_flight_revisions"]


def upsert_flight_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert corrected and newly reported records into the stored ``flights`` table, and return it.

    Each run first inserts any flights missing from the table. An older revision never overwrites a newer
    one, so the job is idempotent and the result does not depend on arrival order or batching.
    """
    table = KeyedTable(
        spark,
        OutputDirectory.open(spark, out_dir, "upsert_flight_revisions").path("flights"),
        ["row_id"],
    )
    flights = read_table(spark, data_dir, "flights")
    if table.exists():
        _merge_if_not_empty(table, revisions.get_new_flights(table.read(), flights))
    else:
        table.replace(revisions.with_null_revision_columns(flights))
    _merge_if_not_empty(
        table,
        revisions.get_changed_records(
            table.read(), read_table(spark, data_dir, "flight_revisions")
        ),
    )
    return table.read().drop("revised_at")


def refresh_congestion_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bring the stored ``congestion_features`` table up to date with all flights and revisions so far.

    The first run stores the features of the unrevised flights. Returns the flights whose counts
    this run added, removed or changed, including unrevised ones that share an hour or a route.
    """
    out = OutputDirectory.open(spark, out_dir, "refresh_congestion_features")
    table = KeyedTable(spark, out.path("congestion_features"), ["row_id"])
    flight_slots = revisions.get_congestion_slots(
        read_table(spark, data_dir, "flights")
    )
    if table.exists():
        new_slots = flight_slots.join(table.read(), "row_id", "left_anti")
    else:
        table.replace(with_congestion(flight_slots))
        new_slots = flight_slots.limit(0)
    latest_revisions = revisions.get_latest_revisions(
        read_table(spark, data_dir, "flight_revisions")
    )
    updates = revisions.compute_congestion_updates(
        table.read(), latest_revisions, new_slots
    )
    changes = table.merge(updates, delete_where=F.col("change_kind") == "removed")
    count_exprs = (
        column
        for name in CONGESTION_KEYS
        for column in (f"old_{name}", f"{name} AS new_{name}")
    )
    return changes.where("change_kind != 'moved'").selectExpr(
        "row_id", "change_kind", *count_exprs
    )


def _merge_if_not_empty(table: KeyedTable, rows: DataFrame) -> None:
    changes = materialize_as_parquet(rows)
    if not changes.isEmpty():
        table.merge(changes)
