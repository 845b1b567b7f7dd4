"""Compute incremental updates to stored flights and their features from revised and new records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateboard.flights.cleaning import clean
from lateboard.flights.features import (
    CONGESTION_KEYS,
    count_congestion,
    with_calendar,
    with_congestion,
)
from lateboard.operators.ordering import latest_per_key
from lateboard.sources.schemas import FLIGHT_COLUMNS
from lateboard.workspace import materialize, run_concurrently, materialize_as_parquet

# The latest revision takes precedence; a null timestamp sorts as the oldest.
RECENCY_COLUMNS = ("revised_at", "revision_id")

# A flight's slot: the columns that determine its congestion groups and whether it is counted in them.
SLOT_COLUMNS = (
    "origin_airport",
    "destination_airport",
    "fl_date",
    "dep_hour",
    "flight_number",
)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each ``row_id``."""
    return latest_per_key(revisions, ["row_id"], RECENCY_COLUMNS)


def with_null_revision_columns(flights: DataFrame) -> DataFrame:
    """Convert unrevised flights to the stored table's schema, with null revision columns."""
    return flights.selectExpr(
        "row_id",
        "bigint(NULL) AS revision_id",
        "timestamp(NULL) AS revised_at",
        "'kept' AS action",
        *FLIGHT_COLUMNS,
    )


def get_new_flights(stored: DataFrame, flights: DataFrame) -> DataFrame:
    """Return flights reported since the last write, in the stored table's schema.

    If a revision arrived before the original record, its values are kept and the row is marked as updated.
    """
    existing_ids = stored.where("action != 'inserted'").select("row_id")
    new_ids = materialize_as_parquet(
        flights.select("row_id").join(existing_ids, "row_id", "left_anti")
    )
    revised = materialize_as_parquet(
        stored.join(new_ids, "row_id", "left_semi").withColumn(
            "action", F.lit("updated")
        )
    )
    unrevised = flights.join(new_ids, "row_id", "left_semi").join(
        revised, "row_id", "left_anti"
    )
    return with_null_revision_columns(unrevised).unionByName(revised)


def get_changed_records(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the revisions to upsert, in the stored table's schema, skipping stale or already applied ones."""
    latest = materialize_as_parquet(get_latest_revisions(revisions))
    # The semi join avoids shuffling the stored table as long as the revised IDs are small enough to broadcast.
    current = stored.join(latest, "row_id", "left_semi").select(
        "row_id",
        F.struct(*RECENCY_COLUMNS).alias("stored_recency"),
        F.col("action").alias("stored_action"),
    )
    joined = latest.join(current, "row_id", "left")
    upserts = joined.where(
        F.isnull("stored_action")
        | (F.struct(*RECENCY_COLUMNS) > F.col("stored_recency"))
    )
    action = F.when(
        F.col("stored_action").isin("kept", "updated"), "updated"
    ).otherwise("inserted")
    return upserts.withColumn("action", action).select(*stored.columns)


def get_congestion_slots(flights: DataFrame) -> DataFrame:
    """Clean raw flights and return their ``row_id`` and ``SLOT_COLUMNS``."""
    return with_calendar(clean(flights)).select("row_id", *SLOT_COLUMNS)


def compute_congestion_updates(
    stored: DataFrame, revised: DataFrame, new_flight_slots: DataFrame
) -> DataFrame:
    """Compute changes to the stored congestion features from ``revised`` records and ``new_flight_slots``.

    Counts are updated only for the hours and routes those flights left or entered. Returns the updated
    rows with their ``old_`` counts and a ``change_kind``: 'added', 'removed', 'changed', or 'moved' when
    a flight's slot changed but its counts did not.
    """
    revised = materialize_as_parquet(revised)
    revised_ids = revised.select("row_id")
    old_column_names = {feature: f"old_{feature}" for feature in CONGESTION_KEYS}
    previous = stored.withColumnsRenamed(old_column_names).withColumn(
        "old_slot", F.struct(*SLOT_COLUMNS)
    )
    unrevised = previous.join(revised_ids, "row_id", "left_anti").withColumn(
        "new_slot", F.col("old_slot")
    )
    old_versions = previous.join(revised_ids, "row_id", "left_semi").drop(*SLOT_COLUMNS)
    inserts = new_flight_slots.join(revised_ids, "row_id", "left_anti")
    new_versions = (
        get_congestion_slots(revised)
        .unionByName(inserts)
        .withColumn("new_slot", F.struct(*SLOT_COLUMNS))
    )
    changeset = materialize_as_parquet(
        old_versions.join(new_versions, "row_id", "full")
    )
    merged = unrevised.withColumn("stays", F.lit(True)).unionByName(
        changeset.withColumn("stays", F.lit(False))
    )

    def recount(feature: str) -> DataFrame:
        keys = list(CONGESTION_KEYS[feature])
        affected_keys = (
            changeset.select(F.inline(F.array("old_slot", "new_slot")))
            .select(*keys)
            .distinct()
        )
        return materialize(
            count_congestion(merged, feature).join(affected_keys, keys, "left_semi")
        )

    new_counts = run_concurrently(
        stored.sparkSession, {name: partial(recount, name) for name in CONGESTION_KEYS}
    )
    recounted = with_congestion(merged, new_counts).withColumns(
        {
            new: F.coalesce(new, F.when(F.col("stays"), F.col(old)))
            for new, old in old_column_names.items()
        }
    )
    change_kind = (
        F.when(F.isnull("old_slot"), "added")
        .when(F.isnull("new_slot"), "removed")
        .when(
            F.array(*old_column_names) != F.array(*old_column_names.values()), "changed"
        )
        .when(F.col("old_slot") != F.col("new_slot"), "moved")
    )
    updates = recounted.withColumn("change_kind", change_kind).where(
        F.isnotnull("change_kind")
    )
    return updates.drop("old_slot", "new_slot", "stays")
