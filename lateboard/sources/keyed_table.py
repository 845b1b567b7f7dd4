"""A merge-on-read Parquet table with upserts by key, for clusters without a transactional table format.

A merge writes only its changed rows to a new versioned directory, which becomes visible once it has a
commit marker. Committed data is immutable, so an interrupted merge leaves the table unchanged.
Readers apply the change sets on top of the latest snapshot. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lateboard.operators.columns import require_columns
from lateboard.operators.ordering import latest_per_key
from lateboard.sources.files import create_marker, find_paths

_COMMIT_MARKER = "_COMMITTED"
_SNAPSHOT, _CHANGES = "snapshot", "changes"
_VERSION, _DELETED = "_version", "_deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with ``keys`` as its primary key. Key columns must not be null.

    After ``max_change_sets`` merges it is compacted into a new snapshot. Directories older than the
    latest snapshot are no longer read, and their cleanup is left to the storage retention policy.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_change_sets: int = 16

    def exists(self) -> bool:
        return bool(self._folders())

    def read(self) -> DataFrame:
        """Read the current version of the table. Later merges do not affect the returned DataFrame."""
        snapshot_dir, *change_dirs = self._live_folders()
        snapshot = self.spark.read.parquet(snapshot_dir)
        if not change_dirs:
            return snapshot
        changes = self.spark.read.parquet(*change_dirs).select(
            *snapshot.columns, _VERSION, _DELETED
        )
        unchanged = snapshot.join(
            changes.select(*self.keys), list(self.keys), "left_anti"
        )
        latest_changes = (
            changes
            if len(change_dirs) == 1
            else latest_per_key(changes, self.keys, [_VERSION])
        )
        upserts = latest_changes.where(~F.col(_DELETED)).drop(_VERSION, _DELETED)
        return unchanged.unionByName(upserts).select(*snapshot.columns)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table by committing ``rows`` as a new snapshot."""
        self._commit(self._write(rows, self._next_version(), _SNAPSHOT))

    def merge(self, rows: DataFrame, delete_where: Column | None = None) -> DataFrame:
        """Upsert ``rows``, which must be unique by key. Rows matching ``delete_where`` delete their key instead.

        Returns ``rows`` as written, including any columns not in the table. Empty input leaves the table unchanged.
        """
        snapshot_dir, *change_dirs = self._live_folders()
        require_columns(
            rows, self.spark.read.parquet(snapshot_dir).columns, "The change set"
        )
        version = self._next_version()
        is_deleted = F.coalesce(F.lit(delete_where), F.lit(False))
        version_dir = self._write(
            rows.withColumns({_VERSION: F.lit(version), _DELETED: is_deleted}),
            version,
            _CHANGES,
        )
        changes = self.spark.read.schema(rows.schema).parquet(version_dir)
        if not changes.isEmpty():
            self._commit(version_dir)
            if len(change_dirs) + 1 >= self.max_change_sets:
                self.replace(self.read())
        return changes

    def _write(self, rows: DataFrame, version: int, kind: str) -> str:
        version_dir = f"{self.path}/{version:09d}-{kind}"
        rows.write.mode("overwrite").parquet(version_dir)
        return version_dir

    def _commit(self, version_dir: str) -> None:
        create_marker(self.spark, f"{version_dir}/{_COMMIT_MARKER}")

    def _folders(self) -> list[str]:
        return [
            marker.rpartition("/")[0]
            for marker in find_paths(self.spark, f"{self.path}/*/{_COMMIT_MARKER}")
        ]

    def _live_folders(self) -> list[str]:
        version_dirs = self._folders()
        snapshot_indices = [
            index
            for index, version_dir in enumerate(version_dirs)
            if version_dir.endswith(_SNAPSHOT)
        ]
        if not snapshot_indices:
            raise FileNotFoundError(f"No table at {self.path}")
        return version_dirs[snapshot_indices[-1] :]

    def _next_version(self) -> int:
        versions = (
            int(version_dir.rpartition("/")[2].partition("-")[0])
            for version_dir in self._folders()
        )
        return max(versions, default=-1) + 1
